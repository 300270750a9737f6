import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderscope.llm import preference_quality, toxicity
from orderscope.llm.labelled import held_out
from tests.llm.made_up import frame, odd_documents

# Made-up insults and filler, to train on one form and test on another.
INSULTS = ["blockhead", "nitwitted", "scoundrel"]
MISSPELT = ["blockheadz", "nitwittedd", "xscoundrel"]


def filler(rng, n):
    return [rng.choice("the river runs under old stone bridges while quiet boats drift along its green banks".split()) for _ in range(n)]


def text_with(rng, words):
    text = filler(rng, rng.randint(30, 80))
    for _ in range(4 if words else 0):
        text.insert(rng.randrange(len(text)), rng.choice(words))
    return " ".join(text)


def test_held_out_fold_is_the_checksum(spark):
    found = spark.range(500).withColumn("held", held_out(F.col("id"))).collect()
    assert all(r.held == (zlib.crc32(str(r.id).encode()) % 5 == 0) for r in found)


def test_misspelt_insults_score_like_known_ones():
    rng = random.Random(0)
    model = toxicity.fit([(text_with(rng, INSULTS if i % 4 == 0 else []), int(i % 4 == 0)) for i in range(400)])
    bad = toxicity.score_texts([text_with(rng, MISSPELT) for _ in range(50)], *model)
    good = toxicity.score_texts([text_with(rng, []) for _ in range(50)], *model)
    assert (bad > 0.5).mean() > 0.9 and (good < 0.5).mean() > 0.9


def test_preferred_texts_pass_the_cut():
    rng = random.Random(0)
    junk = lambda: " | ".join(w.upper() + "###" for w in filler(rng, 60))
    model = preference_quality.fit([(junk() if i % 5 == 0 else text_with(rng, []), int(i % 5 != 0)) for i in range(300)])
    assert (preference_quality.score_texts([junk() for _ in range(50)], *model) < 0.3).all()
    assert (preference_quality.score_texts([text_with(rng, []) for _ in range(50)], *model) >= 0.3).mean() > 0.9


def test_preferences_between_all_pairs():
    rng = random.Random(1)
    rows = [(text_with(rng, []) + " #" * rng.randint(0, 9 - 4 * label), label) for label in (0, 1, 1, 1) for _ in range(60)]
    centre, weights, _ = preference_quality.fit(rows)
    values = np.array([preference_quality.features(text) for text, _ in rows])
    scale = values.std(axis=0) + 1e-6
    lead = (values[60:, None] - values[None, :60]).reshape(-1, values.shape[1]) / scale
    slope = preference_quality.DECAY * weights * scale - (lead / (1 + np.exp(lead @ (weights * scale)))[:, None]).mean(axis=0)
    assert np.abs(slope).max() < 1e-3


def test_quality_is_learnt_from_every_labelled_document(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(filler(rng, 12)) + " #" * rng.randint(0, 9 - 4 * (i % 3 > 0)), None, None, 0) for i in range(13_000)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(len(rows))], "doc_id long, quality int")
    model = preference_quality.fit([(text, int(i % 3 > 0)) for i, text, *_ in rows if zlib.crc32(str(i).encode()) % 5])
    found = preference_quality.score_quality(frame(spark, rows), labels).orderBy("doc_id").limit(500).collect()
    assert np.abs([r.quality for r in found] - preference_quality.score_texts([r.text for r in found], *model)).max() < 5e-3


@pytest.mark.parametrize("score, label, column", [(toxicity.score_toxicity, "toxic", "toxicity"),
                                                  (preference_quality.score_quality, "quality", "quality")])
def test_odd_documents_all_get_a_score(spark, score, label, column):
    labels = spark.createDataFrame([(6, 1), (7, 0), (9, 1), (None, 1), (8, None), (99, 0)], f"doc_id long, {label} int")
    docs = frame(spark).selectExpr("*", "1 as label", f"'x' as {column}")
    found = score(docs, labels).collect()
    assert len(found) == len(odd_documents()) and all(0 <= r[column] <= 1 for r in found)
    assert score(docs, labels.limit(0)).where(f"{column} is null").count() == 0
    assert score(frame(spark, []), labels).collect() == []


@pytest.mark.parametrize("job, label, column, least", [
    (toxicity.document_toxicity, "toxic", "toxicity", 0.93),
    (preference_quality.document_preference_quality, "quality", "quality", 0.95)])
def test_held_out_accuracy(spark, data_root, job, label, column, least):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    found = job(spark, f"{data_root}/sf0.1").where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    assert sum(r.predicted == r[label] for r in found) / len(found) > least
