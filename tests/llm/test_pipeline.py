import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_hand_on_documents(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    names, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.write_shared(stage(spark, docs, folder))
        assert docs.columns == names
        after = docs.count()
        assert 0 < after < before if name in ("toxicity", "near duplicates") else after >= before
        before = after
    tokens = corpus_pipeline.encode_texts(spark, docs, folder)
    assert tokens.count() == before and tokens.where("size(token_ids) > 0").count() > 0


def test_one_document_of_each_group_stays_whatever_the_ids(spark):
    # Made-up texts.
    a, b, c = (" ".join(f"{word}{i}" for i in range(60)) for word in ("stone", "river", "cloud"))
    rows = [(3, a), (7, a), (7, b), (None, a), (None, b), (None, c), (None, c), (9, b), (9, b)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(3, a), (7, b), (None, c)], key=str)


def test_few_texts_are_handed_to_python_at_once(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    docs = spark.createDataFrame([(1, "a stone")], "doc_id long, text string")
    size_of_batch = F.arrow_udf(lambda ids: pa.array([len(ids)] * len(ids), pa.int64()), "long")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeated_passages):
        stage(spark, docs, "")
        sizes = spark.range(0, 2500, 1, 1).select(size_of_batch("id").alias("size"))
        assert sizes.agg(F.max("size")).first()[0] == corpus_pipeline.TEXTS_PER_BATCH
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_passages_are_cut_from_texts_with_one_python_step(spark):
    # Made-up texts; the repeated bytes end within a character.
    passage = "".join(chr(0x4E00 + i) for i in range(200))
    before, after = (chr(0xE9), chr(0xEA)), (chr(0x100), chr(0x101))
    rows = [(1, before[0] + passage + after[0] + " one"), (2, before[1] + passage + after[1] + " two"), (3, None), (4, "three")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert cut._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert {r.doc_id: r.text for r in cut.collect()} == {1: before[0] + " one", 2: before[1] + " two", 3: None, 4: "three"}
