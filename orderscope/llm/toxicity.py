"""Toxicity scores from character n-grams.

A text is the average of the embeddings of all its character n-grams, with
word borders as characters, and a linear softmax reads the average.  The
embeddings and the softmax are trained together.  A misspelt or inflected
insult shares most n-grams with forms seen in training and scores like them.

Since everything after the lookup is linear, a trained model folds into one
number per n-gram, and scoring a text is a mean over a small table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope._shipping import ship_by_value
from orderscope.llm.labelled import held_out, training_texts

ship_by_value(__name__)

# Labelled documents used for fitting at most.
TRAINING_DOCUMENTS = 6000
SMALLEST_GRAM, LARGEST_GRAM = 5, 8
TABLE_BITS = 18
DIMENSIONS = 8
# N-grams in fewer different training texts than this are noise.
LEAST_TEXTS = 5
PASSES, BATCH, STEP, DECAY = 9, 32, 0.3, 3e-5
THRESHOLD = 0.5
WORD_CODES = np.array([code if chr(code).isalnum() else 0 for code in range(128)], np.uint32)


def gram_places(text: str) -> np.ndarray:
    """Table place of every n-gram of a text in lower case; borders may end an n-gram but not lie within it."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    codes = np.where(codes < 128, WORD_CODES[codes & 127], codes)
    borders = np.cumsum(codes == 0)
    places, value = [np.zeros(0, np.uint32)], codes
    for size in range(2, min(LARGEST_GRAM, len(codes)) + 1):
        value = value[:-1] * np.uint32(0x01000193) + codes[size - 1:]
        if size >= SMALLEST_GRAM:
            whole = borders[size - 2:len(codes) - 1] == borders[:len(value)]
            places.append((value[whole] * np.uint32(0x9E3779B1)) >> np.uint32(32 - TABLE_BITS))
    return np.concatenate(places)


def fit(rows: list[tuple[str, int]], seed: int = 0) -> tuple[np.ndarray, float]:
    """Train on texts with labels 0 or 1; returns the weight of each n-gram and a constant.

    Without rows of both labels, every text scores the share of label 1 (a
    half if there are no rows).
    """
    labels = np.array([label for _, label in rows], np.int64)
    if len(set(labels.tolist())) < 2:
        return np.zeros(1 << TABLE_BITS, np.float32), 0.0 if not len(rows) else (4.0 if labels[0] else -4.0)
    texts_with = np.zeros(1 << TABLE_BITS, np.int32)
    for text in {text for text, _ in rows}:
        texts_with[np.unique(gram_places(text))] += 1
    known = texts_with >= LEAST_TEXTS
    bags = []
    for text, _ in rows:
        places = gram_places(text)
        kept, counts = np.unique(places[known[places]], return_counts=True)
        bags.append((kept, (counts / max(1, len(places))).astype(np.float32)))

    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.1, (1 << TABLE_BITS, DIMENSIONS)).astype(np.float32) * known[:, None]
    output, constant = rng.normal(0, 0.1, (DIMENSIONS, 2)), np.zeros(2)
    # Sums of squared gradients, by which each step is scaled down.
    table_sum, output_sum, constant_sum = np.full(1 << TABLE_BITS, 1e-8), np.full((DIMENSIONS, 2), 1e-8), np.full(2, 1e-8)
    for _ in range(PASSES):
        order = rng.permutation(len(rows))
        for start in range(0, len(rows), BATCH):
            batch = order[start:start + BATCH]
            used, column = np.unique(np.concatenate([bags[i][0] for i in batch]), return_inverse=True)
            share = np.zeros((len(batch), len(used)), np.float32)
            share[np.repeat(np.arange(len(batch)), [len(bags[i][0]) for i in batch]), column] = np.concatenate(
                [bags[i][1] for i in batch])
            mean = share @ table[used]
            raw = mean @ output + constant
            error = np.exp(raw - raw.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(batch)), labels[batch]] -= 1
            error /= len(batch)
            by_table = share.T @ (error @ output.T) + DECAY * table[used]
            by_output, by_constant = mean.T @ error, error.sum(axis=0)
            table_sum[used] += (by_table ** 2).mean(axis=1)
            output_sum += by_output ** 2
            constant_sum += by_constant ** 2
            table[used] -= STEP * by_table / np.sqrt(table_sum[used])[:, None]
            output -= STEP * by_output / np.sqrt(output_sum)
            constant -= STEP * by_constant / np.sqrt(constant_sum)
    return (table @ (output[:, 1] - output[:, 0])).astype(np.float32), float(constant[1] - constant[0])


def score_texts(texts: list[str | None], weights: np.ndarray, constant: float) -> np.ndarray:
    """Probability of label 1 for each text; a null or empty text has only the constant."""
    sums = [weights[places].mean(dtype=np.float64) if len(places := gram_places(text or "")) else 0.0 for text in texts]
    return 1 / (1 + np.exp(-np.clip(np.array(sums) + constant, -500, 500)))


def toxicity(text: Column, weights: np.ndarray, constant: float) -> Column:
    """Column of toxicity scores, 0 to 1, of a text column."""
    shared = SparkSession.active().sparkContext.broadcast(weights)
    return F.arrow_udf(lambda texts: pa.array(score_texts(texts.to_pylist(), shared.value, constant), pa.float64()),
                       "double")(text)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` with ``toxicity``, learnt from the labelled documents among them.

    A column of that name is replaced.  Repeated rows are scored alike.
    """
    model = fit(training_texts(docs, labels, "toxic", TRAINING_DOCUMENTS))
    return docs.withColumn("toxicity", toxicity(F.col("text"), *model))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
