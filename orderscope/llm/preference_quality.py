"""Text quality learnt from preferences between documents.

A Bradley-Terry model gives every document a worth, linear in a few features
of its text; the odds that one document is preferred to another grow with the
difference of their worths.  It is fitted by logistic loss on all pairs of a
good and a bad document.  The cut between good and bad is a quantile of the
worths.

The pairs are never listed.  How surprising a preference is depends on the two
worths alone, so each pass over the documents adds up their features in narrow
bins of worth, and bins are compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope._shipping import ship_by_value
from orderscope.llm.labelled import held_out, training_labels
from orderscope.operators.materialize import materialize

ship_by_value(__name__)

# Width of the bins in which worths are compared: odds within a bin differ by a thirtieth or so.
BIN = 1 / 32
# Fitting ends when no weight moves by more than SETTLED, or after so many passes.
PASSES, SETTLED, DECAY = 40, 1e-2, 1e-4
# The score that a document at the cut gets.
THRESHOLD = 0.3
# Character classes whose shares are features, by their UTF-8 bytes.
BYTE_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"|<>", b"#*$%&", b"!?", b".,;:", b" ", b"\n", b"@/\\_=+~^{}[]()\"'"]
CLASS_OF_BYTE = np.zeros((256, len(BYTE_CLASSES)))
for _column, _members in enumerate(BYTE_CLASSES):
    CLASS_OF_BYTE[list(_members), _column] = 1


def features(text: str | None) -> list[float]:
    """Shares of character classes, word length, repetition and size of a text."""
    text = text or ""
    data, words, lines = text.encode(), text.lower().split(), text.split("\n")
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ CLASS_OF_BYTE / max(1, len(data))
    triples = max(1, len(words) - 2)
    short = sum(map((4).__gt__, map(len, words)))
    return [*np.sqrt(shares), len(data) / (10 * max(1, len(words))), short / max(1, len(words)),
            len(set(zip(words, words[1:], words[2:]))) / triples, len(set(lines)) / len(lines),
            min(len(words), 50) / 50, np.log1p(len(words)) / 10]


Sums = tuple[np.ndarray, np.ndarray]


def products(rows: np.ndarray) -> Sums:
    """Sums of the products of any two columns, for each label: number of the first column, and sums for all second ones.

    Columns are a constant 1, the label and the features.
    """
    size = rows.shape[1]
    return np.arange(2 * size), np.concatenate([part.T @ part for part in (rows[rows[:, 1] == 0], rows[rows[:, 1] == 1])])


def binned(rows: np.ndarray, weights: np.ndarray) -> Sums:
    """Sums of all columns in each bin of worth, numbered so that bins of label 1 are odd."""
    bins = 2 * np.floor(rows[:, 2:] @ weights / BIN).astype(np.int64) + rows[:, 1].astype(np.int64)
    found, place = np.unique(bins, return_inverse=True)
    sums = np.zeros((len(found), rows.shape[1]))
    np.add.at(sums, place, rows)
    return found, sums


def learn(total: Callable[[Callable[[np.ndarray], Sums]], Sums]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature means, weights and the number of rows of each label; ``total`` adds up what a function finds in all labelled rows.

    Newton's method on the mean loss of all pairs.  Its curvature takes the
    features to spread alike in all bins of a label, which affects only the
    number of passes.  A step that raises the loss is halved.
    """
    _, sums = total(products)
    size = sums.shape[1]
    bad, good = sums[:size], sums[size:]
    counts = np.array([bad[0, 0], good[0, 0]])
    centre = (bad + good)[0, 2:] / max(1, counts.sum())
    if not counts.all():
        return centre, np.zeros(size - 2), counts
    scale = np.sqrt(np.maximum(np.diag(bad + good)[2:] / counts.sum() - centre ** 2, 0)) + 1e-6
    spreads = [(part[2:, 2:] / part[0, 0] - np.outer(part[0, 2:], centre) / part[0, 0] - np.outer(centre, part[0, 2:]) / part[0, 0]
                + np.outer(centre, centre)) / np.outer(scale, scale) for part in (bad, good)]

    def loss_at(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        bins, sums = total(lambda rows: binned(rows, weights / scale))
        sizes = [sums[bins % 2 == label, 0] / counts[label] for label in (0, 1)]
        means = [(sums[bins % 2 == label, 2:] / sums[bins % 2 == label, :1] - centre) / scale for label in (0, 1)]
        lead = np.clip(np.subtract.outer(means[1] @ weights, means[0] @ weights), -500, 500)
        share, surprise = np.outer(sizes[1], sizes[0]), 1 / (1 + np.exp(lead))
        pull, bend = share * surprise, share * surprise * (1 - surprise)
        gradient = DECAY * weights - pull.sum(axis=1) @ means[1] + pull.sum(axis=0) @ means[0]
        within = sum(spread - mean.T @ (mean * part[:, None]) for spread, mean, part in zip(spreads, means, sizes))
        across = means[1].T @ bend @ means[0]
        curvature = (means[1].T @ (means[1] * bend.sum(axis=1)[:, None]) + means[0].T @ (means[0] * bend.sum(axis=0)[:, None])
                     - across - across.T + bend.sum() * within + DECAY * np.eye(len(weights)))
        return (share * np.logaddexp(0, -lead)).sum() + DECAY / 2 * weights @ weights, gradient, curvature

    weights = np.zeros(size - 2)
    loss, gradient, curvature = loss_at(weights)
    step = -np.linalg.solve(curvature, gradient)
    for _ in range(PASSES):
        if np.abs(step).max() < SETTLED:
            break
        found = loss_at(weights + step)
        if found[0] > loss:
            step = step / 2
            continue
        weights, (loss, gradient, curvature) = weights + step, found
        step = -np.linalg.solve(curvature, gradient)
    return centre, weights / scale, counts


def fit(rows: list[tuple[str, int]]) -> tuple[np.ndarray, np.ndarray, float]:
    """Learn from texts with labels 0 or 1; returns feature means, weights and the cut.

    The cut is the quantile of the worths at the share of label 0.  Without
    rows of both labels there are no preferences and all worths are 0.
    """
    table = np.array([[1, label, *features(text)] for text, label in rows] or np.zeros((0, 2 + len(features("")))), float)
    centre, weights, counts = learn(lambda function: function(table))
    if not counts.all():
        return centre, weights, 0.0
    return centre, weights, float(np.quantile((table[:, 2:] - centre) @ weights, counts[0] / counts.sum()))


def score_texts(texts: list[str | None], centre: np.ndarray, weights: np.ndarray, cut: float) -> np.ndarray:
    """Worths squeezed into 0 to 1, with the cut at the threshold."""
    values = np.array([features(text) for text in texts] or np.zeros((0, len(centre))))
    worth = (values - centre) @ weights - cut + np.log(THRESHOLD / (1 - THRESHOLD))
    return 1 / (1 + np.exp(-np.clip(worth, -500, 500)))


def quality(text: Column, model: tuple[np.ndarray, np.ndarray, float]) -> Column:
    """Column of quality scores, 0 to 1, of a text column."""
    return F.arrow_udf(lambda texts: pa.array(score_texts(texts.to_pylist(), *model), pa.float64()), "double")(text)


def fit_table(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Like :func:`fit`, from all labelled documents outside the held-out fold.

    Features are far smaller than texts, so they are what is joined with the labels.
    """
    of_texts = F.arrow_udf(lambda texts: pa.array([features(text) for text in texts.to_pylist()], pa.list_(pa.float64())), "array<double>")
    known = docs.where(F.col("text").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", of_texts(F.col("text")).alias("features"))
    rows = materialize(known.join(training_labels(labels, "quality"), "doc_id").select("label", "features"))
    width = 2 + len(features(""))

    def total(function: Callable[[np.ndarray], Sums]) -> Sums:
        def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = batch["features"].flatten().to_numpy().reshape(-1, width - 2)
                keys, sums = function(np.column_stack([np.ones(len(values)), batch["label"].to_numpy(), values]))
                yield pa.RecordBatch.from_pydict({"key": keys, **{f"s{i}": sums[:, i] for i in range(width)}})

        parts = rows.mapInArrow(of_batches, ", ".join(["key long", *(f"s{i} double" for i in range(width))]))
        found = np.array(sorted(parts.groupBy("key").agg(*(F.sum(f"s{i}") for i in range(width))).collect()))
        return (found[:, 0].astype(np.int64), found[:, 1:]) if len(found) else function(np.zeros((0, width)))

    centre, weights, counts = learn(total)
    if not counts.all():
        return centre, weights, 0.0
    worth = sum(((F.col("features")[i] - float(centre[i])) * float(weight) for i, weight in enumerate(weights)), F.lit(0.0))
    # The quantile lies between two neighbours in the order of worths.
    around = [float((counts[0] + side) / counts.sum()) for side in (-0.5, 0.5)]
    low, high = rows.agg(F.percentile_approx(worth, around, 1_000_000)).first()[0]
    return centre, weights, float(low + (high - low) * counts[1] / counts.sum())


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` with ``quality``, learnt from all labelled documents among them.

    A column of that name is replaced.  A null text scores like an empty one.
    """
    return docs.withColumn("quality", quality(F.col("text"), fit_table(docs, labels)))


def document_preference_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = score_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality").alias("score"),
                         (F.col("quality") >= THRESHOLD).cast("int").alias("predicted"))
