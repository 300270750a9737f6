"""Labelled documents for fitting, and the fold that fitting never sees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for a fifth of the ids, by checksum: their labels are kept for testing."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def training_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id`` and ``label`` of all rows outside the held-out fold; null labels and ids teach nothing and are left out."""
    return (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
            .select("doc_id", F.col(label).cast("int").alias("label")))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> list[tuple[str, int]]:
    """Whole texts and labels outside the held-out fold, ``most`` of them at most.

    Which ones are taken depends only on their ids.  Null labels, ids and
    texts teach nothing and are left out.
    """
    chosen = training_labels(labels, label).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
    return [(r.text, r.label) for r in sorted(rows, key=lambda r: (r.doc_id, r.text))]
