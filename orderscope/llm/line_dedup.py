"""Remove lines that occurred before, anywhere in the corpus.

Every line is normalised and reduced to a digest.  Of the lines with one
digest the earliest stays (smallest document id, then first in its text); all
others are removed, and their offsets in the original text are reported.
Documents are told apart by a number given to each row, not by their ids.  Only
digests and places are shuffled to find repeats; a line found millions of
times is a count and a minimum by the time it leaves a task.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope._shipping import ship_by_value
from orderscope.operators.materialize import materialize, write_numbered

ship_by_value(__name__)

# Shorter lines, such as the last words of a paragraph, recur in texts that have nothing else in common.
LEAST_WORDS = 20

LINES = "array<struct<digest: binary, start: int, stop: int>>"
SPANS = "array<struct<start: int, stop: int>>"


def normalise(line: str) -> str:
    """Lower case with single spaces; lines that differ only in these are repeats."""
    return " ".join(line.lower().split())


def lines_of(text: str | None, unit: str = "\n", least_words: int = 1) -> list[dict]:
    """Digest and code-point offsets of each line with so many words; the offsets take in the line end."""
    found, start = [], 0
    for line in (text or "").split(unit):
        stop = start + len(line) + len(unit)
        if len(line.split(maxsplit=least_words)) >= least_words:
            found.append({"digest": xxhash.xxh3_128_digest(normalise(line).encode()), "start": start,
                          "stop": min(stop, len(text))})
        start = stop
    return found


def line_digests(text: Column, unit: str, least_words: int) -> Column:
    """Column of all :func:`lines_of` a text column."""
    kind = pa.list_(pa.struct([("digest", pa.binary()), ("start", pa.int32()), ("stop", pa.int32())]))
    return F.arrow_udf(lambda texts: pa.array([lines_of(text.as_py(), unit, least_words) for text in texts], kind), LINES)(text)


def cut_spans(text: Column, spans: Column) -> Column:
    """A text column without the given spans, which are in order and apart."""
    def cut(texts: pa.Array, removed: pa.Array) -> pa.Array:
        out = []
        for text, gone in zip(texts.to_pylist(), removed.to_pylist()):
            if gone:
                starts = [0, *(span["stop"] for span in gone)]
                stops = [*(span["start"] for span in gone), len(text)]
                text = "".join([text[a:b] for a, b in zip(starts, stops)])
            out.append(text)
        return pa.array(out, pa.string())

    return F.arrow_udf(cut, "string")(text, spans)


def drop_repeated_lines(docs: DataFrame, unit: str = "\n", least_words: int = 1) -> DataFrame:
    """Texts without lines that occurred before, with ``removed_spans`` of the original text.

    Keeps every row and all columns (one named ``removed_spans`` is replaced).
    ``unit`` may be a blank line to compare paragraphs.  Lines of fewer than
    ``least_words`` words always stay (at least 1: a line without words is never
    a repeat).  A null text stays null
    and an empty one empty.  ``doc_id`` may be shared or null: of rows with one
    id any may count as the earlier, and rows without one rank last.
    """
    docs = docs.drop("removed_spans")
    rows = write_numbered(docs, "_row")
    lines = (rows.select("doc_id", "_row", F.explode(line_digests(F.col("text"), unit, max(1, least_words))).alias("line"))
             .select("doc_id", "_row", "line.*"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row", "start")
    repeated = materialize(lines.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("times"))
                           .where("times > 1").select("digest", "first._row", "first.start")
                           .toDF("digest", "first_row", "first_start"))
    spans = (lines.join(repeated, "digest").where("_row <> first_row or start <> first_start")
             .groupBy("_row").agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("removed_spans")))
    return (rows.join(materialize(spans), "_row", "left")
            .withColumn("text", cut_spans(F.col("text"), F.col("removed_spans")))
            .withColumn("removed_spans", F.coalesce("removed_spans", F.array().cast(SPANS)))
            .select(*docs.columns, "removed_spans"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its repeated lines of 20 words or more, and where those were."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs, least_words=LEAST_WORDS)
