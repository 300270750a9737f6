"""Prepare a corpus for training in stages, each stored before the next reads it.

Toxic documents go, one document of each group of near duplicates stays,
passages found more than once are cut out, sources are mixed to flatter
weights, and what is left is turned into token ids.

Every stage but the last takes and returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderscope.llm import byte_bpe, golay_simhash, mixing, suffix_dedup, toxicity
from orderscope.operators.materialize import write_numbered, write_shared


# Texts that a task hands to Python at once; whole texts in batches of Spark's usual 10,000 rows take much memory.
TEXTS_PER_BATCH = 1000


def hand_over_few_texts(spark: SparkSession) -> None:
    """Limit batches for Python to ``TEXTS_PER_BATCH`` rows; a smaller limit stays.

    Spark reads the limit when it computes a result, so it remains set in the session.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= TEXTS_PER_BATCH:
        spark.conf.set(setting, TEXTS_PER_BATCH)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not score as toxic."""
    hand_over_few_texts(spark)
    scored = toxicity.score_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.where(F.col("toxicity") < toxicity.THRESHOLD).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id, one without an id only if none has any.

    Ids may be shared or null, so rows are told apart by a number of their own.
    """
    hand_over_few_texts(spark)
    rows = write_numbered(docs, "_row")
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    groups = golay_simhash.near_duplicate_groups(rows.select(rank.alias("doc_id"), "text"))
    # Stored, so that their size is known: while they are few, no text has to be shuffled.
    dropped = write_shared(groups.where("doc_id._row <> component_id._row").select("doc_id._row"))
    return rows.join(dropped, "_row", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that occur more than once."""
    hand_over_few_texts(spark)
    # Cut and decoded in one step, so that a task needs one Python worker and not two.
    return (suffix_dedup.remove_repeated_passages(docs, as_text=True).withColumn("text", F.when(F.col("text").isNotNull(), F.col("kept")))
            .withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document at least once, those of small sources up to twice."""
    return mixing.mix_sources(docs, max_repeats=mixing.MAX_REPEATS).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    hand_over_few_texts(spark)
    ranks = byte_bpe.read_ranks(byte_bpe.default_rank_file())
    return docs.select("doc_id", "lang", "source", byte_bpe.encode(F.col("text"), ranks).alias("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take ``documents`` through all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = write_shared(stage(spark, docs, folder))
    return docs
