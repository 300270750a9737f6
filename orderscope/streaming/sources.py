"""Streaming readers for raw export files landing in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.raw import conform
from ..sources.schemas import RAW_SCHEMAS


# Files of one table that a micro-batch takes, so that a backlog is worked off in steps.
MAX_FILES = 1000


def raw_stream(spark: SparkSession, folder: str, name: str, max_files: int = MAX_FILES) -> DataFrame:
    """Stream of the raw table ``name`` from ``<folder>/<name>*.parquet``.

    The pattern matches both single files (``order_headers-0042.parquet``)
    and folders of part files written by Spark (``order_headers.parquet/``).
    Files are picked up in arrival order; each file is read once, as tracked
    by the query's checkpoint.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).option("maxFilesPerTrigger", max_files)
    return conform(reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet"), name)
