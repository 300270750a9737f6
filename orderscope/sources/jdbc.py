"""Reading and writing warehouse tables held in a relational database.

Reads are split into parallel range queries on a numeric or date column;
writes replace the table and insert in batches.  Credentials come from the
caller (for instance a secrets manager), never from this module.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
               partition_column: str | None = None, lower: int | str | None = None,
               upper: int | str | None = None, partitions: int = 64) -> DataFrame:
    """Read ``table`` (or a ``(SELECT ...) AS t`` subquery) over JDBC.

    With ``partition_column`` and bounds, Spark issues ``partitions`` range
    queries in parallel instead of one query through a single connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**properties)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    return reader.load()


def replace_table(df: DataFrame, url: str, table: str, properties: Mapping[str, str],
                  batch_size: int = 10_000, writers: int = 16) -> None:
    """Replace ``table`` with ``df``, inserting ``batch_size`` rows per round trip.

    ``writers`` bounds the number of concurrent connections to the database.
    """
    (df.write.format("jdbc").mode("overwrite")
     .option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
     .option("numPartitions", str(writers)).option("truncate", "true").options(**properties).save())
