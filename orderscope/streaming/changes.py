"""The result of a stream as a plain Parquet table of changes.

Every micro-batch appends the rows it changed, marked with its number; rows that
left the result are appended as gone.  Reading takes the newest row of each key.
A batch that runs again after a stop appends the same rows once more, which
changes nothing.

The table lies in one folder with the checkpoint of its stream.  So a stream that
starts afresh, with batches numbered from 0, also starts a new table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def append_changes(rows: DataFrame, folder: str, epoch: int) -> None:
    """Append ``rows``, whose column ``present`` is true unless the row is gone."""
    numbered = rows.withColumns({"epoch": F.lit(epoch).cast("bigint"), "written": F.current_timestamp()})
    numbered.write.mode("append").parquet(f"{folder}/changes")


def newest_rows(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """The current result: the newest row of every ``key`` that is not gone."""
    changes = spark.read.parquet(f"{folder}/changes")
    values = [name for name in changes.columns if name not in (key, "epoch", "written")]
    newest = F.max_by(F.struct(*values), F.struct("epoch", "written"))
    return changes.groupBy(key).agg(newest.alias("row")).where("row.present").select(key, "row.*").drop("present")


def maintain(results: DataFrame, folder: str, changed_rows: Callable[[DataFrame], DataFrame],
             available_now: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
    """Start (or resume) the stream ``results`` and keep its table in ``folder``.

    ``changed_rows`` turns the updates of a micro-batch into rows for
    :func:`append_changes`.  With ``available_now`` the query processes what has
    arrived and stops; otherwise it looks for more every ``processing_time``.
    """
    def append(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        try:
            append_changes(changed_rows(batch), folder, epoch)
        finally:
            batch.unpersist()

    # Gives the table its columns before anything has arrived.
    append(results.sparkSession.createDataFrame([], results.schema), -1)
    writer = results.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", f"{folder}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()
