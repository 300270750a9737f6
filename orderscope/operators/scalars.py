"""Attaching one-row aggregates (bounds, totals) to every row of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row of ``df``.

    The one-row side is broadcast and matched on a constant key, so ``df``
    is streamed once and never shuffled.
    """
    return (df.withColumn("_one", F.lit(1))
            .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one", "inner")
            .drop("_one"))
