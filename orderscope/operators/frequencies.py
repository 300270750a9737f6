"""Frequencies: value counts, shares within groups and contingency tables.

Counts are grouped aggregations (combined map-side); shares divide each
count by its group's total through a window over the already-reduced counts,
which hold one row per value, never one row per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exact import share


def frequencies(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """Rows per non-NULL value of ``col``, with each value's share of those rows."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))
    return share_within_group(counts, [], name)


def share_within_group(counts: DataFrame, group: Sequence[str], count: str, alias: str = "share") -> DataFrame:
    """Add ``alias``: each row's ``count`` over the total of its ``group`` (all rows if none).

    ``counts`` is an aggregated table (one row per value), so the window
    holds a group's distinct values, not its input rows.
    """
    w = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    return counts.withColumn(alias, share(F.col(count), F.sum(count).over(w)))


def crosstab(df: DataFrame, row: str, col: str, levels: Sequence) -> DataFrame:
    """Contingency table of ``row`` against the given ``col`` levels; absent cells are 0.

    Rows with a NULL in either column are left out.  Naming the column
    levels keeps the pivot to a single aggregation.
    """
    rows = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    return rows.groupBy(row).agg(*[F.count_if(F.col(col) == lvl).alias(str(lvl)) for lvl in levels])
