"""Distributed ranks and exact quantiles.

Rank tests and exact quantiles need, for each distinct value, how many rows
hold a smaller value.  A single ordered window over the whole table would
run in one task, so instead:

1. reduce the rows to value counts (``t`` rows per distinct value, per group);
2. cut the value range into ordered buckets at approximate quantiles (the
   cut points only balance the work; any cut points give the same result);
3. run a cumulative sum inside each (group, bucket), and add the total of
   the earlier buckets of the group, taken from a tiny per-bucket table.

The result is exact.  Midranks follow as ``before + (t + 1) / 2``.

The value counts are checkpointed (written to ``spark.checkpoint.dir``) as
soon as they are computed: the cut points, the running sums and any
quantiles then read that small table instead of re-deriving it from the
source rows, and a lost executor never forces a recomputation from scratch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .materialize import materialize as _materialize

DEFAULT_BUCKETS = 128


def _cut_points(values: DataFrame, value: str, buckets: int) -> list[float]:
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    cuts = values.select(F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull()) \
        .approxQuantile("_v", probs, 1.0 / (4 * buckets))
    return sorted(set(c for c in cuts if c is not None))


def _bucket_of(value: str, cuts: Sequence[float]) -> Column:
    """Number of cut points <= value, as a balanced CASE tree (log2 depth)."""
    v = F.col(value).cast("double")

    def count_le(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(v >= F.lit(float(cuts[mid])), count_le(mid + 1, hi)).otherwise(count_le(lo, mid))

    return count_le(0, len(cuts))


def cumulative_counts(counts: DataFrame, value: str, count: str = "t",
                      group: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS,
                      materialize: bool = True) -> DataFrame:
    """Add ``before``: the sum of ``count`` over smaller values in the same group.

    ``counts`` must hold one row per (group, value).  With ``materialize``
    the counts are checkpointed first; pass False when the caller already did.
    """
    group = list(group)
    if materialize:
        counts = _materialize(counts)
    cuts = _cut_points(counts, value, buckets)
    b = counts.withColumn("_bucket", _bucket_of(value, cuts))
    totals = b.groupBy(*group, "_bucket").agg(F.sum(count).alias("_bt"))
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, "_bucket",
                            F.coalesce(F.sum("_bt").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*group, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = b.withColumn("_in", F.coalesce(F.sum(count).over(within), F.lit(0)))
    return (local.join(F.broadcast(offsets) if not group else offsets, [*group, "_bucket"], "inner")
            .withColumn("before", (F.col("_offset") + F.col("_in")).cast("long"))
            .drop("_bucket", "_offset", "_in"))


def value_counts(df: DataFrame, value: str, group: Sequence[str] = (), count: str = "t") -> DataFrame:
    """Rows per (group, non-NULL value)."""
    return (df.where(F.col(value).isNotNull()).groupBy(*group, value)
            .agg(F.count(F.lit(1)).alias(count)))


def midranks(counts: DataFrame, value: str, count: str = "t", group: Sequence[str] = (),
             buckets: int = DEFAULT_BUCKETS, materialize: bool = True) -> DataFrame:
    """Add ``rank``: the average 1-based rank of each value's tied rows."""
    c = cumulative_counts(counts, value, count, group, buckets, materialize)
    return c.withColumn("rank", F.col("before").cast("double") + (F.col(count).cast("double") + 1.0) / 2.0)


def quantiles_from_counts(counts: DataFrame, value: str, probs: Sequence[float], count: str = "t",
                          group: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS,
                          materialize: bool = True) -> DataFrame:
    """Quantiles from value counts (one row per group and value, ``count`` rows each).

    Linear interpolation at position ``p·(n − 1)`` of the sorted values, as
    :func:`exact_quantiles`.  Returns ``group`` columns, ``n`` and ``q<i>``.
    """
    group = list(group)
    cum = cumulative_counts(counts, value, count, group, buckets, materialize)
    sizes = cum.groupBy(*group).agg(F.sum(count).cast("long").alias("n"))
    # Two target order statistics (0-based) per probability: floor and ceil of the position.
    q = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p"))
                            for i, p in enumerate(probs)])).alias("_q")
    targets = sizes.select(*group, "n", q).select(
        *group, "n", F.col("_q.i").alias("i"), (F.col("_q.p") * (F.col("n") - 1)).alias("pos"))
    ends = F.explode(F.array(F.struct(F.lit(0).alias("which"), F.floor("pos").cast("long").alias("k")),
                             F.struct(F.lit(1).alias("which"), F.ceil("pos").cast("long").alias("k"))))
    pts = targets.select(*group, "i", "pos", ends.alias("_t")).select(
        *[F.col(g).alias(f"_p_{g}") for g in group], "i", "pos",
        F.col("_t.which").alias("which"), F.col("_t.k").alias("k"))
    # An equi-join on the group keys plus a range condition finds the value
    # holding each order statistic; each value row meets only its group's
    # handful of targets.
    cond = [F.col(g) == F.col(f"_p_{g}") for g in group] + [
        F.col("before") <= F.col("k"), F.col("k") < F.col("before") + F.col(count)]
    hit = cum.join(pts, cond, "inner").select(
        *group, "i", "pos", "which", F.col(value).cast("double").alias("v"))
    per_q = hit.groupBy(*group, "i", "pos").agg(
        F.max(F.when(F.col("which") == 0, F.col("v"))).alias("lo"),
        F.max(F.when(F.col("which") == 1, F.col("v"))).alias("hi"))
    per_q = per_q.withColumn("q", F.col("lo") + (F.col("pos") - F.floor("pos")) * (F.col("hi") - F.col("lo")))
    wide = per_q.groupBy(*group).agg(*[
        F.max(F.when(F.col("i") == i, F.col("q"))).alias(f"q{i}") for i in range(len(probs))])
    return sizes.join(wide, group, "left")


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], group: Sequence[str] = (),
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Quantiles by linear interpolation at position ``p·(n − 1)`` of the sorted values.

    Returns one row per group with ``n`` (non-NULL values) and one column
    ``q<i>`` per probability, in order; without groups, exactly one row (n = 0
    and NULL quantiles when there are no values).  Works from value counts
    and cumulative counts, so no group is ever gathered into one task.
    """
    ungrouped = not group
    group = ["_g"] if ungrouped else list(group)
    if ungrouped:
        df = df.withColumn("_g", F.lit(0))
    result = quantiles_from_counts(value_counts(df, value, group), value, probs, "t", group, buckets)
    if ungrouped:
        one = df.sparkSession.range(1).select(F.lit(0).alias("_g"))
        result = one.join(result, "_g", "left").select(
            F.coalesce("n", F.lit(0)).cast("long").alias("n"), *[f"q{i}" for i in range(len(probs))])
    return result
