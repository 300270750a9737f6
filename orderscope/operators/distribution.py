"""Distribution summaries: equal-width histograms, box-plot statistics and a
Gaussian kernel density estimate, all computed without gathering values.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .materialize import materialize
from .ranks import quantiles_from_counts, value_counts
from .scalars import attach_scalars
from .._shipping import ship_by_value


ship_by_value(__name__)

def histogram(df: DataFrame, value: str, bins: int, scale: int = 0) -> DataFrame:
    """Equal-width histogram over [min, max] of the non-NULL values.

    Bin ``i`` (1..bins) covers ``[lo + (i−1)·w, lo + i·w)``; the last bin also
    holds ``hi``; when ``lo = hi`` bin 1 holds every value.  Every bin is
    returned, empty ones with count 0.  Bin membership is decided in exact
    integer arithmetic on ``value · 10^scale`` (``scale`` = decimals carried),
    so values on a bin edge never slip into the neighbouring bin.
    """
    f = 10**scale
    v = df.select((F.col(value).cast(f"decimal(38,{scale})") * f).cast("decimal(38,0)").alias("_v")) \
        .where(F.col("_v").isNotNull())
    bounds = v.agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    span = F.col("_hi") - F.col("_lo")
    num = (F.col("_v") - F.col("_lo")) * F.lit(bins)
    idx = F.when(span == 0, F.lit(1)).otherwise(
        F.least(F.lit(bins), ((num - num % span) / span).cast("long") + 1))
    counts = (attach_scalars(v, bounds).select(idx.cast("int").alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    grid = bounds.select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"),
                         (F.col("_lo") / f).cast("double").alias("_l"),
                         (F.col("_hi") / f).cast("double").alias("_h"))
    w = (F.col("_h") - F.col("_l")) / bins
    out = grid.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("_l") + (F.col("bin") - 1) * w).alias("lower"),
        (F.col("_l") + F.col("bin") * w).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"))
    # No values at all: no bounds, hence no bins.
    return out.where(F.col("lower").isNotNull())


def box_stats(df: DataFrame, value: str, group: Sequence[str] = ()) -> DataFrame:
    """Quartiles (linear interpolation), Tukey whiskers and outlier counts per group.

    Whiskers are the most extreme values within 1.5·IQR of the quartiles;
    outliers are values outside the whiskers.  Quartiles come from exact
    distributed quantiles; whiskers and outliers from two more passes over
    the value counts, with the small per-group tables joined in.
    """
    ungrouped = not group
    group = ["_g"] if ungrouped else list(group)
    if ungrouped:
        df = df.withColumn("_g", F.lit(0))
    vc = materialize(value_counts(df, value, group))
    q = quantiles_from_counts(vc, value, [0.25, 0.5, 0.75], "t", group, materialize=False).select(
        *group, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    vc = vc.withColumn("_x", F.col(value).cast("double"))
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(*group, (F.col("q1") - 1.5 * iqr).alias("_lf"), (F.col("q3") + 1.5 * iqr).alias("_uf"))
    w = vc.join(fences, group, "inner").groupBy(*group).agg(
        F.min(F.when(F.col("_x") >= F.col("_lf"), F.col("_x"))).alias("lower_whisker"),
        F.max(F.when(F.col("_x") <= F.col("_uf"), F.col("_x"))).alias("upper_whisker"))
    out = vc.join(w, group, "inner").groupBy(*group).agg(
        F.sum(F.when((F.col("_x") < F.col("lower_whisker")) | (F.col("_x") > F.col("upper_whisker")),
                     F.col("t")).otherwise(0)).cast("long").alias("outliers"))
    res = q.join(w, group, "left").join(out, group, "left").select(
        *group, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker",
        F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers"))
    return res.drop("_g") if ungrouped else res


def kernel_density(df: DataFrame, value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid of ``points`` over [min, max].

    Bandwidth ``h = s·n^(−1/5)`` with ``s`` the sample standard deviation.
    The values are first reduced to distinct values with counts; each task
    then adds its values' kernels onto the fixed grid with NumPy and emits
    one partial sum per grid point, and a final aggregation adds the
    partials.  NULL density when n < 2 or s = 0.
    """
    vc = materialize(value_counts(df, value).select(F.col(value).cast("double").alias("v"), "t"))
    first = vc.agg(F.sum("t").alias("n"), F.sum(F.col("t") * F.col("v")).alias("sv"),
                   F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n, lo, hi = first["n"] or 0, first["lo"], first["hi"]
    mu = first["sv"] / n if n else None
    ss = vc.agg(F.sum(F.col("t") * (F.col("v") - F.lit(mu)) ** 2).alias("ss")).first()["ss"] if n else None
    s = (ss / (n - 1)) ** 0.5 if n and n > 1 else None
    spark = df.sparkSession
    grid = spark.range(points).select(F.col("id").cast("int").alias("point"))
    if n == 0:
        return grid.select("point", F.lit(None).cast("double").alias("x"),
                           F.lit(None).cast("double").alias("density")).where(F.lit(False))
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    xs = np.array([lo + j * step for j in range(points)])
    if n < 2 or not s:
        return grid.select("point", (F.lit(lo) + F.col("point") * F.lit(step)).alias("x"),
                           F.lit(None).cast("double").alias("density"))
    h = s * n ** (-0.2)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros(points)
        for b in batches:
            v = b["v"].to_numpy(dtype="float64")
            t = b["t"].to_numpy(dtype="float64")
            for start in range(0, len(v), 4096):
                z = (xs[None, :] - v[start:start + 4096, None]) / h
                acc += (t[start:start + 4096, None] * np.exp(-0.5 * z * z)).sum(axis=0)
        yield pd.DataFrame({"point": np.arange(points, dtype="int32"), "k": acc})

    sums = vc.mapInPandas(partial, "point int, k double").groupBy("point").agg(F.sum("k").alias("k"))
    norm = 1.0 / (n * h * np.sqrt(2 * np.pi))
    return grid.join(sums, "point", "left").select(
        "point", (F.lit(lo) + F.col("point") * F.lit(step)).alias("x"),
        (F.coalesce("k", F.lit(0.0)) * F.lit(norm)).alias("density")).orderBy("point")
