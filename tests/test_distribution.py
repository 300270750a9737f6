"""Histograms, box plots and density against brute-force NumPy."""

from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from orderscope.operators.distribution import box_stats, histogram, kernel_density


def _brute_hist(vals, bins):
    lo, hi = min(vals), max(vals)
    counts = [0] * bins
    for v in vals:
        if hi == lo:
            counts[0] += 1
            continue
        i = int((v - lo) * bins // (hi - lo))
        counts[min(i, bins - 1)] += 1
    return counts


def test_histogram_edges_and_empty_bins(spark):
    vals = [-30, -30, -5, 0, 0, 1, 29, 30, 59, 60, 60, 60]
    df = spark.createDataFrame([(v,) for v in vals], "d long")
    rows = histogram(df, "d", 60).orderBy("bin").collect()
    assert len(rows) == 60 and [r["count"] for r in rows] == _brute_hist(vals, 60)
    assert (rows[0]["lower"], rows[-1]["upper"]) == (-30.0, 60.0)


def test_histogram_decimal_values_on_edges(spark):
    vals = [Decimal("0.00"), Decimal("1.00"), Decimal("2.00"), Decimal("3.00"), Decimal("10.00")]
    df = spark.createDataFrame([(v,) for v in vals], "f decimal(18,2)")
    rows = histogram(df, "f", 10, scale=2).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [1, 1, 1, 1, 0, 0, 0, 0, 0, 1]


def test_histogram_single_value_and_no_values(spark):
    one = spark.createDataFrame([(3,), (3,)], "d long")
    assert [r["count"] for r in histogram(one, "d", 5).orderBy("bin").collect()] == [2, 0, 0, 0, 0]
    none = spark.createDataFrame([(None,)], "d long")
    assert histogram(none, "d", 5).count() == 0


def test_box_stats_match_numpy(spark):
    rng = np.random.default_rng(11)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 900), "v": np.round(rng.lognormal(3, 0.6, 900), 2)})
    got = box_stats(spark.createDataFrame(pdf), "v", ["g"]).toPandas().set_index("g").sort_index()
    for g, part in pdf.groupby("g"):
        v = np.sort(part["v"].values)
        q1, med, q3 = np.quantile(v, [0.25, 0.5, 0.75])
        iqr = q3 - q1
        lw, uw = v[v >= q1 - 1.5 * iqr].min(), v[v <= q3 + 1.5 * iqr].max()
        row = got.loc[g]
        assert np.allclose([row["q1"], row["median"], row["q3"], row["lower_whisker"], row["upper_whisker"]],
                           [q1, med, q3, lw, uw])
        assert row["outliers"] == ((v < lw) | (v > uw)).sum() and row["n"] == len(v)


def test_kernel_density_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    vals = np.round(rng.gamma(2.0, 10.0, 700), 2)
    df = spark.createDataFrame(pd.DataFrame({"f": vals})).repartition(5)
    got = kernel_density(df, "f", 50).orderBy("point").toPandas()
    n, s = len(vals), vals.std(ddof=1)
    h = s * n ** (-0.2)
    xs = np.linspace(vals.min(), vals.max(), 50)
    dens = np.exp(-0.5 * ((xs[:, None] - vals[None, :]) / h) ** 2).sum(axis=1) / (n * h * np.sqrt(2 * np.pi))
    assert np.allclose(got["x"].values, xs) and np.allclose(got["density"].values, dens, rtol=1e-9)


def test_kernel_density_degenerate(spark):
    one = spark.createDataFrame([(5.0,), (5.0,)], "f double")
    rows = kernel_density(one, "f", 10).collect()
    assert len(rows) == 10 and all(r["density"] is None for r in rows)
    assert kernel_density(one.where(F.col("f") > 9), "f", 10).count() == 0
