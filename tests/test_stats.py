"""Rank tests, chi-square, correlation and normality against known answers and invariants."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderscope.functions.distributions import chi2_upper_tail, normal_upper_tail, t_two_sided_p
from orderscope.operators.ranks import exact_quantiles, midranks, value_counts
from orderscope.plans import hypothesis as H

A = [5, 5, 4, 4, 3, 5, 2, 4, 5, 3]
B = [1, 2, 3, 1, 4, 2, 1, 3, 5]
C = [3, 3, 4, 2, 2, 5, 4, 3, 1]


@pytest.fixture(scope="module")
def groups(spark):
    rows = [(0, float(x)) for x in A] + [(1, float(x)) for x in B] + [(2, float(x)) for x in C]
    return spark.createDataFrame(rows, "g int, v double")


def test_tail_functions():
    assert math.isclose(normal_upper_tail(2.252471), 0.012146, abs_tol=1e-6)
    assert math.isclose(chi2_upper_tail(6.297213, 2), 0.042912, abs_tol=1e-6)
    assert math.isclose(chi2_upper_tail(4.32, 1), 0.037667, abs_tol=1e-6)
    assert math.isclose(t_two_sided_p(2.488684, 3), 0.088587, abs_tol=1e-6)
    # Even degrees of freedom have a closed form.
    x = 7.3
    closed = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(3))
    assert math.isclose(chi2_upper_tail(x, 6), closed, rel_tol=1e-10)


def test_mann_whitney_known_answer(groups):
    r = H.mann_whitney(groups, "v", "g", 0, 1).first()
    assert (r["n_a"], r["n_b"], r["u"]) == (10, 9, 72.5)
    assert math.isclose(r["z"], 2.252471, abs_tol=1e-6)
    assert math.isclose(r["p_value"], 0.012146, abs_tol=1e-6)
    assert math.isclose(r["cliffs_delta"], 0.611111, abs_tol=1e-6)
    assert (r["median_a"], r["median_b"], r["magnitude"]) == (4.0, 2.0, "large")


def test_u_statistics_add_up(groups):
    ab = H.mann_whitney(groups, "v", "g", 0, 1).first()["u"]
    ba = H.mann_whitney(groups, "v", "g", 1, 0).first()["u"]
    assert ab + ba == len(A) * len(B)


def test_u_matches_pair_counting(groups):
    wins = sum((x > y) + 0.5 * (x == y) for x in A for y in B)
    assert H.mann_whitney(groups, "v", "g", 0, 1).first()["u"] == wins


def test_mann_whitney_empty_group_is_null(groups):
    r = H.mann_whitney(groups, "v", "g", 0, 7).first()
    assert r["n_b"] == 0 and r["u"] is None and r["p_value"] is None and r["cliffs_delta"] is None


def test_kruskal_known_answer(groups):
    r = H.kruskal_wallis(groups, "v", "g").first()
    assert (r["groups"], r["n"]) == (3, 28)
    assert math.isclose(r["h"], 6.297213, abs_tol=1e-6)
    assert math.isclose(r["p_value"], 0.042912, abs_tol=1e-6)
    assert math.isclose(r["eta_squared"], 0.171889, abs_tol=1e-6)


def test_pairwise_is_bonferroni_adjusted(groups):
    rows = H.pairwise_mann_whitney(groups.withColumn("g", F.col("g").cast("string")), "v", "g").collect()
    assert [(r["state_a"], r["state_b"]) for r in rows] == [("0", "1"), ("0", "2"), ("1", "2")]
    assert rows[0]["u"] == 72.5
    for r in rows:
        assert math.isclose(r["p_adjusted"], min(1.0, 3 * r["p_value"]), rel_tol=1e-12)
        assert r["significant"] == (r["p_adjusted"] < 0.05)


def test_chi_square_known_answers(spark):
    rows = [("r0", "x")] * 30 + [("r0", "y")] * 10 + [("r1", "x")] * 20 + [("r1", "y")] * 20 + [("r2", "x")] * 10
    df = spark.createDataFrame(rows, "a string, b string")
    r = H.chi_square(df, "a", "b").first()
    assert (r["n"], r["dof"]) == (90, 2)
    assert math.isclose(r["chi2"], 11.25, abs_tol=1e-9)
    assert math.isclose(r["p_value"], 0.003607, abs_tol=1e-6)
    assert math.isclose(r["cramers_v"], 0.353553, abs_tol=1e-6)
    y = H.chi_square(df.where("a != 'r2'"), "a", "b").first()
    assert y["dof"] == 1 and math.isclose(y["chi2"], 4.32, abs_tol=1e-9)
    assert math.isclose(y["p_value"], 0.037667, abs_tol=1e-6)
    assert math.isclose(y["cramers_v"], 0.232379, abs_tol=1e-6)
    one = H.chi_square(df.where("a = 'r0'"), "a", "b").first()
    assert one["dof"] == 0 and one["chi2"] is None and one["p_value"] is None


def test_spearman_known_answer_and_constant(spark):
    df = spark.createDataFrame([(1., 5.), (2., 6.), (3., 7.), (4., 8.), (5., 7.)], "x double, y double")
    r = H.spearman(df, "x", "y").first()
    assert math.isclose(r["rho"], 0.820783, abs_tol=1e-6)
    assert math.isclose(r["t"], 2.488684, abs_tol=1e-6)
    assert math.isclose(r["p_value"], 0.088587, abs_tol=1e-6)
    flat = spark.createDataFrame([(1., 5.), (2., 5.), (3., 5.)], "x double, y double")
    assert H.spearman(flat, "x", "y").first()["rho"] is None


def test_spearman_matches_pandas_on_ties(spark):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({"x": rng.integers(0, 20, 400).astype(float), "y": rng.integers(0, 9, 400).astype(float)})
    got = H.spearman(spark.createDataFrame(pdf), "x", "y").first()["rho"]
    assert math.isclose(got, pdf["x"].rank().corr(pdf["y"].rank()), abs_tol=1e-9)


def test_normality_known_answer(spark):
    vals = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    r = H.normality(spark.createDataFrame([(float(v),) for v in vals], "v double"), "v").first()
    assert math.isclose(r["k2"], 13.034263, abs_tol=1e-6)
    assert math.isclose(r["p_value"], 0.001478, abs_tol=1e-6)
    short = H.normality(spark.createDataFrame([(float(v),) for v in vals[:7]], "v double"), "v").first()
    assert short["k2"] is None


def test_midranks_match_pandas_and_sum(spark):
    rng = np.random.default_rng(3)
    vals = rng.integers(0, 50, 3000).astype(float)
    df = spark.createDataFrame(pd.DataFrame({"v": vals}))
    ranks = midranks(value_counts(df, "v"), "v", buckets=8).toPandas()
    expected = pd.Series(vals).rank().groupby(vals).first()
    got = ranks.set_index("v")["rank"].sort_index()
    assert np.allclose(got.values, expected.sort_index().values)
    n = len(vals)
    assert math.isclose((ranks["rank"] * ranks["t"]).sum(), n * (n + 1) / 2)


def test_quantiles_match_numpy_and_survive_repartition(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"g": rng.integers(0, 4, 2000), "v": rng.normal(10, 3, 2000).round(1)})
    df = spark.createDataFrame(pdf)
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    for frame in (df, df.repartition(7)):
        got = exact_quantiles(frame, "v", probs, ["g"], buckets=5).toPandas().set_index("g").sort_index()
        want = pdf.groupby("g")["v"].quantile(probs).unstack()
        assert np.allclose(got[[f"q{i}" for i in range(5)]].values, want.values)
        assert list(got["n"]) == list(pdf.groupby("g").size())
