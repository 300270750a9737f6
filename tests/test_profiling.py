"""Profiling, analysis and hypothesis jobs checked against pandas brute force on the odd tables."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from orderscope import jobs
from orderscope.sources.schemas import RAW_TABLES


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def pdfs(folder):
    return {n: pd.read_parquet(os.path.join(folder, f"{n}.parquet")) for n in RAW_TABLES}


@pytest.fixture(scope="module")
def fact_pd(spark, folder):
    return jobs.fact(spark, folder).toPandas()


def test_raw_null_profile(spark, folder, pdfs):
    got = {(r["table_name"], r["column_name"]): r for r in jobs.raw_null_profile(spark, folder).collect()}
    want = {}
    for name, df in pdfs.items():
        for col in df.columns:
            n = int(df[col].isna().sum())
            if n:
                want[(name, col)] = (len(df), len(df.columns), n, round(100 * n / len(df) + 1e-12, 2))
    assert set(got) == set(want)
    for key, (rows, cols, nulls, pct) in want.items():
        r = got[key]
        assert (r["rows"], r["columns"], r["nulls"]) == (rows, cols, nulls)
        assert math.isclose(float(r["null_pct"]), pct, abs_tol=0.0051)


def test_raw_duplicate_profile(spark, folder, pdfs):
    got = {r["table_name"]: r for r in jobs.raw_duplicate_profile(spark, folder).collect()}
    for name, df in pdfs.items():
        r = got[name]
        key = df.columns[0]
        assert r["key_column"] == key and r["rows"] == len(df)
        assert r["duplicate_rows"] == int(df.duplicated().sum())
        assert r["distinct_keys"] == df[key].nunique(dropna=False)
        assert r["surplus_key_rows"] == len(df) - df[key].nunique(dropna=False)


def _whole_day(pdfs):
    h = pdfs["order_headers"]
    h = h[h["order_status"].str.lower() == "delivered"].copy()
    for c in ("order_delivered_customer_date", "order_estimated_delivery_date"):
        h[c] = pd.to_datetime(h[c].where(h[c].str.strip() != ""), format="%Y-%m-%d %H:%M:%S")
    h = h.dropna(subset=["order_delivered_customer_date", "order_estimated_delivery_date"])
    secs = (h["order_delivered_customer_date"] - h["order_estimated_delivery_date"]).dt.total_seconds()
    h["delay"] = np.floor(secs / 86400).astype(int)
    return h


def test_late_delay_summary(spark, folder, pdfs):
    d = _whole_day(pdfs)
    late = d.loc[d["delay"] > 0, "delay"]
    r = jobs.late_delay_summary(spark, folder).first()
    assert r["count"] == len(late)
    assert math.isclose(r["mean"], round(late.mean(), 1), abs_tol=1e-9)
    assert math.isclose(r["std"], round(late.std(), 1), abs_tol=1e-9)
    for name, q in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)):
        assert math.isclose(r[name], round(late.quantile(q) + 1e-12, 1), abs_tol=1e-9)
    assert (r["min"], r["max"]) == (float(late.min()), float(late.max()))


def test_delay_histogram_counts_every_row(spark, folder, pdfs):
    d = _whole_day(pdfs)["delay"].clip(-30, 60)
    rows = jobs.delay_histogram(spark, folder).collect()
    assert len(rows) == 60 and sum(r["count"] for r in rows) == len(d)
    assert rows[0]["lower"] == d.min() and rows[-1]["upper"] == d.max()


def test_fact_histograms_totals(spark, folder, fact_pd):
    rows = jobs.fact_histograms(spark, folder).collect()
    score = [r for r in rows if r["variable"] == "review_score"]
    freight = [r for r in rows if r["variable"] == "freight"]
    assert len(score) == 5 and sum(r["count"] for r in score) == fact_pd["review_score"].notna().sum()
    assert len(freight) == 50 and sum(r["count"] for r in freight) == fact_pd["freight"].notna().sum()
    s = fact_pd["review_score"].dropna()
    assert [r["count"] for r in sorted(score, key=lambda r: r["bin"])] == \
        [int((s == k).sum()) for k in range(1, 6)]


def test_mann_whitney_on_fact_matches_pair_counting(spark, folder, fact_pd):
    r = jobs.lateness_score_mann_whitney(spark, folder).first()
    f = fact_pd.dropna(subset=["review_score"])
    a = f.loc[f["is_late"] == 0, "review_score"].to_numpy(float)
    b = f.loc[f["is_late"] == 1, "review_score"].to_numpy(float)
    wins = sum(((a[:, None] > b[None, :]).sum(), 0.5 * (a[:, None] == b[None, :]).sum()))
    assert (r["n_a"], r["n_b"]) == (len(a), len(b))
    assert math.isclose(r["u"], wins)
    assert (r["median_a"], r["median_b"]) == (float(np.median(a)), float(np.median(b)))


def test_kruskal_on_fact_matches_pandas_ranks(spark, folder, fact_pd):
    r = jobs.freight_state_kruskal(spark, folder).first()
    top = fact_pd.groupby("customer_state").size().reset_index(name="n").sort_values(
        ["n", "customer_state"], ascending=[False, True]).head(5)["customer_state"]
    f = fact_pd[fact_pd["customer_state"].isin(top)].dropna(subset=["freight"])
    v = f["freight"].astype(float)
    ranks = v.rank()
    n = len(v)
    t = v.value_counts()
    ss = sum(len(g) * (ranks[g.index].mean() - (n + 1) / 2) ** 2 for _, g in f.groupby("customer_state"))
    h = 12 / (n * (n + 1)) * ss / (1 - ((t ** 3 - t).sum()) / (n ** 3 - n))
    assert r["groups"] == 5 and r["n"] == n and math.isclose(r["h"], h, rel_tol=1e-9)


def test_box_by_state_and_density_shapes(spark, folder, fact_pd):
    box = jobs.freight_box_by_state(spark, folder).collect()
    assert len(box) == 5
    sp = [r for r in box if r["customer_state"] == "SP"][0]
    v = fact_pd.loc[fact_pd["customer_state"] == "SP", "freight"].dropna().astype(float)
    assert sp["n"] == len(v) and math.isclose(sp["median"], v.median())
    dens = jobs.freight_density_curve(spark, folder).collect()
    assert len(dens) == 200 and all(r["density"] >= 0 for r in dens)


def test_sample_is_exact_size_repeatable_and_from_the_fact(spark, folder, fact_pd):
    a = jobs.sample_fact_rows(spark, folder).toPandas()
    b = jobs.sample_fact_rows(spark, folder).toPandas()
    assert len(a) == min(5000, len(fact_pd)) and a["order_id"].is_unique
    assert sorted(a["order_id"]) == sorted(b["order_id"])
    from orderscope.plans.analysis import sample_rows
    small = sample_rows(jobs.fact(spark, folder), n=100).toPandas()
    assert len(small) == 100 and set(small["order_id"]) <= set(fact_pd["order_id"])
    merged = small.merge(fact_pd, on="order_id", suffixes=("", "_f"))
    assert (merged["is_late"] == merged["is_late_f"]).all()


def test_impute_missing_measures(spark, folder, fact_pd, pdfs):
    got = jobs.impute_missing_measures(spark, folder).toPandas().set_index("order_id")
    d_med = fact_pd["distance_km"].dropna().astype(float).median()
    prods = pdfs["products"].set_index("product_id")["product_weight_g"]
    w_med = prods.dropna().median()
    items = pdfs["order_items"][["order_id", "product_id"]].copy()
    items["w"] = items["product_id"].map(prods)
    items["filled"] = items["w"].isna()
    items["w"] = items["w"].fillna(w_med)
    per = items.groupby("order_id").agg(w=("w", "sum"), filled=("filled", "any"))
    assert len(got) == len(fact_pd)
    for _, row in fact_pd.sample(200, random_state=1).iterrows():
        g = got.loc[row["order_id"]]
        want_d = d_med if pd.isna(row["distance_km"]) else float(row["distance_km"])
        assert math.isclose(g["distance_km"], want_d)
        if row["order_id"] in per.index:
            assert math.isclose(g["weight_g"], per.loc[row["order_id"], "w"])
            assert g["imputed"] == (pd.isna(row["distance_km"]) or bool(per.loc[row["order_id"], "filled"]))
        else:
            assert pd.isna(g["weight_g"])


def test_approximations_within_bounds(spark, folder, fact_pd, pdfs):
    q = jobs.approx_lead_time_quantiles(spark, folder).toPandas().set_index("customer_state")
    for state, part in fact_pd.dropna(subset=["lead_days"]).groupby("customer_state"):
        v = np.sort(part["lead_days"].astype(float).to_numpy())
        n = len(v)
        assert q.loc[state, "n"] == n
        for col, p in (("p10", .1), ("p25", .25), ("p50", .5), ("p75", .75), ("p90", .9)):
            rank = np.searchsorted(v, q.loc[state, col], side="right")
            assert abs(rank - p * n) <= max(1, 0.01 * n)
    c = pdfs["customers"].copy()
    c["state"] = c["customer_state"].str.strip().str.upper()
    exact = c.groupby("state").agg(customers=("customer_id", "size"), buyers=("customer_unique_id", "nunique"))
    got = jobs.approx_buyers_by_state(spark, folder).toPandas().set_index("state")
    assert (got["customers"] == exact["customers"]).all()
    assert ((got["buyers"] - exact["buyers"]).abs() <= 0.05 * exact["buyers"]).all()


def test_hypothesis_summary_rows(spark, folder):
    rows = {r["hypothesis"]: r for r in jobs.hypothesis_summary(spark, folder).collect()}
    assert set(rows) == {"H1", "H2", "H3", "H4"}
    assert [rows[h]["test"] for h in ("H1", "H2", "H3", "H4")] == [
        "mann-whitney", "kruskal-wallis", "chi-square", "spearman"]
    for r in rows.values():
        assert r["decision"] == ("reject H0" if r["p_value"] < 0.05 else "keep H0")


def test_dimension_summary_and_segments(spark, folder):
    items = {r["item"]: r["value"] for r in jobs.dimension_summary(spark, folder).collect()}
    cats = jobs.dim_category(spark, folder).toPandas()
    assert items["rows:dim_category"] == len(cats)
    for seg, n in cats.groupby("segment").size().items():
        assert items[f"segment:{seg}"] == n
    cust = jobs.dim_customer(spark, folder).toPandas()
    assert items["repeat_customers"] == (cust["is_repeat"] == 1).sum()
    assert math.isclose(items["repeat_share"], (cust["is_repeat"] == 1).mean())


def test_geography_and_labels(spark, folder, fact_pd):
    geo = jobs.dim_geography(spark, folder).toPandas().set_index("state")
    states = set(fact_pd["customer_state"].dropna()) | set(fact_pd["seller_state"].dropna())
    assert set(geo.index) == states
    assert geo.loc["SP", "state_name"] == "São Paulo" and geo.loc["SP", "region"] == "Sudeste"
    labels = jobs.fact_labels(spark, folder).toPandas()
    assert len(labels) == len(fact_pd) and labels["order_id"].is_unique
    seg = jobs.revenue_by_segment(spark, folder).toPandas()
    assert math.isclose(float(seg["revenue"].sum()), float(fact_pd["paid"].dropna().sum()))


def _mw_two_sided(a, b):
    """Mann–Whitney U of a and its two-sided normal-approximation p, by brute force."""
    allv = np.concatenate([a, b])
    ranks = pd.Series(allv).rank().to_numpy()
    n1, n2, n = len(a), len(b), len(allv)
    u = ranks[:n1].sum() - n1 * (n1 + 1) / 2
    t = pd.Series(allv).value_counts().to_numpy(float)
    sigma = math.sqrt(n1 * n2 / 12 * ((n + 1) - (t ** 3 - t).sum() / (n * (n - 1))))
    z = (max(u, n1 * n2 - u) - n1 * n2 / 2 - 0.5) / sigma
    return u, min(1.0, math.erfc(z / math.sqrt(2)))


def test_pairwise_on_fact_matches_brute_force(spark, folder, fact_pd):
    rows = jobs.freight_state_pairwise(spark, folder).collect()
    top = fact_pd.groupby("customer_state").size().reset_index(name="n").sort_values(
        ["n", "customer_state"], ascending=[False, True]).head(5)["customer_state"]
    f = fact_pd[fact_pd["customer_state"].isin(top)].dropna(subset=["freight"])
    assert len(rows) == 10
    for r in rows:
        a = f.loc[f["customer_state"] == r["state_a"], "freight"].astype(float).to_numpy()
        b = f.loc[f["customer_state"] == r["state_b"], "freight"].astype(float).to_numpy()
        u, p = _mw_two_sided(a, b)
        assert math.isclose(r["u"], u) and math.isclose(r["p_value"], p, rel_tol=1e-9, abs_tol=1e-15)
        assert math.isclose(r["p_adjusted"], min(1.0, 10 * r["p_value"]))


def test_chi_square_on_fact_matches_brute_force(spark, folder, fact_pd):
    r = jobs.payment_bad_review_chi_square(spark, folder).first()
    f = fact_pd.dropna(subset=["payment_type", "is_bad_review"])
    obs = pd.crosstab(f["payment_type"], f["is_bad_review"]).to_numpy(float)
    exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    dof = (obs.shape[0] - 1) * (obs.shape[1] - 1)
    shrink = 0.5 if dof == 1 else 0.0
    chi2 = (np.maximum(np.abs(obs - exp) - shrink, 0) ** 2 / exp).sum()
    assert (r["n"], r["dof"]) == (len(f), dof)
    assert math.isclose(r["chi2"], chi2, rel_tol=1e-9)
    assert math.isclose(r["cramers_v"], math.sqrt(chi2 / (len(f) * (min(obs.shape) - 1))), rel_tol=1e-9)


def test_spearman_on_fact_matches_pandas(spark, folder, fact_pd):
    r = jobs.freight_lead_spearman(spark, folder).first()
    f = fact_pd.dropna(subset=["freight", "lead_days"])
    f = f[f["lead_days"].astype(float) > 0]
    x, y = f["freight"].astype(float), f["lead_days"].astype(float)
    rho = x.rank().corr(y.rank())
    assert r["n"] == len(f) and math.isclose(r["rho"], rho, rel_tol=1e-9)
