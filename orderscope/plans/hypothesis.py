"""Hypothesis tests as Spark jobs.

Every test reduces the rows on the cluster to value counts, ranks the
distinct values with the distributed midrank operator, and sums what the
statistic needs into one small row.  Only those few result rows go through
the tail-probability functions.  Formulas follow the large-sample normal and
chi-square approximations (Mann and Whitney 1947; Kruskal and Wallis 1952;
D'Agostino, Belanger and D'Agostino 1990), with tie corrections.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import lookups
from ..functions.distributions import chi2_upper_tail_col, normal_upper_tail_col, t_two_sided_col
from ..functions.exact import share
from ..functions.labels import magnitude
from ..operators.frequencies import crosstab
from ..operators.materialize import materialize
from ..operators.ranks import midranks, quantiles_from_counts
from ..operators.scalars import attach_scalars
from .profiling import top_states


def _d(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


# ----------------------------------------------------------------------------
# Mann–Whitney U
# ----------------------------------------------------------------------------

def _mw_from_sums(n_a: Column, n_b: Column, r_a: Column, ties: Column, two_sided: bool) -> dict[str, Column]:
    n = n_a + n_b
    u = r_a - n_a * (n_a + 1) / 2
    var = n_a * n_b / 12 * ((n + 1) - ties / (n * (n - 1)))
    sigma = F.when((n_a > 0) & (n_b > 0) & (var > 0), F.sqrt(var))
    mu = n_a * n_b / 2
    if two_sided:
        z = (F.greatest(u, n_a * n_b - u) - mu - 0.5) / sigma
        p = F.least(F.lit(1.0), 2 * normal_upper_tail_col(z))
    else:
        z = (u - mu - 0.5) / sigma
        p = normal_upper_tail_col(z)
    ok = sigma.isNotNull()
    return {"u": F.when(ok, u), "z": z, "p_value": F.when(ok, p), "sigma": sigma}


def mann_whitney(df: DataFrame, value: str, group: str, a, b, two_sided: bool = False) -> DataFrame:
    """Mann–Whitney test of ``value`` between rows with ``group == a`` and ``group == b``.

    One-sided (default) tests that group a tends to exceed group b.  Returns
    one row: n_a, n_b, u (of a), z, p_value, median_a, median_b, cliffs_delta,
    magnitude.  An empty group or no variance gives NULL statistics.
    """
    rows = df.where(F.col(value).isNotNull() & F.col(group).isin(a, b))
    counts = rows.groupBy(value).agg(F.count_if(F.col(group) == a).alias("_na"),
                                     F.count_if(F.col(group) == b).alias("_nb"))
    counts = materialize(counts.withColumn("t", F.col("_na") + F.col("_nb")))
    ranked = midranks(counts, value, materialize=False)
    sums = ranked.agg(_d(F.sum("_na")).alias("n_a"), _d(F.sum("_nb")).alias("n_b"),
                      F.sum(_d("_na") * F.col("rank")).alias("r_a"),
                      F.sum(_d("t") ** 3 - _d("t")).alias("ties"))
    st = _mw_from_sums(F.coalesce("n_a", F.lit(0.0)), F.coalesce("n_b", F.lit(0.0)),
                       F.col("r_a"), F.col("ties"), two_sided)
    sides = counts.select(value, F.explode(F.array(
        F.struct(F.lit("a").alias("_side"), F.col("_na").alias("t")),
        F.struct(F.lit("b").alias("_side"), F.col("_nb").alias("t")))).alias("_s")).select(
        value, "_s._side", "_s.t").where(F.col("t") > 0)
    med = quantiles_from_counts(sides, value, [0.5], "t", ["_side"])
    medians = med.agg(F.max(F.when(F.col("_side") == "a", F.col("q0"))).alias("median_a"),
                      F.max(F.when(F.col("_side") == "b", F.col("q0"))).alias("median_b"))
    delta = F.when(st["u"].isNotNull(), 2 * st["u"] / (F.col("n_a") * F.col("n_b")) - 1)
    out = attach_scalars(sums, medians).select(
        F.coalesce("n_a", F.lit(0.0)).cast("long").alias("n_a"),
        F.coalesce("n_b", F.lit(0.0)).cast("long").alias("n_b"),
        st["u"].alias("u"), st["z"].alias("z"), st["p_value"].alias("p_value"),
        "median_a", "median_b", delta.alias("cliffs_delta"))
    return out.withColumn("magnitude", magnitude("cliffs_delta", lookups.CLIFF_CUTS))


def lateness_score_mann_whitney(fact: DataFrame) -> DataFrame:
    """One-sided test that on-time orders (a) score higher than late ones (b)."""
    return mann_whitney(fact.where(F.col("review_score").isNotNull()), "review_score", "is_late", 0, 1)


# ----------------------------------------------------------------------------
# Kruskal–Wallis H and pairwise follow-ups
# ----------------------------------------------------------------------------

def kruskal_wallis(df: DataFrame, value: str, group: str) -> DataFrame:
    """Kruskal–Wallis H across the groups present, with eta squared.

    Returns one row: groups, n, h, p_value, eta_squared, magnitude.
    """
    rows = df.where(F.col(value).isNotNull() & F.col(group).isNotNull())
    per = materialize(rows.groupBy(value, group).agg(F.count(F.lit(1)).alias("_n")))
    t = per.groupBy(value).agg(F.sum("_n").alias("t"))
    ranked = midranks(t, value).select(value, "rank", "t")
    ties = ranked.agg(F.sum(_d("t") ** 3 - _d("t")).alias("ties"), _d(F.sum("t")).alias("N"))
    r = per.join(ranked.select(value, "rank"), value, "inner").groupBy(group).agg(
        _d(F.sum("_n")).alias("n_i"), F.sum(_d("_n") * F.col("rank")).alias("r_i"))
    g = attach_scalars(r, ties).agg(
        F.count(F.lit(1)).alias("groups"), F.first("N").alias("N"), F.first("ties").alias("ties"),
        F.sum(F.col("n_i") * (F.col("r_i") / F.col("n_i") - (F.col("N") + 1) / 2) ** 2).alias("_ss"))
    n, k = F.col("N"), F.col("groups")
    denom = 1 - F.col("ties") / (n ** 3 - n)
    h = F.when((k >= 2) & (denom > 0), 12 / (n * (n + 1)) * F.col("_ss") / denom)
    out = g.select(
        F.col("groups").cast("int").alias("groups"), F.coalesce(n, F.lit(0.0)).cast("long").alias("n"),
        h.alias("h"), chi2_upper_tail_col(h, (k - 1).cast("double")).alias("p_value"),
        F.when(h.isNotNull() & (n > k), (h - k + 1) / (n - k)).alias("eta_squared"))
    return out.withColumn("magnitude", F.when(F.col("eta_squared").isNotNull(), magnitude(
        F.col("eta_squared"), lookups.ETA_SQUARED_CUTS)))


def _busiest_states_freight(fact: DataFrame, k: int) -> DataFrame:
    return (fact.join(F.broadcast(top_states(fact, k)), "customer_state", "left_semi")
            .where(F.col("freight").isNotNull()).select("customer_state", "freight"))


def freight_state_kruskal(fact: DataFrame, k: int = 5) -> DataFrame:
    """Kruskal–Wallis of freight across the ``k`` busiest destination states."""
    return kruskal_wallis(_busiest_states_freight(fact, k), "freight", "customer_state")


def pairwise_mann_whitney(df: DataFrame, value: str, group: str, alpha: float = 0.05) -> DataFrame:
    """Two-sided Mann–Whitney for every pair of groups, Bonferroni-adjusted.

    Values are re-ranked within each pair.  Each group's value counts are
    sent to the pairs that contain it (a group meets ``k − 1`` pairs), and all
    pairs are ranked in one job, partitioned by pair.
    """
    rows = df.where(F.col(value).isNotNull() & F.col(group).isNotNull())
    per = materialize(rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n")))
    # Number the k group levels 1..k (k is small: the groups under test), let
    # level i list the partners i+1..k, and find each partner by its number:
    # an equi-join, so no nested-loop comparison of every level with every level.
    levels = per.select(F.col(group).alias("_lvl")).distinct()
    numbered = levels.select("_lvl", F.row_number().over(Window.orderBy("_lvl")).alias("_i"),
                             F.count(F.lit(1)).over(Window.partitionBy(F.lit(0))).alias("_k"))
    partners = F.when(F.col("_i") < F.col("_k"), F.sequence(F.col("_i") + 1, F.col("_k")))
    wants = numbered.select(F.col("_lvl").alias("state_a"), F.explode(partners).alias("_j"))
    pairs = wants.join(numbered.select(F.col("_lvl").alias("state_b"), F.col("_i").alias("_j")), "_j", "inner") \
        .select("state_a", "state_b")
    sides = pairs.select("state_a", "state_b", F.explode(F.array(
        F.struct(F.col("state_a").alias("_g"), F.lit(True).alias("_is_a")),
        F.struct(F.col("state_b").alias("_g"), F.lit(False).alias("_is_a")))).alias("_s")).select(
        "state_a", "state_b", F.col("_s._g").alias(group), F.col("_s._is_a").alias("_is_a"))
    pc = (per.join(sides, group, "inner")
          .groupBy("state_a", "state_b", value)
          .agg(F.sum(F.when(F.col("_is_a"), F.col("_n")).otherwise(0)).alias("_na"),
               F.sum(F.when(~F.col("_is_a"), F.col("_n")).otherwise(0)).alias("_nb")))
    pc = pc.withColumn("t", F.col("_na") + F.col("_nb"))
    ranked = midranks(pc, value, group=["state_a", "state_b"])
    sums = ranked.groupBy("state_a", "state_b").agg(
        _d(F.sum("_na")).alias("n_a"), _d(F.sum("_nb")).alias("n_b"),
        F.sum(_d("_na") * F.col("rank")).alias("r_a"), F.sum(_d("t") ** 3 - _d("t")).alias("ties"))
    st = _mw_from_sums(F.col("n_a"), F.col("n_b"), F.col("r_a"), F.col("ties"), two_sided=True)
    res = sums.select("state_a", "state_b", st["u"].alias("u"), st["p_value"].alias("p_value"))
    m = F.count(F.lit(1)).over(_family())
    return (res.withColumn("p_adjusted", F.least(F.lit(1.0), F.col("p_value") * m))
            .withColumn("significant", F.col("p_adjusted") < alpha)
            .orderBy("state_a", "state_b"))


def _family():
    # The family is the set of pair results: k·(k−1)/2 rows.
    return Window.partitionBy(F.lit(0))


def freight_state_pairwise(fact: DataFrame, k: int = 5) -> DataFrame:
    """Pairwise two-sided Mann–Whitney of freight among the ``k`` busiest states."""
    return pairwise_mann_whitney(_busiest_states_freight(fact, k), "freight", "customer_state")


# ----------------------------------------------------------------------------
# Chi-square independence
# ----------------------------------------------------------------------------

def crosstab_counts(df: DataFrame, row: str, col: str) -> DataFrame:
    """Observed cell counts of two non-NULL categorical columns."""
    return (df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
            .groupBy(row, col).agg(F.count(F.lit(1)).alias("o")))


def chi_square(df: DataFrame, row: str, col: str) -> DataFrame:
    """Chi-square test of independence with Cramér's V.

    Expected counts are computed for every (row level, column level) cell,
    empty ones included; with one degree of freedom each |O − E| is reduced
    by up to 0.5 (Yates).  The column levels (few) are attached to each row
    level as one small array, so the full grid never depends on data size.
    """
    cells = materialize(crosstab_counts(df, row, col))
    rtot = cells.groupBy(row).agg(F.sum("o").alias("_r"))
    ctot = cells.groupBy(col).agg(F.sum("o").alias("_c"))
    clist = ctot.agg(F.collect_list(F.struct(F.col(col).alias("lvl"), F.col("_c").alias("c"))).alias("_cols"),
                     F.count(F.lit(1)).alias("_nc"), F.sum("_c").alias("_n"))
    grid = attach_scalars(rtot, clist).select(row, "_r", "_nc", "_n", F.explode("_cols").alias("_x")).select(
        row, "_r", "_nc", "_n", F.col("_x.lvl").alias(col), F.col("_x.c").alias("_c"))
    full = grid.join(cells, [row, col], "left").withColumn("o", F.coalesce("o", F.lit(0)))
    dims = full.agg(F.count_distinct(row).alias("r"), F.max("_nc").alias("c"), F.max("_n").alias("_nn"))
    dof = (F.col("r") - 1) * (F.col("c") - 1)
    e = _d("_r") * _d("_c") / _d("_n")
    yates = F.when(dof == 1, F.lit(0.5)).otherwise(F.lit(0.0))
    term = F.pow(F.greatest(F.abs(_d("o") - e) - yates, F.lit(0.0)), 2) / e
    stats = attach_scalars(full, dims).agg(
        F.max("_nn").alias("n"), F.max("r").alias("r"), F.max("c").alias("c"), F.sum(term).alias("_chi2"))
    k = F.least(F.col("r"), F.col("c"))
    chi2 = F.when(dof > 0, F.col("_chi2"))
    v = F.when(chi2.isNotNull() & (k > 1), F.sqrt(chi2 / (_d("n") * (k - 1))))
    out = stats.select(F.coalesce("n", F.lit(0)).cast("long").alias("n"), F.coalesce(dof, F.lit(0)).cast("int")
                       .alias("dof"), chi2.alias("chi2"), v.alias("cramers_v"))
    out = out.withColumn("p_value", F.when(F.col("chi2").isNotNull(),
                                           chi2_upper_tail_col(F.col("chi2"), _d("dof"))))
    return out.select("n", "dof", "chi2", "p_value", "cramers_v").withColumn(
        "magnitude", magnitude("cramers_v", lookups.CORRELATION_CUTS))


def _payment_review_rows(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("payment_type").isNotNull() & F.col("is_bad_review").isNotNull())


def payment_bad_review_chi_square(fact: DataFrame) -> DataFrame:
    """Chi-square test of main payment type against bad review."""
    return chi_square(_payment_review_rows(fact), "payment_type", "is_bad_review")


def payment_review_crosstab(fact: DataFrame) -> DataFrame:
    """Payment type × bad review counts, absent cells as 0."""
    return crosstab(_payment_review_rows(fact), "payment_type", "is_bad_review", [0, 1]).select(
        "payment_type", F.col("0").alias("good"), F.col("1").alias("bad")).orderBy("payment_type")


PAYMENT_REVIEW_CROSSTAB_SQL = """
SELECT payment_type, count(*) FILTER (WHERE is_bad_review = 0) AS good,
       count(*) FILTER (WHERE is_bad_review = 1) AS bad
FROM fact_orders WHERE payment_type IS NOT NULL AND is_bad_review IS NOT NULL GROUP BY 1"""


def bad_review_rate_by_payment(fact: DataFrame) -> DataFrame:
    """Bad-review rate and orders per payment type on the chi-square test's rows."""
    rows = _payment_review_rows(fact)
    return rows.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("is_bad_review") == 1).alias("bad_orders")
    ).select("payment_type", "orders", "bad_orders",
             share(F.col("bad_orders"), F.col("orders")).alias("bad_review_rate")
             ).orderBy(F.col("bad_review_rate").desc())


BAD_REVIEW_RATE_BY_PAYMENT_SQL = """
SELECT payment_type, count(*) AS orders, count(*) FILTER (WHERE is_bad_review = 1) AS bad_orders,
       count(*) FILTER (WHERE is_bad_review = 1) / count(*) AS bad_review_rate
FROM fact_orders WHERE payment_type IS NOT NULL AND is_bad_review IS NOT NULL GROUP BY 1"""


# ----------------------------------------------------------------------------
# Spearman rank correlation
# ----------------------------------------------------------------------------

def spearman(df: DataFrame, x: str, y: str) -> DataFrame:
    """Spearman's rho (Pearson on midranks) with a two-sided t test.

    Rows are first reduced to distinct (x, y) pairs with weights, so repeated
    pairs and hot values cost one row each; each column is ranked on its own
    value counts and the ranks are joined back to the pairs.
    """
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    pairs = materialize(rows.groupBy(x, y).agg(F.count(F.lit(1)).alias("_w")))
    rx = midranks(pairs.groupBy(x).agg(F.sum("_w").alias("t")), x).select(x, F.col("rank").alias("_rx"))
    ry = midranks(pairs.groupBy(y).agg(F.sum("_w").alias("t")), y).select(y, F.col("rank").alias("_ry"))
    j = pairs.join(rx, x, "inner").join(ry, y, "inner")
    # Ranks average (n + 1) / 2; measured from there, their squares do not cancel and a constant column gives 0.
    centre = (pairs.agg(F.sum("_w")).first()[0] or 0) / 2 + 0.5
    j = j.withColumn("_rx", F.col("_rx") - F.lit(centre)).withColumn("_ry", F.col("_ry") - F.lit(centre))
    w = _d("_w")
    s = j.agg(F.sum(w).alias("n"), F.sum(w * F.col("_rx")).alias("sx"), F.sum(w * F.col("_ry")).alias("sy"),
              F.sum(w * F.col("_rx") ** 2).alias("sxx"), F.sum(w * F.col("_ry") ** 2).alias("syy"),
              F.sum(w * F.col("_rx") * F.col("_ry")).alias("sxy"))
    n = F.col("n")
    cov = F.col("sxy") / n - (F.col("sx") / n) * (F.col("sy") / n)
    vx = F.col("sxx") / n - (F.col("sx") / n) ** 2
    vy = F.col("syy") / n - (F.col("sy") / n) ** 2
    rho_raw = F.when((n >= 3) & (vx > 0) & (vy > 0), cov / F.sqrt(vx * vy))
    rho = F.when(rho_raw > 1, F.lit(1.0)).when(rho_raw < -1, F.lit(-1.0)).otherwise(rho_raw)
    out = s.select(F.coalesce(n, F.lit(0.0)).cast("long").alias("n"), rho.alias("rho"))
    t = F.when(F.abs("rho") < 1, F.col("rho") * F.sqrt((_d("n") - 2) / (1 - F.col("rho") ** 2)))
    out = out.withColumn("t", t)
    p = F.when(F.col("rho").isNull(), F.lit(None)).when(F.abs("rho") == 1, F.lit(0.0)).otherwise(
        t_two_sided_col(F.col("t"), _d("n") - 2))
    return out.withColumn("p_value", p).withColumn("magnitude", magnitude("rho", lookups.CORRELATION_CUTS))


def freight_lead_spearman(fact: DataFrame) -> DataFrame:
    """Spearman correlation of freight and lead time over orders with positive lead time."""
    rows = fact.where(F.col("freight").isNotNull() & F.col("lead_days").isNotNull() & (F.col("lead_days") > 0))
    return spearman(rows, "freight", "lead_days")


# ----------------------------------------------------------------------------
# Normality
# ----------------------------------------------------------------------------

def normality(df: DataFrame, value: str, name: str | None = None) -> DataFrame:
    """D'Agostino–Pearson K² test from the population skewness and excess kurtosis."""
    v = _d(value)
    m = df.where(F.col(value).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.skewness(v).alias("skewness"), F.kurtosis(v).alias("excess_kurtosis"),
        F.var_pop(v).alias("_var"))
    n, g, b2 = _d("n"), F.col("skewness"), F.col("excess_kurtosis") + 3
    y = g * F.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta2 = 3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = F.sqrt(2 * (beta2 - 1)) - 1
    z1 = F.asinh(y * F.sqrt((w2 - 1) / 2)) / F.sqrt(F.log(w2) / 2)
    e = 3 * (n - 1) / (n + 1)
    var_b2 = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    x = (b2 - e) / F.sqrt(var_b2)
    sb1 = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / sb1 * (2 / sb1 + F.sqrt(1 + 4 / (sb1 * sb1)))
    term2 = F.cbrt((1 - 2 / a) / (1 + x * F.sqrt(2 / (a - 4))))
    z2 = (1 - 2 / (9 * a) - term2) / F.sqrt(2 / (9 * a))
    ok = (F.col("n") >= 8) & (F.col("_var") > 0)
    k2 = F.when(ok, z1 * z1 + z2 * z2)
    return m.select(F.lit(name or value).alias("variable"), F.col("n").cast("long").alias("n"),
                    "skewness", "excess_kurtosis", k2.alias("k2"), F.exp(-k2 / 2).alias("p_value"))


def normality_tests(fact: DataFrame) -> DataFrame:
    """Normality of review score and of freight on the fact."""
    return normality(fact, "review_score").unionByName(normality(fact, "freight"))


# ----------------------------------------------------------------------------
# Summary
# ----------------------------------------------------------------------------

def _decision(p: Column) -> Column:
    return F.when(p.isNull(), F.lit(None)).when(p < 0.05, F.lit("reject H0")).otherwise(F.lit("keep H0"))


def hypothesis_summary(fact: DataFrame) -> DataFrame:
    """The four hypotheses with test, p-value, effect size, magnitude and decision.

    The fact columns the tests read are materialized once, so the four tests
    share one computation of the fact.
    """
    fact = materialize(fact.select("review_score", "is_late", "customer_state", "freight", "lead_days",
                                   "payment_type", "is_bad_review"))
    parts = [
        lateness_score_mann_whitney(fact).select(
            F.lit("H1").alias("hypothesis"), F.lit("mann-whitney").alias("test"), "p_value",
            F.lit("cliffs_delta").alias("effect_name"), F.col("cliffs_delta").alias("effect_size"), "magnitude"),
        freight_state_kruskal(fact).select(
            F.lit("H2").alias("hypothesis"), F.lit("kruskal-wallis").alias("test"), "p_value",
            F.lit("eta_squared").alias("effect_name"), F.col("eta_squared").alias("effect_size"), "magnitude"),
        payment_bad_review_chi_square(fact).select(
            F.lit("H3").alias("hypothesis"), F.lit("chi-square").alias("test"), "p_value",
            F.lit("cramers_v").alias("effect_name"), F.col("cramers_v").alias("effect_size"), "magnitude"),
        freight_lead_spearman(fact).select(
            F.lit("H4").alias("hypothesis"), F.lit("spearman").alias("test"), "p_value",
            F.lit("rho").alias("effect_name"), F.col("rho").alias("effect_size"), "magnitude"),
    ]
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.withColumn("decision", _decision(F.col("p_value")))


# Kruskal–Wallis over five groups has four degrees of freedom, whose chi-square
# tail has the closed form exp(-h/2)·(1 + h/2).
FREIGHT_STATE_KRUSKAL_SQL = """
WITH top AS (SELECT customer_state FROM fact_orders GROUP BY 1 ORDER BY count(*) DESC, customer_state LIMIT 5),
  r AS (SELECT customer_state, rank_avg FROM (
          SELECT customer_state,
                 (rank() OVER (ORDER BY freight) + count(*) OVER (PARTITION BY freight) - 1
                  + rank() OVER (ORDER BY freight)) / 2.0 AS rank_avg
          FROM fact_orders WHERE freight IS NOT NULL AND customer_state IN (SELECT customer_state FROM top))),
  t AS (SELECT count(*) AS n FROM fact_orders WHERE freight IS NOT NULL
          AND customer_state IN (SELECT customer_state FROM top) GROUP BY freight),
  tot AS (SELECT sum(n) AS nn, sum(n * n * n - n) AS ties FROM t),
  g AS (SELECT customer_state, count(*) AS ni, sum(rank_avg) AS ri FROM r GROUP BY 1),
  h AS (SELECT count(*) AS k, any_value(tot.nn) AS nn,
               12.0 / (any_value(tot.nn) * (any_value(tot.nn) + 1)) * sum(ni * pow(ri / ni - (tot.nn + 1) / 2.0, 2))
                 / (1 - any_value(tot.ties) / (pow(any_value(tot.nn), 3) - any_value(tot.nn))) AS h
        FROM g CROSS JOIN tot)
SELECT CAST(k AS INTEGER) AS groups, CAST(nn AS BIGINT) AS n, h, exp(-h / 2) * (1 + h / 2) AS p_value,
       (h - k + 1) / (nn - k) AS eta_squared,
       CASE WHEN (h - k + 1) / (nn - k) < 0.06 THEN 'small' WHEN (h - k + 1) / (nn - k) < 0.14 THEN 'medium'
            ELSE 'large' END AS magnitude
FROM h"""


def _normality_sql(col: str, name: str) -> str:
    """D'Agostino–Pearson K² from central moments, for one fact column."""
    return f"""
SELECT '{name}' AS variable, n, g AS skewness, b2 - 3 AS excess_kurtosis, k2, exp(-k2 / 2) AS p_value FROM (
  SELECT n, g, b2, CASE WHEN n >= 8 AND m2 > 0 THEN z1 * z1 + z2 * z2 END AS k2 FROM (
    SELECT n, g, b2, m2,
      asinh(y * sqrt((w2 - 1) / 2)) / sqrt(ln(w2) / 2) AS z1,
      (1 - 2 / (9 * a) - cbrt((1 - 2 / a) / (1 + x * sqrt(2 / (a - 4))))) / sqrt(2 / (9 * a)) AS z2
    FROM (
      SELECT *, 6 + 8 / sb1 * (2 / sb1 + sqrt(1 + 4 / (sb1 * sb1))) AS a FROM (
        SELECT *, g * sqrt((n + 1) * (n + 3) / (6 * (n - 2))) AS y,
               sqrt(2 * (3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3)
                         / ((n - 2) * (n + 5) * (n + 7) * (n + 9)) - 1)) - 1 AS w2,
               (b2 - 3 * (n - 1) / (n + 1)) / sqrt(24 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))) AS x,
               6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))) AS sb1
        FROM (
          SELECT n, m2, m3 / pow(m2, 1.5) AS g, m4 / (m2 * m2) AS b2 FROM (
            SELECT count(*) * 1.0 AS n, avg(pow(v - mu, 2)) AS m2, avg(pow(v - mu, 3)) AS m3, avg(pow(v - mu, 4)) AS m4
            FROM (SELECT CAST({col} AS DOUBLE) AS v, avg(CAST({col} AS DOUBLE)) OVER () AS mu
                  FROM fact_orders WHERE {col} IS NOT NULL)))))))"""


NORMALITY_TESTS_SQL = _normality_sql("review_score", "review_score") + "\nUNION ALL" + _normality_sql("freight", "freight")
