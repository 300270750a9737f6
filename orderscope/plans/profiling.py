"""Data profiling of the raw export and the fact.

Raw-table profiles read every row (repeats included, no date cutoff); each
is one or two aggregations per table.  Value distributions (histograms,
quantiles, box plots, density) come from the distributed operators in
``operators.distribution`` and ``operators.ranks``.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_time, period_start, whole_days_between
from ..functions.exact import round_ratio, rounded_pct, share
from ..functions.labels import clip
from ..operators.distribution import box_stats, histogram, kernel_density
from ..operators.frequencies import frequencies
from ..operators.ranks import exact_quantiles
from ..operators.scalars import attach_scalars
from ..operators.staging import best_review
from ..sources.schemas import RAW_SCHEMAS, RAW_TABLES
from .sqltext import pct, rounded


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def raw_null_profile(raw: Mapping[str, DataFrame], tables=RAW_TABLES) -> DataFrame:
    """Per (table, column) with at least one NULL: rows, columns, NULLs, NULL %.

    One aggregation per table computes every column's NULL count at once.
    """
    out = []
    for name in tables:
        df = raw[name]
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
        per_col = agg.select("_rows", F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
            for i, c in enumerate(df.columns)])))
        out.append(per_col.where(F.col("nulls") > 0).select(
            F.lit(name).alias("table_name"), "column_name", F.col("_rows").alias("rows"),
            F.lit(len(df.columns)).cast("int").alias("columns"), F.col("nulls").cast("long").alias("nulls"),
            rounded_pct(F.col("nulls"), F.col("_rows"), 2).alias("null_pct")))
    return _union(out)


def raw_duplicate_profile(raw: Mapping[str, DataFrame], tables=RAW_TABLES) -> DataFrame:
    """Per table: rows, exact repeated rows, distinct first-column keys, surplus key rows.

    Distinctness treats NULLs as equal (a NULL key is one value).
    """
    out = []
    for name in tables:
        df = raw[name]
        key = df.columns[0]
        whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c")).agg(
            F.sum("_c").alias("rows"), F.count(F.lit(1)).alias("_distinct"))
        keys = df.groupBy(key).agg(F.count(F.lit(1)).alias("_c")).agg(F.count(F.lit(1)).alias("distinct_keys"))
        out.append(attach_scalars(whole, keys).select(
            F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
            F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
            (F.coalesce("rows", F.lit(0)) - F.col("_distinct")).cast("long").alias("duplicate_rows"),
            F.col("distinct_keys").cast("long").alias("distinct_keys"),
            (F.coalesce("rows", F.lit(0)) - F.col("distinct_keys")).cast("long").alias("surplus_key_rows")))
    return _union(out)


def _is_delivered(status: str = "order_status"):
    return F.lower(F.col(status)) == "delivered"


def delivery_completeness(order_headers: DataFrame) -> DataFrame:
    """All orders, delivered ones, their share, and delivered ones lacking a delivery time."""
    no_time = F.col("order_delivered_customer_date").isNull() | (F.trim("order_delivered_customer_date") == "")
    return order_headers.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(_is_delivered()).alias("delivered"),
        F.count_if(_is_delivered() & no_time).alias("delivered_without_time"),
    ).select("orders", "delivered", share(F.col("delivered"), F.col("orders")).alias("delivered_share"),
             "delivered_without_time")


DELIVERY_COMPLETENESS_SQL = """
SELECT count(*) AS orders, count(*) FILTER (WHERE lower(order_status) = 'delivered') AS delivered,
       count(*) FILTER (WHERE lower(order_status) = 'delivered') / NULLIF(count(*), 0) AS delivered_share,
       count(*) FILTER (WHERE lower(order_status) = 'delivered'
                        AND (order_delivered_customer_date IS NULL OR trim(order_delivered_customer_date) = ''))
         AS delivered_without_time
FROM order_headers"""


def order_volume_by_month(order_headers: DataFrame) -> DataFrame:
    """Raw orders per purchase month, all statuses, whole history."""
    return (order_headers.groupBy(period_start(parse_time("order_purchase_timestamp"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders")).orderBy("month"))


ORDER_VOLUME_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS DATE) AS month,
       count(*) AS orders
FROM order_headers GROUP BY 1"""


def order_volume_by_year(order_headers: DataFrame) -> DataFrame:
    """Raw orders per purchase year and each year's share of all orders (%)."""
    g = order_headers.groupBy(F.year(parse_time("order_purchase_timestamp")).cast("int").alias("year")) \
        .agg(F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy(F.lit(0)))  # a handful of year rows
    return g.select("year", "orders", rounded_pct(F.col("orders"), total, 2).alias("share_pct")).orderBy("year")


ORDER_VOLUME_BY_YEAR_SQL = f"""
SELECT year, orders, {pct('orders', 'sum(orders) OVER ()')} AS share_pct FROM (
  SELECT CAST(year(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS INTEGER) AS year,
         count(*) AS orders FROM order_headers GROUP BY 1)"""


def order_status_mix(order_headers: DataFrame) -> DataFrame:
    """Raw status values exactly as stored, with counts and shares."""
    return frequencies(order_headers, "order_status", "orders").orderBy(F.col("orders").desc())


ORDER_STATUS_MIX_SQL = """
SELECT order_status, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share
FROM order_headers WHERE order_status IS NOT NULL GROUP BY 1"""


def review_score_mix(order_reviews: DataFrame) -> DataFrame:
    """Raw review rows per score, with share and the overall bad (≤ 3) share."""
    g = frequencies(order_reviews, "review_score", "reviews")
    whole = Window.partitionBy(F.lit(0))  # at most five score rows
    bad = F.sum(F.when(F.col("review_score") <= 3, F.col("reviews")).otherwise(0)).over(whole)
    return g.select("review_score", "reviews", "share",
                    share(bad, F.sum("reviews").over(whole)).alias("bad_share")).orderBy("review_score")


REVIEW_SCORE_MIX_SQL = """
SELECT review_score, count(*) AS reviews, count(*) / sum(count(*)) OVER () AS share,
       sum(CASE WHEN review_score <= 3 THEN count(*) ELSE 0 END) OVER () / sum(count(*)) OVER () AS bad_share
FROM order_reviews WHERE review_score IS NOT NULL GROUP BY 1"""


def whole_day_delays(order_headers: DataFrame) -> DataFrame:
    """Delivered raw orders with both times, and their floored delay in days."""
    delivered = parse_time("order_delivered_customer_date")
    estimated = parse_time("order_estimated_delivery_date")
    return (order_headers.where(_is_delivered())
            .select("order_id", delivered.alias("_d"), estimated.alias("_e"))
            .where(F.col("_d").isNotNull() & F.col("_e").isNotNull())
            .select("order_id", whole_days_between("_e", "_d").alias("delay")))


_WHOLE_DAY_ROWS_SQL = """
SELECT order_id, CAST(floor((epoch(d) - epoch(e)) / 86400) AS BIGINT) AS delay FROM (
  SELECT order_id,
    CASE WHEN trim(order_delivered_customer_date) = '' THEN NULL
         ELSE strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS d,
    CASE WHEN trim(order_estimated_delivery_date) = '' THEN NULL
         ELSE strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS e
  FROM order_headers WHERE lower(order_status) = 'delivered')
WHERE d IS NOT NULL AND e IS NOT NULL"""


def whole_day_lateness(order_headers: DataFrame) -> DataFrame:
    """Orders late by at least one whole day past the estimate, and their rate."""
    return whole_day_delays(order_headers).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("delay") > 0).alias("late_orders")
    ).select("orders", "late_orders", share(F.col("late_orders"), F.col("orders")).alias("late_rate"))


WHOLE_DAY_LATENESS_SQL = f"""
SELECT count(*) AS orders, count(*) FILTER (WHERE delay > 0) AS late_orders,
       count(*) FILTER (WHERE delay > 0) / NULLIF(count(*), 0) AS late_rate
FROM ({_WHOLE_DAY_ROWS_SQL})"""


def _round1(c):
    return F.round(c.cast("double"), 1)


def late_delay_summary(order_headers: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of whole-day delay among late orders."""
    late = whole_day_delays(order_headers).where(F.col("delay") > 0)
    m = late.agg(F.count(F.lit(1)).alias("count"), F.sum("delay").alias("_s"),
                 F.stddev_samp("delay").alias("_sd"), F.min("delay").alias("_min"), F.max("delay").alias("_max"))
    q = exact_quantiles(late, "delay", [0.25, 0.5, 0.75]).drop("n")
    return attach_scalars(m, q).select(
        F.col("count").cast("long").alias("count"),
        round_ratio(F.col("_s"), F.col("count"), 1).cast("double").alias("mean"),
        F.when(F.col("count") >= 2, _round1(F.col("_sd"))).alias("std"),
        _round1(F.col("_min")).alias("min"), _round1(F.col("q0")).alias("q25"),
        _round1(F.col("q1")).alias("median"), _round1(F.col("q2")).alias("q75"),
        _round1(F.col("_max")).alias("max"))


def score_by_lateness_rows(order_headers: DataFrame, order_reviews: DataFrame) -> DataFrame:
    """Whole-day lateness rows joined to each order's best (highest) review score."""
    return (whole_day_delays(order_headers)
            .join(best_review(order_reviews), "order_id", "inner")
            .select("order_id", (F.col("delay") > 0).cast("int").alias("is_late"), "review_score"))


def score_by_lateness(order_headers: DataFrame, order_reviews: DataFrame) -> DataFrame:
    """Score distribution of whole-day-late versus not-late orders (best review per order)."""
    rows = score_by_lateness_rows(order_headers, order_reviews)
    n = F.count(F.lit(1))
    return rows.groupBy("is_late").agg(
        n.alias("orders"),
        F.avg(F.col("review_score").cast("double")).alias("avg_score"),
        F.median(F.col("review_score").cast("double")).alias("median_score"),
        share(F.count_if(F.col("review_score") <= 3), n).alias("bad_rate"),
        *[share(F.count_if(F.col("review_score") == s), n).alias(f"share_{s}") for s in range(1, 6)],
    ).orderBy(F.col("is_late").desc())


SCORE_BY_LATENESS_SQL = f"""
SELECT CAST(w.delay > 0 AS INTEGER) AS is_late, count(*) AS orders, avg(r.s) AS avg_score,
       median(CAST(r.s AS DOUBLE)) AS median_score,
       count(*) FILTER (WHERE r.s <= 3) / count(*) AS bad_rate,
       count(*) FILTER (WHERE r.s = 1) / count(*) AS share_1, count(*) FILTER (WHERE r.s = 2) / count(*) AS share_2,
       count(*) FILTER (WHERE r.s = 3) / count(*) AS share_3, count(*) FILTER (WHERE r.s = 4) / count(*) AS share_4,
       count(*) FILTER (WHERE r.s = 5) / count(*) AS share_5
FROM ({_WHOLE_DAY_ROWS_SQL}) w JOIN (SELECT order_id, max(review_score) AS s FROM order_reviews GROUP BY 1) r
  USING (order_id)
GROUP BY 1"""


JOINS = (
    ("orders-customers", "order_headers", "customer_id", "customers", "customer_id"),
    ("items-products", "order_items", "product_id", "products", "product_id"),
    ("items-sellers", "order_items", "seller_id", "sellers", "seller_id"),
    ("customers-geolocation", "customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
)


def join_expansion(raw: Mapping[str, DataFrame], joins=JOINS) -> DataFrame:
    """Rows before and after each left join, and whether it multiplies rows.

    Computed from key counts on both sides (``Σ n_left · max(1, n_right)``),
    so the expanded join itself is never materialised.
    """
    out = []
    for name, left, lkey, right, rkey in joins:
        lc = raw[left].groupBy(F.col(lkey).alias("_k")).agg(F.count(F.lit(1)).alias("_nl"))
        rc = raw[right].where(F.col(rkey).isNotNull()).groupBy(F.col(rkey).alias("_k")) \
            .agg(F.count(F.lit(1)).alias("_nr"))
        j = lc.join(rc, "_k", "left").agg(
            F.sum("_nl").alias("rows_before"),
            F.sum(F.col("_nl") * F.coalesce("_nr", F.lit(1))).alias("rows_after"))
        out.append(j.select(
            F.lit(name).alias("join_name"), F.coalesce("rows_before", F.lit(0)).cast("long").alias("rows_before"),
            F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_after")))
    return _union(out).withColumn(
        "verdict", F.when(F.col("rows_before") == F.col("rows_after"), F.lit("1:1")).otherwise(F.lit("expanded")))


JOIN_EXPANSION_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS join_name, (SELECT count(*) FROM {left}) AS rows_before,
       (SELECT count(*) FROM {left} l LEFT JOIN {right} r ON l.{lkey} = r.{rkey}) AS rows_after,
       CASE WHEN (SELECT count(*) FROM {left}) =
                 (SELECT count(*) FROM {left} l LEFT JOIN {right} r ON l.{lkey} = r.{rkey})
            THEN '1:1' ELSE 'expanded' END AS verdict"""
    for name, left, lkey, right, rkey in JOINS)


CHILD_TABLES = ("order_items", "order_payments", "order_reviews")


def child_fanout_profile(raw: Mapping[str, DataFrame], tables=CHILD_TABLES) -> DataFrame:
    """Per child table: orders, min/max/median children per order, orders with more than one."""
    out = []
    for name in tables:
        per = raw[name].where(F.col("order_id").isNotNull()).groupBy("order_id") \
            .agg(F.count(F.lit(1)).alias("n"))
        g = per.agg(F.count(F.lit(1)).alias("orders"), F.min("n").alias("min_per_order"),
                    F.max("n").alias("max_per_order"),
                    F.median(F.col("n").cast("double")).alias("median_per_order"),
                    F.count_if(F.col("n") > 1).alias("orders_above_one"))
        out.append(g.select(F.lit(name).alias("table_name"), "orders",
                            F.col("min_per_order").cast("long").alias("min_per_order"),
                            F.col("max_per_order").cast("long").alias("max_per_order"),
                            "median_per_order", "orders_above_one",
                            share(F.col("orders_above_one"), F.col("orders")).alias("share_above_one")))
    return _union(out)


CHILD_FANOUT_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, count(*) AS orders, min(n) AS min_per_order, max(n) AS max_per_order,
       median(CAST(n AS DOUBLE)) AS median_per_order, count(*) FILTER (WHERE n > 1) AS orders_above_one,
       count(*) FILTER (WHERE n > 1) / count(*) AS share_above_one
FROM (SELECT order_id, count(*) AS n FROM {t} WHERE order_id IS NOT NULL GROUP BY 1)"""
    for t in CHILD_TABLES)


def untranslated_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Category names with no exact English translation, with products per name."""
    names = translation.select(F.col("product_category_name").alias("product_category_name")).distinct()
    return (products.where(F.col("product_category_name").isNotNull())
            .join(names, "product_category_name", "left_anti")
            .groupBy("product_category_name").agg(F.count(F.lit(1)).alias("products"))
            .orderBy(F.col("products").desc()))


UNTRANSLATED_CATEGORIES_SQL = """
SELECT product_category_name, count(*) AS products FROM products p
WHERE product_category_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM category_translation t WHERE t.product_category_name = p.product_category_name)
GROUP BY 1"""


def delay_histogram(order_headers: DataFrame, bins: int = 60, lo: int = -30, hi: int = 60) -> DataFrame:
    """Histogram of whole-day delay of delivered raw orders, clamped to [lo, hi]."""
    d = whole_day_delays(order_headers).select(clip("delay", lo, hi).alias("delay"))
    return histogram(d, "delay", bins).orderBy("bin")


def fact_histograms(fact: DataFrame) -> DataFrame:
    """Histograms of review score (5 bins) and freight (50 bins) on the fact."""
    score = histogram(fact, "review_score", 5).select(F.lit("review_score").alias("variable"), "*")
    freight = histogram(fact, "freight", 50, scale=2).select(F.lit("freight").alias("variable"), "*")
    return score.unionByName(freight).orderBy("variable", "bin")


def score_box_by_lateness(order_headers: DataFrame, order_reviews: DataFrame) -> DataFrame:
    """Box-plot statistics of the best review score, whole-day-late versus not."""
    return box_stats(score_by_lateness_rows(order_headers, order_reviews), "review_score", ["is_late"]) \
        .orderBy("is_late")


def top_states(fact: DataFrame, k: int = 5, col: str = "customer_state") -> DataFrame:
    """The ``k`` states with most fact rows (ties by state), before any NULL filtering."""
    return (fact.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.col("_n").desc(), F.col(col).asc_nulls_last()).limit(k).select(col))


def freight_box_by_state(fact: DataFrame, k: int = 5) -> DataFrame:
    """Box-plot statistics of order freight for the ``k`` busiest destination states."""
    rows = fact.join(F.broadcast(top_states(fact, k)), "customer_state", "left_semi") \
        .where(F.col("freight").isNotNull())
    return box_stats(rows, "freight", ["customer_state"]).orderBy("customer_state")


def freight_density_curve(fact: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of order freight on an even grid."""
    return kernel_density(fact, "freight", points)


def _raw_null_sql() -> str:
    parts = []
    for name in RAW_TABLES:
        cols = RAW_SCHEMAS[name].fieldNames()
        for c in cols:
            parts.append(
                f"SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                f"CAST({len(cols)} AS INTEGER) AS columns, count(*) - count({c}) AS nulls, "
                f"{pct(f'count(*) - count({c})', 'count(*)')} AS null_pct FROM {name} "
                f"HAVING count(*) - count({c}) > 0")
    return "\nUNION ALL ".join(parts)


RAW_NULL_PROFILE_SQL = _raw_null_sql()

RAW_DUPLICATE_PROFILE_SQL = "\nUNION ALL ".join(
    f"""SELECT '{name}' AS table_name, '{RAW_SCHEMAS[name].fieldNames()[0]}' AS key_column,
       (SELECT count(*) FROM {name}) AS rows,
       (SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS duplicate_rows,
       (SELECT count(*) FROM (SELECT DISTINCT {RAW_SCHEMAS[name].fieldNames()[0]} FROM {name})) AS distinct_keys,
       (SELECT count(*) FROM {name})
         - (SELECT count(*) FROM (SELECT DISTINCT {RAW_SCHEMAS[name].fieldNames()[0]} FROM {name}))
         AS surplus_key_rows"""
    for name in RAW_TABLES)

LATE_DELAY_SUMMARY_SQL = f"""
SELECT count(*) AS count,
       CAST({rounded('sum(delay)', 'count(*)', 1)} AS DOUBLE) AS mean,
       CASE WHEN count(*) >= 2 THEN round(stddev_samp(delay), 1) END AS std,
       round(CAST(min(delay) AS DOUBLE), 1) AS min, round(quantile_cont(delay, 0.25), 1) AS q25,
       round(quantile_cont(delay, 0.5), 1) AS median, round(quantile_cont(delay, 0.75), 1) AS q75,
       round(CAST(max(delay) AS DOUBLE), 1) AS max
FROM ({_WHOLE_DAY_ROWS_SQL}) WHERE delay > 0"""


def _histogram_sql(values_sql: str, bins: int, scale: int, variable: str | None = None) -> str:
    """Equal-width histogram over ``values_sql`` (one column ``v``), exact integer binning."""
    var = f"'{variable}' AS variable, " if variable else ""
    f = 10**scale
    return f"""
SELECT {var}CAST(b.bin AS INTEGER) AS bin, lo / {f}.0 + (b.bin - 1) * (hi - lo) / {f}.0 / {bins} AS lower,
       lo / {f}.0 + b.bin * (hi - lo) / {f}.0 / {bins} AS upper, count(x.v) AS count
FROM (SELECT min(v) AS lo, max(v) AS hi FROM (SELECT CAST(round(v * {f}) AS HUGEINT) AS v FROM ({values_sql})
      WHERE v IS NOT NULL)) m
CROSS JOIN range(1, {bins} + 1) b(bin)
LEFT JOIN (SELECT CAST(round(v * {f}) AS HUGEINT) AS v FROM ({values_sql}) WHERE v IS NOT NULL) x
  ON b.bin = CASE WHEN m.hi = m.lo THEN 1 ELSE least({bins}, (x.v - m.lo) * {bins} // (m.hi - m.lo) + 1) END
WHERE m.lo IS NOT NULL
GROUP BY b.bin, lo, hi"""


DELAY_HISTOGRAM_SQL = _histogram_sql(
    f"SELECT CASE WHEN delay < -30 THEN -30 WHEN delay > 60 THEN 60 ELSE delay END AS v FROM ({_WHOLE_DAY_ROWS_SQL})",
    60, 0)

FACT_HISTOGRAMS_SQL = (
    _histogram_sql("SELECT review_score AS v FROM fact_orders", 5, 0, "review_score")
    + "\nUNION ALL" + _histogram_sql("SELECT freight AS v FROM fact_orders", 50, 2, "freight"))


def _box_sql(rows_sql: str, group: str, value: str) -> str:
    """CTEs and final SELECT of box-plot statistics (callers prefix ``WITH``)."""
    return f"""
r AS ({rows_sql}),
q AS (SELECT {group} AS g, count(*) AS n, quantile_cont({value}, 0.25) AS q1, quantile_cont({value}, 0.5) AS med,
             quantile_cont({value}, 0.75) AS q3 FROM r GROUP BY 1),
w AS (SELECT q.g, min(CASE WHEN r.{value} >= q.q1 - 1.5 * (q.q3 - q.q1) THEN r.{value} END) AS lw,
             max(CASE WHEN r.{value} <= q.q3 + 1.5 * (q.q3 - q.q1) THEN r.{value} END) AS uw
      FROM r JOIN q ON r.{group} = q.g GROUP BY q.g)
SELECT q.g AS {group}, q.n, q.q1, q.med AS median, q.q3, CAST(w.lw AS DOUBLE) AS lower_whisker,
       CAST(w.uw AS DOUBLE) AS upper_whisker,
       (SELECT count(*) FROM r WHERE r.{group} = q.g AND (r.{value} < w.lw OR r.{value} > w.uw)) AS outliers
FROM q JOIN w ON q.g = w.g"""


SCORE_BOX_BY_LATENESS_SQL = "WITH" + _box_sql(
    f"""SELECT CAST(w.delay > 0 AS INTEGER) AS is_late, CAST(r.s AS DOUBLE) AS review_score
        FROM ({_WHOLE_DAY_ROWS_SQL}) w
        JOIN (SELECT order_id, max(review_score) AS s FROM order_reviews GROUP BY 1) r USING (order_id)""",
    "is_late", "review_score")

_TOP5_SQL = """(SELECT customer_state FROM fact_orders GROUP BY 1
                ORDER BY count(*) DESC, customer_state ASC NULLS LAST LIMIT 5)"""

FREIGHT_BOX_BY_STATE_SQL = "WITH" + _box_sql(
    f"""SELECT customer_state, CAST(freight AS DOUBLE) AS freight FROM fact_orders
        WHERE freight IS NOT NULL AND customer_state IN {_TOP5_SQL}""",
    "customer_state", "freight")

FREIGHT_DENSITY_CURVE_SQL = """
WITH v AS (SELECT CAST(freight AS DOUBLE) AS v FROM fact_orders WHERE freight IS NOT NULL),
  s AS (SELECT count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM v),
  g AS (SELECT CAST(p.point AS INTEGER) AS point, s.lo + p.point * (s.hi - s.lo) / 199 AS x,
               s.sd * pow(s.n, -0.2) AS h, s.n, s.sd FROM s CROSS JOIN range(0, 200) p(point) WHERE s.n > 0)
SELECT g.point, g.x,
       CASE WHEN g.n >= 2 AND g.sd > 0 THEN sum(exp(-0.5 * pow((g.x - v.v) / g.h, 2))) / (g.n * g.h * sqrt(2 * pi()))
       END AS density
FROM g CROSS JOIN v GROUP BY g.point, g.x, g.h, g.n, g.sd"""
