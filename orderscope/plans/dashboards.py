"""Dashboard datasets: the table behind each chart and card.

Each dataset is one call of :func:`measures.measures` (group, aggregate),
sometimes followed by a join of two small aggregates.  Person-level
measures (customers, repeat rate) aggregate the customer dimension, which
is itself a grouped aggregation of the fact; the two small results are then
combined by attaching one single-row aggregate to the other.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import lookups
from ..functions.dates import year_month_label, year_quarter_label
from ..functions.exact import mean, rate, share
from ..functions.labels import (
    count_band,
    decode,
    delay_band,
    delivery_status,
    keyword_segment,
    route_label,
    score_tone,
)
from ..operators.scalars import attach_scalars
from .dimensions import STATE_NAMES, dim_customer, segment_case_sql, state_lookup
from .measures import (
    bad_review_status,
    late_status,
    measure,
    measures,
    score_status,
    slice_condition,
    with_slicer_columns,
)
from .reports import DELAY_BAND_SQL, SELLER_BAND_SQL

_LATE_RATE = "count(*) FILTER (WHERE is_late = 1) / count(*)"
_BAD_RATE = "count(*) FILTER (WHERE is_bad_review = 1) / NULLIF(count(is_bad_review), 0)"


def executive_kpis(fact: DataFrame) -> DataFrame:
    """Orders, late rate, mean score, mean lead time and bad-review rate."""
    return measures(fact, ["orders", "late_rate", "avg_score", "avg_lead_days", "bad_review_rate"])


EXECUTIVE_KPIS_SQL = f"""
SELECT count(*) AS orders, count(*) FILTER (WHERE is_late = 1) / NULLIF(count(*), 0) AS late_rate,
       avg(review_score) AS avg_score, avg(lead_days) AS avg_lead_days, {_BAD_RATE} AS bad_review_rate
FROM fact_orders"""


def volume_and_late_by_month(fact: DataFrame) -> DataFrame:
    """Orders and late rate per purchase year-month ('yyyy-MM')."""
    return measures(fact, ["orders", "late_rate"], [year_month_label("purchase_ts").alias("year_month")]
                    ).orderBy("year_month")


VOLUME_AND_LATE_BY_MONTH_SQL = f"""
SELECT strftime(purchase_ts, '%Y-%m') AS year_month, count(*) AS orders, {_LATE_RATE} AS late_rate
FROM fact_orders GROUP BY 1"""


def satisfaction_by_quarter(fact: DataFrame) -> DataFrame:
    """Mean score and bad-review rate per purchase year and quarter."""
    return measures(fact, ["avg_score", "bad_review_rate"],
                    [F.year("purchase_ts").cast("int").alias("year"),
                     F.quarter("purchase_ts").cast("int").alias("quarter")]).orderBy("year", "quarter")


SATISFACTION_BY_QUARTER_SQL = f"""
SELECT CAST(year(purchase_ts) AS INTEGER) AS year, CAST(quarter(purchase_ts) AS INTEGER) AS quarter,
       avg(review_score) AS avg_score, {_BAD_RATE} AS bad_review_rate
FROM fact_orders GROUP BY 1, 2"""


def late_by_category(fact: DataFrame) -> DataFrame:
    """Orders and late rate per main category, NULL (no items) included."""
    return measures(fact, ["orders", "late_rate"], ["main_category"]).orderBy(F.col("late_rate").desc())


LATE_BY_CATEGORY_SQL = f"""
SELECT main_category, count(*) AS orders, {_LATE_RATE} AS late_rate FROM fact_orders GROUP BY 1"""


def score_mix(fact: DataFrame) -> DataFrame:
    """Orders per review score; orders without review are left out."""
    return measures(fact.where(F.col("review_score").isNotNull()), ["orders"], ["review_score"]
                    ).orderBy("review_score")


SCORE_MIX_SQL = """
SELECT review_score, count(*) AS orders FROM fact_orders WHERE review_score IS NOT NULL GROUP BY 1"""


def logistics_kpis(fact: DataFrame) -> DataFrame:
    """Late rate, mean delay of late orders, mean lead time, mean promised window."""
    return measures(fact, ["late_rate", "avg_delay_when_late", "avg_lead_days", "avg_promised_days"])


LOGISTICS_KPIS_SQL = """
SELECT count(*) FILTER (WHERE is_late = 1) / NULLIF(count(*), 0) AS late_rate,
       avg(delay_days) FILTER (WHERE is_late = 1) AS avg_delay_when_late,
       avg(lead_days) AS avg_lead_days, avg(promised_days) AS avg_promised_days
FROM fact_orders"""


def band_score(fact: DataFrame) -> DataFrame:
    """Mean review score per delay band."""
    return measures(fact, ["avg_score"], [delay_band("delay_days").alias("delay_band")]).orderBy("delay_band")


BAND_SCORE_SQL = f"""
SELECT CAST({DELAY_BAND_SQL} AS INTEGER) AS delay_band, avg(review_score) AS avg_score
FROM fact_orders GROUP BY 1"""


def status_profile(fact: DataFrame) -> DataFrame:
    """Ticket, freight, items, instalments and lead time for late versus on-time orders."""
    return measures(fact, ["avg_ticket", "avg_freight", "avg_items", "avg_installments", "avg_lead_days"],
                    [delivery_status().alias("delivery_status")])


STATUS_PROFILE_SQL = """
SELECT CASE WHEN is_late = 1 THEN 'late' ELSE 'on time' END AS delivery_status,
       avg(paid) AS avg_ticket, avg(freight) AS avg_freight, avg(item_count) AS avg_items,
       avg(installments) AS avg_installments, avg(lead_days) AS avg_lead_days
FROM fact_orders GROUP BY 1"""


def weekday_late_rate(fact: DataFrame) -> DataFrame:
    """Late rate per weekday of purchase (0 = Sunday)."""
    return measures(fact, ["late_rate"], ["purchase_dow"]).orderBy("purchase_dow")


WEEKDAY_LATE_RATE_SQL = f"""
SELECT purchase_dow, {_LATE_RATE} AS late_rate FROM fact_orders GROUP BY 1"""


def freight_vs_lead_by_state(fact: DataFrame) -> DataFrame:
    """Mean freight, mean lead time and orders per destination state."""
    return measures(fact, ["avg_freight", "avg_lead_days", "orders"], ["customer_state"])


FREIGHT_VS_LEAD_BY_STATE_SQL = """
SELECT customer_state, avg(freight) AS avg_freight, avg(lead_days) AS avg_lead_days, count(*) AS orders
FROM fact_orders GROUP BY 1"""


def seller_band_late_rate(fact: DataFrame) -> DataFrame:
    """Late rate by number of sellers in the order ('1', '2', '3+')."""
    return measures(fact, ["late_rate"], [count_band("seller_count").alias("seller_band")]).orderBy("seller_band")


SELLER_BAND_LATE_RATE_SQL = f"""
SELECT {SELLER_BAND_SQL} AS seller_band, {_LATE_RATE} AS late_rate FROM fact_orders GROUP BY 1"""


def satisfaction_kpis(fact: DataFrame) -> DataFrame:
    """Mean score, bad-review rate, promoter rate and number of reviews."""
    return measures(fact, ["avg_score", "bad_review_rate", "promoter_rate", "reviews"])


SATISFACTION_KPIS_SQL = f"""
SELECT avg(review_score) AS avg_score, {_BAD_RATE} AS bad_review_rate,
       count(*) FILTER (WHERE review_score = 5) / NULLIF(count(review_score), 0) AS promoter_rate,
       count(is_bad_review) AS reviews
FROM fact_orders"""


def status_score(fact: DataFrame) -> DataFrame:
    """Mean score for late versus on-time orders, with a colouring tone."""
    g = measures(fact, ["avg_score"], [delivery_status().alias("delivery_status")])
    tone = F.when(F.col("delivery_status") == "late", F.lit("negative")).otherwise(F.lit("positive"))
    return g.select("delivery_status", "avg_score", tone.alias("tone")).orderBy(F.col("avg_score").desc())


STATUS_SCORE_SQL = """
SELECT CASE WHEN is_late = 1 THEN 'late' ELSE 'on time' END AS delivery_status,
       avg(review_score) AS avg_score,
       CASE WHEN max(is_late) = 1 THEN 'negative' ELSE 'positive' END AS tone
FROM fact_orders GROUP BY 1"""


def score_counts(fact: DataFrame) -> DataFrame:
    """Orders per review score, NULL (no review) included, with a tone per score."""
    g = measures(fact, ["orders"], ["review_score"])
    return g.select("review_score", "orders", score_tone("review_score").alias("tone")).orderBy("review_score")


SCORE_COUNTS_SQL = """
SELECT review_score, count(*) AS orders,
       CASE WHEN review_score IN (1, 2) THEN 'negative' WHEN review_score IN (4, 5) THEN 'positive'
            ELSE 'neutral' END AS tone
FROM fact_orders GROUP BY 1"""


def payment_bad_review_rate(fact: DataFrame) -> DataFrame:
    """Bad-review rate per main payment type, NULL (no payment) included."""
    return measures(fact, ["bad_review_rate"], ["payment_type"])


PAYMENT_BAD_REVIEW_RATE_SQL = f"""
SELECT payment_type, {_BAD_RATE} AS bad_review_rate FROM fact_orders GROUP BY 1"""


def category_score(fact: DataFrame) -> DataFrame:
    """Mean review score per main category, NULL included."""
    return measures(fact, ["avg_score"], ["main_category"]).orderBy(F.col("avg_score").desc_nulls_last())


CATEGORY_SCORE_SQL = """
SELECT main_category, avg(review_score) AS avg_score FROM fact_orders GROUP BY 1"""


def band_bad_review_rate(fact: DataFrame) -> DataFrame:
    """Bad-review rate per delay band."""
    return measures(fact, ["bad_review_rate"], [delay_band("delay_days").alias("delay_band")]).orderBy("delay_band")


BAND_BAD_REVIEW_RATE_SQL = f"""
SELECT CAST({DELAY_BAND_SQL} AS INTEGER) AS delay_band, {_BAD_RATE} AS bad_review_rate
FROM fact_orders GROUP BY 1"""


def _by_region(fact: DataFrame, state_col: str, prefix: str) -> DataFrame:
    """Orders and late orders per macro-region of ``state_col``.

    The fact is first reduced per state (a few dozen rows), then mapped to
    regions through the broadcast 27-row state lookup.
    """
    per_state = (fact.where(F.col(state_col).isNotNull()).groupBy(F.col(state_col).alias("state"))
                 .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_late") == 1).alias("late")))
    regions = F.broadcast(state_lookup(fact.sparkSession).select("state", "region"))
    return (per_state.join(regions, "state", "left")
            .groupBy(F.coalesce("region", F.lit(lookups.UNKNOWN_REGION)).alias("region"))
            .agg(F.sum("n").alias(f"{prefix}n"), F.sum("late").alias(f"{prefix}late")))


def region_origin_vs_destination(fact: DataFrame) -> DataFrame:
    """Per macro-region: late rate of orders shipped to it versus shipped from it."""
    dest = _by_region(fact, "customer_state", "d_")
    orig = _by_region(fact, "seller_state", "o_")
    j = dest.join(orig, "region", "full_outer")
    return j.select(
        "region",
        F.coalesce("d_n", F.lit(0)).cast("long").alias("orders"),
        share(F.col("d_late"), F.col("d_n")).alias("late_rate"),
        F.coalesce("o_n", F.lit(0)).cast("long").alias("origin_orders"),
        share(F.col("o_late"), F.col("o_n")).alias("origin_late_rate"),
    ).orderBy(F.col("late_rate").desc_nulls_last())


def _region_case(col: str) -> str:
    whens = " ".join(
        f"WHEN {col} IN ({', '.join(repr(c) for c, _, r, _, _ in lookups.STATES if r == region)}) "
        f"THEN '{region}'" for region in ("Norte", "Nordeste", "Centro-Oeste", "Sudeste", "Sul"))
    return f"CASE {whens} ELSE 'other' END"


REGION_ORIGIN_VS_DESTINATION_SQL = f"""
WITH d AS (SELECT {_region_case('customer_state')}
          AS region, count(*) AS n, count(*) FILTER (WHERE is_late = 1) AS late
        FROM fact_orders WHERE customer_state IS NOT NULL GROUP BY 1),
  o AS (SELECT {_region_case('seller_state')}
          AS region, count(*) AS n, count(*) FILTER (WHERE is_late = 1) AS late
        FROM fact_orders WHERE seller_state IS NOT NULL GROUP BY 1)
SELECT coalesce(d.region, o.region) AS region, CAST(coalesce(d.n, 0) AS BIGINT) AS orders,
       d.late / d.n AS late_rate, CAST(coalesce(o.n, 0) AS BIGINT) AS origin_orders,
       o.late / o.n AS origin_late_rate
FROM d FULL OUTER JOIN o ON d.region = o.region"""


def region_lead_time(fact: DataFrame) -> DataFrame:
    """Per macro-region: mean lead time of orders shipped to it versus shipped from it.

    The fact is read once and reduced per pair of states; each pair then
    counts for the region at either end.  A side without orders is NULL.
    """
    end = lambda role, state: F.struct(F.lit(role).alias("role"), F.col(state).alias("state"))
    ends = (fact.groupBy("customer_state", "seller_state")
            .agg(F.sum("lead_days").cast("double").alias("days"), F.count("lead_days").alias("n"))
            .select("days", "n", F.inline(F.array(end("destination", "customer_state"), end("origin", "seller_state"))))
            .where("state is not null"))
    regions = F.broadcast(state_lookup(fact.sparkSession).select("state", "region"))
    mean_days = lambda role: F.try_divide(F.sum(F.when(F.col("role") == role, F.col("days"))),
                                          F.sum(F.when(F.col("role") == role, F.col("n"))))
    return (ends.join(regions, "state", "left")
            .groupBy(F.coalesce("region", F.lit(lookups.UNKNOWN_REGION)).alias("region"))
            .agg(mean_days("destination").alias("avg_lead_days"), mean_days("origin").alias("origin_lead_days"))
            .orderBy("region"))


REGION_LEAD_TIME_SQL = f"""
WITH d AS (SELECT {_region_case('customer_state')} AS region, avg(lead_days) AS days
        FROM fact_orders WHERE customer_state IS NOT NULL GROUP BY 1),
  o AS (SELECT {_region_case('seller_state')} AS region, avg(lead_days) AS days
        FROM fact_orders WHERE seller_state IS NOT NULL GROUP BY 1)
SELECT coalesce(d.region, o.region) AS region, d.days AS avg_lead_days, o.days AS origin_lead_days
FROM d FULL OUTER JOIN o ON d.region = o.region"""


def state_scorecard(fact: DataFrame) -> DataFrame:
    """Per destination state: late rate, orders, lead time, late delay, freight, distance."""
    g = measures(fact, ["late_rate", "orders", "avg_lead_days", "avg_delay_when_late", "avg_freight",
                        "avg_distance_km"], ["customer_state"])
    return g.select("customer_state", decode("customer_state", STATE_NAMES).alias("state_name"),
                    *[c for c in g.columns if c != "customer_state"])


_STATE_NAME_CASE = ("CASE customer_state " + " ".join(
    f"WHEN '{c}' THEN '{n}'" for c, n, _, _, _ in lookups.STATES) + " ELSE customer_state END")

STATE_SCORECARD_SQL = f"""
SELECT customer_state, {_STATE_NAME_CASE} AS state_name, {_LATE_RATE} AS late_rate, count(*) AS orders,
       avg(lead_days) AS avg_lead_days, avg(delay_days) FILTER (WHERE is_late = 1) AS avg_delay_when_late,
       avg(freight) AS avg_freight, avg(distance_km) AS avg_distance_km
FROM fact_orders GROUP BY customer_state"""


def route_table(fact: DataFrame) -> DataFrame:
    """Orders and late rate for every route, NULL route included."""
    return measures(fact, ["orders", "late_rate"], [route_label("seller_state", "customer_state").alias("route")]
                    ).orderBy(F.col("orders").desc())


ROUTE_TABLE_SQL = f"""
SELECT seller_state || ' → ' || customer_state AS route, count(*) AS orders, {_LATE_RATE} AS late_rate
FROM fact_orders GROUP BY 1"""


def customer_state_ranking(fact: DataFrame) -> DataFrame:
    """Late rate per destination state, highest first."""
    return measures(fact, ["late_rate"], ["customer_state"]).orderBy(F.col("late_rate").desc())


CUSTOMER_STATE_RANKING_SQL = f"""
SELECT customer_state, {_LATE_RATE} AS late_rate FROM fact_orders GROUP BY 1"""


def seller_state_ranking(fact: DataFrame) -> DataFrame:
    """Late rate per origin state, NULL (no items) included."""
    return measures(fact, ["late_rate"], ["seller_state"]).orderBy(F.col("late_rate").desc())


SELLER_STATE_RANKING_SQL = f"""
SELECT seller_state, {_LATE_RATE} AS late_rate FROM fact_orders GROUP BY 1"""


# ----------------------------------------------------------------------------
# Customer-level datasets
# ----------------------------------------------------------------------------

def customer_value_kpis(fact: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Customers, repeat rate, revenue, revenue at risk, revenue per customer."""
    customers = dim_customer(fact) if customers is None else customers
    c = customers.agg(F.count(F.lit(1)).alias("customers"),
                      F.count_if(F.col("is_repeat") == 1).alias("_repeat"))
    r = measures(fact, ["revenue", "revenue_at_risk"])
    return attach_scalars(c, r).select(
        "customers",
        share(F.col("_repeat"), F.col("customers")).alias("repeat_rate"),
        "revenue", "revenue_at_risk",
        share(F.col("revenue"), F.col("customers")).alias("revenue_per_customer"),
    )


CUSTOMER_VALUE_KPIS_SQL = """
WITH c AS (SELECT customer_unique_id, count(*) AS n FROM fact_orders GROUP BY 1)
SELECT (SELECT count(*) FROM c) AS customers,
       (SELECT count(*) FILTER (WHERE n >= 2) / NULLIF(count(*), 0) FROM c) AS repeat_rate,
       CAST(sum(paid) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(paid) FILTER (WHERE is_late = 1) AS DECIMAL(18,2)) AS revenue_at_risk,
       sum(paid) / NULLIF((SELECT count(*) FROM c), 0) AS revenue_per_customer
FROM fact_orders"""


def customers_by_order_band(fact: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Persons by how many delivered orders they placed ('1', '2', '3+')."""
    customers = dim_customer(fact) if customers is None else customers
    return customers.groupBy("order_band").agg(F.count(F.lit(1)).alias("customers")).orderBy("order_band")


CUSTOMERS_BY_ORDER_BAND_SQL = """
SELECT CASE WHEN n = 1 THEN '1' WHEN n = 2 THEN '2' ELSE '3+' END AS order_band, count(*) AS customers
FROM (SELECT customer_unique_id, count(*) AS n FROM fact_orders GROUP BY 1) GROUP BY 1"""


def score_by_delay_experience(fact: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Mean order score of persons who ever had a late order versus those who never did."""
    customers = dim_customer(fact) if customers is None else customers
    j = fact.select("customer_unique_id", "review_score").join(
        customers.select("customer_unique_id", "delay_experience"), "customer_unique_id", "inner")
    return measures(j, ["avg_score"], ["delay_experience"]).orderBy(F.col("avg_score").desc_nulls_last())


SCORE_BY_DELAY_EXPERIENCE_SQL = """
WITH c AS (SELECT customer_unique_id,
               CASE WHEN max(is_late) = 1 THEN 'had a late order' ELSE 'never late' END AS delay_experience
        FROM fact_orders GROUP BY 1)
SELECT c.delay_experience, avg(f.review_score) AS avg_score
FROM fact_orders f JOIN c USING (customer_unique_id) GROUP BY 1"""


def risk_by_quarter(fact: DataFrame) -> DataFrame:
    """Revenue at risk from late orders per purchase year and quarter."""
    return measures(fact, ["revenue_at_risk"], [F.year("purchase_ts").cast("int").alias("year"),
                                                F.quarter("purchase_ts").cast("int").alias("quarter")]
                    ).orderBy("year", "quarter")


RISK_BY_QUARTER_SQL = """
SELECT CAST(year(purchase_ts) AS INTEGER) AS year, CAST(quarter(purchase_ts) AS INTEGER) AS quarter,
       CAST(sum(paid) FILTER (WHERE is_late = 1) AS DECIMAL(18,2)) AS revenue_at_risk
FROM fact_orders GROUP BY 1, 2"""


def revenue_by_customer_type(fact: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Revenue per customer for one-off versus repeat buyers.

    Uses the customer dimension's own totals (one row per person), so the
    fact is not joined again.
    """
    customers = dim_customer(fact) if customers is None else customers
    g = customers.groupBy("customer_type").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("total_paid").cast("decimal(18,2)").alias("revenue"))
    return g.select("customer_type", "customers", "revenue",
                    share(F.col("revenue"), F.col("customers")).alias("revenue_per_customer")
                    ).orderBy(F.col("revenue_per_customer").desc_nulls_last())


REVENUE_BY_CUSTOMER_TYPE_SQL = """
SELECT CASE WHEN n >= 2 THEN 'repeat' ELSE 'one-off' END AS customer_type, count(*) AS customers,
       CAST(sum(r) AS DECIMAL(18,2)) AS revenue, sum(r) / count(*) AS revenue_per_customer
FROM (SELECT customer_unique_id, count(*) AS n, sum(paid) AS r FROM fact_orders GROUP BY 1) GROUP BY 1"""


# ----------------------------------------------------------------------------
# Period comparison, status lights, slicers
# ----------------------------------------------------------------------------

def kpi_trend_vs_prior_quarter(fact: DataFrame) -> DataFrame:
    """Per quarter: late rate and mean score beside the previous calendar quarter's.

    Quarters are aggregated first (a few dozen rows); the previous quarter is
    found by joining on quarter index − 1, so a gap gives NULL rather than
    the last quarter that happens to exist.
    """
    idx = F.col("year") * 4 + F.col("quarter") - 1
    q = (fact.groupBy(F.year("purchase_ts").cast("int").alias("year"),
                      F.quarter("purchase_ts").cast("int").alias("quarter"))
         .agg(rate("is_late").alias("late_rate"), mean("review_score").alias("avg_score"))
         .withColumn("_idx", idx))
    prev = q.select((F.col("_idx") + 1).alias("_idx"), F.col("late_rate").alias("late_rate_prev"),
                    F.col("avg_score").alias("avg_score_prev"))
    j = q.join(prev, "_idx", "left")
    return j.select(
        "year", "quarter", "late_rate", "late_rate_prev",
        (F.col("late_rate") - F.col("late_rate_prev")).alias("late_rate_change"),
        "avg_score", "avg_score_prev",
        (F.col("avg_score") - F.col("avg_score_prev")).alias("avg_score_change"),
    ).orderBy("year", "quarter")


KPI_TREND_VS_PRIOR_QUARTER_SQL = f"""
WITH q AS (SELECT CAST(year(purchase_ts) AS INTEGER) AS year, CAST(quarter(purchase_ts) AS INTEGER) AS quarter,
               {_LATE_RATE} AS late_rate, avg(review_score) AS avg_score FROM fact_orders GROUP BY 1, 2)
SELECT a.year, a.quarter, a.late_rate, b.late_rate AS late_rate_prev, a.late_rate - b.late_rate AS late_rate_change,
       a.avg_score, b.avg_score AS avg_score_prev, a.avg_score - b.avg_score AS avg_score_change
FROM q a LEFT JOIN q b ON b.year * 4 + b.quarter = a.year * 4 + a.quarter - 1"""


def kpi_status_lights(fact: DataFrame) -> DataFrame:
    """Traffic lights of late rate, bad-review rate and mean score against targets."""
    m = measures(fact, ["late_rate", "bad_review_rate", "avg_score"])
    return m.select("late_rate", late_status(F.col("late_rate")).alias("late_status"),
                    "bad_review_rate", bad_review_status(F.col("bad_review_rate")).alias("bad_review_status"),
                    "avg_score", score_status(F.col("avg_score")).alias("score_status"))


KPI_STATUS_LIGHTS_SQL = f"""
SELECT late_rate, CASE WHEN late_rate IS NULL THEN NULL WHEN late_rate <= 0.08 THEN 'green'
                       WHEN late_rate <= 0.12 THEN 'amber' ELSE 'red' END AS late_status,
       bad_review_rate, CASE WHEN bad_review_rate IS NULL THEN NULL WHEN bad_review_rate <= 0.25 THEN 'green'
                       WHEN bad_review_rate <= 0.30 THEN 'amber' ELSE 'red' END AS bad_review_status,
       avg_score, CASE WHEN avg_score IS NULL THEN NULL WHEN avg_score >= 4.2 THEN 'green'
                       WHEN avg_score >= 3.8 THEN 'amber' ELSE 'red' END AS score_status
FROM (SELECT count(*) FILTER (WHERE is_late = 1) / NULLIF(count(*), 0) AS late_rate,
             {_BAD_RATE} AS bad_review_rate, avg(review_score) AS avg_score FROM fact_orders)"""


DEFAULT_SLICERS: dict[str, list[str]] = {"customer_state": ["SP", "RJ"], "payment_type": ["credit_card"]}


def filtered_kpis(fact: DataFrame, date_from: str | None = "2018-01-01", date_to: str | None = "2018-06-30",
                  values: Mapping[str, Iterable[str]] | None = None,
                  customers: DataFrame | None = None) -> DataFrame:
    """Headline measures under slicers, with how many orders pass out of all.

    One pass over the fact: the slicer predicate becomes a conditional
    aggregate, so the shown and total counts come from the same scan.
    """
    values = DEFAULT_SLICERS if values is None else values
    used = [k for k, v in values.items() if v]
    if "customer_type" in used and customers is None:
        customers = dim_customer(fact)
    f = with_slicer_columns(fact, customers, used)
    keep = slice_condition(date_from, date_to, values)
    f = f.withColumn("_keep", keep)
    shown = F.col("_keep")
    return f.agg(
        F.count_if(shown).alias("orders_shown"),
        F.count(F.lit(1)).alias("orders_total"),
        share(F.count_if(shown & (F.col("is_late") == 1)), F.count_if(shown)).alias("late_rate"),
        mean(F.when(shown, F.col("review_score"))).alias("avg_score"),
        F.sum(F.when(shown, F.col("paid"))).cast("decimal(18,2)").alias("revenue"),
    )


FILTERED_KPIS_SQL = """
WITH f AS (SELECT *, (CAST(purchase_ts AS DATE) BETWEEN DATE '2018-01-01' AND DATE '2018-06-30'
                   AND customer_state IN ('SP', 'RJ') AND payment_type IN ('credit_card')) AS k
        FROM fact_orders)
SELECT count(*) FILTER (WHERE k) AS orders_shown, count(*) AS orders_total,
       count(*) FILTER (WHERE k AND is_late = 1) / NULLIF(count(*) FILTER (WHERE k), 0) AS late_rate,
       avg(review_score) FILTER (WHERE k) AS avg_score,
       CAST(sum(paid) FILTER (WHERE k) AS DECIMAL(18,2)) AS revenue
FROM f"""


def filtered_kpi_trend(fact: DataFrame, date_from: str | None = "2018-02-15", date_to: str | None = "2018-08-14",
                       values: Mapping[str, Iterable[str]] | None = None,
                       customers: DataFrame | None = None) -> DataFrame:
    """Late rate and mean score per quarter under slicers, beside the same days one quarter earlier.

    The date slicers say which days are visible.  Each visible day is compared
    with the day three months before, so half a quarter meets the same half of
    the one before, even if that lies outside the date range.  The fact is
    reduced to one row per purchase date first; all else works on those.
    """
    values = dict(DEFAULT_SLICERS if values is None else values)
    quarters = list(values.pop("year_quarter", None) or [])
    used = [k for k, v in values.items() if v]
    if "customer_type" in used and customers is None:
        customers = dim_customer(fact)
    passes = slice_condition(values=values)
    daily = (with_slicer_columns(fact, customers, used).groupBy(F.to_date("purchase_ts").alias("date")).agg(
        F.count_if(passes).alias("orders"), F.count_if(passes & (F.col("is_late") == 1)).alias("late"),
        F.count_if(passes & F.col("review_score").isNotNull()).alias("reviews"),
        F.sum(F.when(passes, F.col("review_score"))).alias("score"))
        .withColumn("_last", F.max("date").over(Window.partitionBy(F.lit(0)))))
    day = F.struct("orders", "late", "reviews", "score")
    both = daily.select("_last", F.inline(F.array(
        F.struct("date", day.alias("now"), F.lit(None).alias("prev")),
        F.struct(F.add_months("date", 3).alias("date"), F.lit(None).alias("now"), day.alias("prev")))))
    visible = F.col("date") <= F.col("_last")
    if date_from:
        visible = visible & (F.col("date") >= F.lit(date_from).cast("date"))
    if date_to:
        visible = visible & (F.col("date") <= F.lit(date_to).cast("date"))
    if quarters:
        visible = visible & year_quarter_label("date").isin(quarters)
    sums = (both.where(visible).groupBy(F.year("date").alias("year"), F.quarter("date").alias("quarter"))
            .agg(F.sum("now.orders").alias("orders"),
                 *(share(F.sum(f"{side}.{top}"), F.sum(f"{side}.{bottom}")).alias(name + suffix)
                   for name, top, bottom in (("late_rate", "late", "orders"), ("avg_score", "score", "reviews"))
                   for side, suffix in (("now", ""), ("prev", "_prev")))))
    return sums.where("orders > 0").select(
        "year", "quarter", "orders", "late_rate", "late_rate_prev", (F.col("late_rate") - F.col("late_rate_prev")).alias("late_rate_change"),
        "avg_score", "avg_score_prev", (F.col("avg_score") - F.col("avg_score_prev")).alias("avg_score_change")).orderBy("year", "quarter")


def revenue_by_segment(fact: DataFrame) -> DataFrame:
    """Revenue, revenue at risk and its share per category segment.

    Revenue is reduced per category first; the keyword classifier then runs
    on those few rows only, and a second tiny aggregation rolls categories
    up into segments.  Orders without items form a NULL segment.
    """
    per_cat = measures(fact, ["revenue", "revenue_at_risk"], ["main_category"])
    seg = F.when(F.col("main_category").isNotNull(), keyword_segment("main_category"))
    g = per_cat.groupBy(seg.alias("segment")).agg(
        F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
        F.sum("revenue_at_risk").cast("decimal(18,2)").alias("revenue_at_risk"))
    return g.select("segment", "revenue", "revenue_at_risk",
                    F.when(F.col("revenue") != 0, share(F.col("revenue_at_risk"), F.col("revenue")))
                    .alias("risk_share")).orderBy(F.col("revenue").desc_nulls_last())


def top_customers_by_revenue(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` persons with the highest revenue, with their late orders.

    A grouped aggregation per person followed by a top-k, which Spark runs
    as a per-partition bounded heap and a final merge of k rows per task.
    """
    zero = F.lit(0).cast("decimal(18,2)")
    g = fact.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("paid").cast("decimal(18,2)"), zero).alias("revenue"),
        F.count_if(F.col("is_late") == 1).alias("late_orders"),
        F.coalesce(measure("revenue_at_risk"), zero).alias("revenue_at_risk"),
    )
    return g.orderBy(F.col("revenue").desc(), F.col("customer_unique_id").asc_nulls_last()).limit(k)


TOP_CUSTOMERS_BY_REVENUE_SQL = """
SELECT customer_unique_id, count(*) AS orders, CAST(coalesce(sum(paid), 0) AS DECIMAL(18,2)) AS revenue,
       count(*) FILTER (WHERE is_late = 1) AS late_orders,
       CAST(coalesce(sum(paid) FILTER (WHERE is_late = 1), 0) AS DECIMAL(18,2)) AS revenue_at_risk
FROM fact_orders GROUP BY 1 ORDER BY revenue DESC, customer_unique_id ASC NULLS LAST LIMIT 10"""


REVENUE_BY_SEGMENT_SQL = f"""
SELECT segment, CAST(sum(paid) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(paid) FILTER (WHERE is_late = 1) AS DECIMAL(18,2)) AS revenue_at_risk,
       CASE WHEN sum(paid) <> 0 THEN sum(paid) FILTER (WHERE is_late = 1) / sum(paid) END AS risk_share
FROM (SELECT *, CASE WHEN main_category IS NOT NULL THEN {segment_case_sql('main_category')} END AS segment
      FROM fact_orders)
GROUP BY segment"""
