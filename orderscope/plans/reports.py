"""Business reports over the delivered-order fact.

Each report is one grouped aggregation of the fact (map-side combined, then
one shuffle of partial rows keyed by the group), with rates and means
rounded exactly.  Group keys are low-cardinality (states, months, bands), so
the shuffled data is tiny whatever the fact size.  Sorting is for
presentation and runs on the few result rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import period_start
from ..functions.exact import flag_pct, late_pct, rounded_mean
from ..functions.labels import (
    count_band,
    delay_band,
    delay_band_label,
    delivery_status,
    route_label,
    weekday_short,
)
from .sqltext import BAD_PCT, LATE_PCT, rounded_mean as sql_mean

def _orders():
    return F.count(F.lit(1)).alias("orders")


def _lead(places: int = 1):
    return rounded_mean("lead_days", places, scale=2).cast("decimal(18,1)").alias("avg_lead_days")


def _money(col: str, alias: str):
    return rounded_mean(col, 2, scale=2).alias(alias)


def _score():
    return rounded_mean("review_score", 2).alias("avg_score")


def late_by_customer_state(fact: DataFrame) -> DataFrame:
    """Late-delivery percentage and mean lead time per destination state."""
    return (fact.groupBy("customer_state")
            .agg(_orders(), late_pct().alias("late_pct"), _lead())
            .orderBy(F.col("late_pct").desc_nulls_last(), F.col("customer_state").asc_nulls_last()))


LATE_BY_CUSTOMER_STATE_SQL = f"""
SELECT customer_state, count(*) AS orders, {LATE_PCT} AS late_pct,
       {sql_mean('lead_days', 1, 2)} AS avg_lead_days
FROM fact_orders GROUP BY customer_state"""


def score_by_delivery_status(fact: DataFrame) -> DataFrame:
    """Mean score and bad-review percentage for late versus on-time reviewed orders."""
    return (fact.where(F.col("review_score").isNotNull())
            .groupBy(delivery_status().alias("delivery_status"))
            .agg(_orders(), _score(), flag_pct("is_bad_review").alias("bad_review_pct"))
            .orderBy(F.col("delivery_status")))


SCORE_BY_DELIVERY_STATUS_SQL = f"""
SELECT CASE WHEN is_late = 1 THEN 'late' ELSE 'on time' END AS delivery_status, count(*) AS orders,
       {sql_mean('review_score', 2)} AS avg_score, {BAD_PCT} AS bad_review_pct
FROM fact_orders WHERE review_score IS NOT NULL GROUP BY 1"""


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Orders, ticket, freight, lead time and late percentage per purchase month."""
    return (fact.groupBy(period_start("purchase_ts", "month").alias("month"))
            .agg(_orders(), _money("paid", "avg_ticket"), _money("freight", "avg_freight"),
                 _lead(), late_pct().alias("late_pct"))
            .orderBy("month"))


MONTHLY_TREND_SQL = f"""
SELECT CAST(date_trunc('month', purchase_ts) AS DATE) AS month, count(*) AS orders,
       {sql_mean('paid', 2, 2)} AS avg_ticket, {sql_mean('freight', 2, 2)} AS avg_freight,
       {sql_mean('lead_days', 1, 2)} AS avg_lead_days, {LATE_PCT} AS late_pct
FROM fact_orders GROUP BY 1"""


def worst_categories(fact: DataFrame, min_orders: int = 200, k: int = 15) -> DataFrame:
    """The ``k`` main categories with the highest late rate among those above ``min_orders``.

    The group of orders without items (NULL category) is kept.  Ranking uses
    the unrounded rate; ties go to the category name, NULL last.
    """
    g = (fact.groupBy("main_category")
         .agg(_orders(), F.count_if(F.col("is_late") == 1).alias("_late"), late_pct().alias("late_pct"),
              _lead(), _money("freight", "avg_freight"), _score())
         .where(F.col("orders") > min_orders))
    return (g.orderBy((F.col("_late") / F.col("orders")).desc(), F.col("main_category").asc_nulls_last())
            .limit(k).drop("_late"))


WORST_CATEGORIES_SQL = f"""
SELECT main_category, orders, late_pct, avg_lead_days, avg_freight, avg_score FROM (
  SELECT main_category, count(*) AS orders, count(*) FILTER (WHERE is_late = 1) AS late,
         {LATE_PCT} AS late_pct, {sql_mean('lead_days', 1, 2)} AS avg_lead_days,
         {sql_mean('freight', 2, 2)} AS avg_freight, {sql_mean('review_score', 2)} AS avg_score
  FROM fact_orders GROUP BY main_category HAVING count(*) > 200)
ORDER BY late / orders DESC, main_category ASC NULLS LAST LIMIT 15"""


def late_by_seller_state(fact: DataFrame, min_orders: int = 100) -> DataFrame:
    """Late percentage, lead time and freight per origin state above ``min_orders``."""
    return (fact.where(F.col("seller_state").isNotNull())
            .groupBy("seller_state")
            .agg(_orders(), late_pct().alias("late_pct"), _lead(), _money("freight", "avg_freight"))
            .where(F.col("orders") > min_orders)
            .orderBy(F.col("late_pct").desc(), "seller_state"))


LATE_BY_SELLER_STATE_SQL = f"""
SELECT seller_state, count(*) AS orders, {LATE_PCT} AS late_pct,
       {sql_mean('lead_days', 1, 2)} AS avg_lead_days, {sql_mean('freight', 2, 2)} AS avg_freight
FROM fact_orders WHERE seller_state IS NOT NULL GROUP BY seller_state HAVING count(*) > 100"""


def late_order_profile(fact: DataFrame) -> DataFrame:
    """Late versus on-time orders: ticket, freight, items, weight, instalments, lead time."""
    return (fact.groupBy(delivery_status().alias("delivery_status"))
            .agg(_orders(), _money("paid", "avg_ticket"), _money("freight", "avg_freight"),
                 rounded_mean("item_count", 2).alias("avg_items"),
                 rounded_mean("weight_g", 0, scale=3).alias("avg_weight_g"),
                 rounded_mean("installments", 1).alias("avg_installments"),
                 _lead())
            .orderBy(F.col("delivery_status").desc()))


LATE_ORDER_PROFILE_SQL = f"""
SELECT CASE WHEN is_late = 1 THEN 'late' ELSE 'on time' END AS delivery_status, count(*) AS orders,
       {sql_mean('paid', 2, 2)} AS avg_ticket, {sql_mean('freight', 2, 2)} AS avg_freight,
       {sql_mean('item_count', 2)} AS avg_items, {sql_mean('weight_g', 0, 3)} AS avg_weight_g,
       {sql_mean('installments', 1)} AS avg_installments, {sql_mean('lead_days', 1, 2)} AS avg_lead_days
FROM fact_orders GROUP BY 1"""


def late_by_weekday(fact: DataFrame) -> DataFrame:
    """Late percentage by weekday of purchase, Sunday first."""
    return (fact.groupBy("purchase_dow")
            .agg(_orders(), late_pct().alias("late_pct"))
            .select("purchase_dow", weekday_short("purchase_dow").alias("weekday"), "orders", "late_pct")
            .orderBy("purchase_dow"))


LATE_BY_WEEKDAY_SQL = f"""
SELECT purchase_dow,
       (['Sun','Mon','Tue','Wed','Thu','Fri','Sat'])[purchase_dow + 1] AS weekday,
       count(*) AS orders, {LATE_PCT} AS late_pct
FROM fact_orders GROUP BY purchase_dow"""


def payment_type_profile(fact: DataFrame) -> DataFrame:
    """Ticket, instalments, late and bad-review percentages per main payment type."""
    return (fact.where(F.col("payment_type").isNotNull())
            .groupBy("payment_type")
            .agg(_orders(), _money("paid", "avg_ticket"),
                 rounded_mean("installments", 1).alias("avg_installments"),
                 late_pct().alias("late_pct"), flag_pct("is_bad_review").alias("bad_review_pct"))
            .orderBy(F.col("orders").desc(), "payment_type"))


PAYMENT_TYPE_PROFILE_SQL = f"""
SELECT payment_type, count(*) AS orders, {sql_mean('paid', 2, 2)} AS avg_ticket,
       {sql_mean('installments', 1)} AS avg_installments, {LATE_PCT} AS late_pct,
       {BAD_PCT} AS bad_review_pct
FROM fact_orders WHERE payment_type IS NOT NULL GROUP BY payment_type"""


def score_by_delay_band(fact: DataFrame) -> DataFrame:
    """Mean score and bad-review percentage per band of days early or late."""
    return (fact.where(F.col("review_score").isNotNull())
            .groupBy(delay_band("delay_days").alias("delay_band"))
            .agg(_orders(), _score(), flag_pct("is_bad_review").alias("bad_review_pct"))
            .select("delay_band", delay_band_label("delay_band").alias("band_label"),
                    "orders", "avg_score", "bad_review_pct")
            .orderBy("delay_band"))


DELAY_BAND_SQL = """CASE WHEN delay_days <= -15 THEN 1 WHEN delay_days <= -7 THEN 2
  WHEN delay_days <= -1 THEN 3 WHEN delay_days <= 0 THEN 4 WHEN delay_days <= 7 THEN 5
  WHEN delay_days <= 15 THEN 6 ELSE 7 END"""

SCORE_BY_DELAY_BAND_SQL = f"""
SELECT CAST({DELAY_BAND_SQL} AS INTEGER) AS delay_band,
       (['15+ days early','7 to 15 days early','1 to 7 days early','up to 1 day early or on time',
         'up to 7 days late','7 to 15 days late','over 15 days late or unknown'])[{DELAY_BAND_SQL}]
         AS band_label,
       count(*) AS orders, {sql_mean('review_score', 2)} AS avg_score, {BAD_PCT} AS bad_review_pct
FROM fact_orders WHERE review_score IS NOT NULL GROUP BY 1, 2"""


def top_routes(fact: DataFrame, min_orders: int = 300, k: int = 10) -> DataFrame:
    """The ``k`` busiest seller-state → customer-state routes above ``min_orders``."""
    return (fact.where(F.col("seller_state").isNotNull())
            .groupBy(route_label("seller_state", "customer_state").alias("route"))
            .agg(_orders(), late_pct().alias("late_pct"), _lead(), _money("freight", "avg_freight"))
            .where(F.col("orders") > min_orders)
            .orderBy(F.col("orders").desc(), F.col("route").asc_nulls_last())
            .limit(k))


TOP_ROUTES_SQL = f"""
SELECT seller_state || ' → ' || customer_state AS route, count(*) AS orders, {LATE_PCT} AS late_pct,
       {sql_mean('lead_days', 1, 2)} AS avg_lead_days, {sql_mean('freight', 2, 2)} AS avg_freight
FROM fact_orders WHERE seller_state IS NOT NULL GROUP BY 1 HAVING count(*) > 300
ORDER BY orders DESC, route ASC NULLS LAST LIMIT 10"""


def quarterly_trend(fact: DataFrame) -> DataFrame:
    """Late percentage, score, lead time and ticket per purchase quarter."""
    return (fact.groupBy(period_start("purchase_ts", "quarter").alias("quarter"))
            .agg(_orders(), late_pct().alias("late_pct"), _score(), _lead(), _money("paid", "avg_ticket"))
            .orderBy("quarter"))


QUARTERLY_TREND_SQL = f"""
SELECT CAST(date_trunc('quarter', purchase_ts) AS DATE) AS quarter, count(*) AS orders,
       {LATE_PCT} AS late_pct, {sql_mean('review_score', 2)} AS avg_score,
       {sql_mean('lead_days', 1, 2)} AS avg_lead_days, {sql_mean('paid', 2, 2)} AS avg_ticket
FROM fact_orders GROUP BY 1"""


def late_by_seller_count(fact: DataFrame) -> DataFrame:
    """Late percentage, lead time and score by sellers per order ('1', '2', '3+')."""
    return (fact.groupBy(count_band("seller_count").alias("seller_band"))
            .agg(_orders(), late_pct().alias("late_pct"), _lead(), _score())
            .orderBy("seller_band"))


SELLER_BAND_SQL = "CASE WHEN seller_count = 1 THEN '1' WHEN seller_count = 2 THEN '2' ELSE '3+' END"

LATE_BY_SELLER_COUNT_SQL = f"""
SELECT {SELLER_BAND_SQL} AS seller_band, count(*) AS orders, {LATE_PCT} AS late_pct,
       {sql_mean('lead_days', 1, 2)} AS avg_lead_days, {sql_mean('review_score', 2)} AS avg_score
FROM fact_orders GROUP BY 1"""
