"""The delivered-order fact and its quality gate.

One row per delivered order purchased from the cutoff on whose customer is
known.  Items, payments and reviews are reduced per order first (see
``operators.summaries``) and then left-joined on ``order_id``; the three
reductions come out hash-partitioned on ``order_id``, so only the (narrow)
order side is shuffled to meet them.  Seller and postcode lookups are small:
sellers do not grow with order volume and postcode prefixes are a closed
five-digit domain, so both are broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import days_between, weekday0
from ..functions.exact import share
from ..functions.geo import haversine_km
from ..functions.labels import bad_review_flag, late_flag
from ..operators.staging import (
    latest_review,
    stage_customers,
    stage_orders,
    stage_sellers,
    zip_centroids,
)
from ..operators.summaries import order_item_summary, order_payment_summary

DEFAULT_SINCE = "2017-01-01 00:00:00"

FACT_COLUMNS = (
    "order_id", "customer_unique_id", "customer_state", "seller_state", "distance_km",
    "main_category", "purchase_ts", "purchase_year", "purchase_month", "purchase_dow",
    "promised_days", "estimated_ts", "delivered_ts", "item_count", "seller_count",
    "goods_value", "freight", "weight_g", "paid", "installments", "payment_type",
    "review_score", "lead_days", "delay_days", "is_late", "is_bad_review",
)


def delivered_orders(staged_orders: DataFrame, since: str = DEFAULT_SINCE) -> DataFrame:
    """Orders with status 'delivered', a delivery time, and purchase >= ``since``."""
    cutoff = F.lit(since).cast("timestamp_ntz")
    return staged_orders.where(
        (F.col("order_status") == "delivered")
        & F.col("delivered_ts").isNotNull()
        & (F.col("purchase_ts") >= cutoff)
    )


def build_fact_orders(raw: Mapping[str, DataFrame], since: str = DEFAULT_SINCE,
                      extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Build the fact lazily from the raw tables (a mapping by table name).

    ``extra_columns`` keeps intermediate per-order columns next to the fact's
    own: ``main_seller_id``, ``carrier_ts``, ``buyer_lat`` or ``buyer_lng``.

    The narrow order rows meet the customers first (one shuffle on
    ``customer_id``), then the three per-order child summaries, which are
    already hash-partitioned on ``order_id``.
    """
    orders = delivered_orders(stage_orders(raw["order_headers"]), since).select(
        "order_id", "customer_id", "purchase_ts", "carrier_ts", "estimated_ts", "delivered_ts")
    items = order_item_summary(raw["order_items"], raw["products"], raw["category_translation"])
    payments = order_payment_summary(raw["order_payments"])
    reviews = latest_review(raw["order_reviews"]).select("order_id", "review_score")
    rows = (attach_customers(orders, raw["customers"])
            .join(items, "order_id", "left")
            .join(payments, "order_id", "left")
            .join(reviews, "order_id", "left"))
    return finish_fact(rows, raw["sellers"], raw["geolocation"], extra_columns)


def attach_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join to the staged customers: an order without a customer leaves the fact."""
    cust = stage_customers(customers).select(
        "customer_id", "customer_unique_id",
        F.col("state").alias("customer_state"), F.col("zip_prefix").alias("_czip"))
    return orders.join(cust, "customer_id", "inner")


def finish_fact(rows: DataFrame, sellers: DataFrame, geolocation: DataFrame,
                extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Finish fact rows that carry their customer and child summaries.

    ``rows`` holds one row per qualifying order with the customer columns of
    :func:`attach_customers`, the three timestamps, the item summary
    (``main_seller_id`` included), the payment summary and ``review_score``.
    Adds the main seller's state, the postcode distance and derived columns.
    """
    # One row per seller by construction: only then can Spark leave out this join, and with it
    # the items and products, for reports that use no seller column.
    sell = stage_sellers(sellers).groupBy(F.col("seller_id").alias("main_seller_id")).agg(
        F.first("state").alias("seller_state"), F.first("zip_prefix").alias("_szip"))
    centroids = zip_centroids(geolocation).select("zip_prefix", "lat", "lng")
    cc = F.broadcast(centroids.select(F.col("zip_prefix").alias("_czip"),
                                      F.col("lat").alias("buyer_lat"), F.col("lng").alias("buyer_lng")))
    sc = F.broadcast(centroids.select(F.col("zip_prefix").alias("_szip"),
                                      F.col("lat").alias("_slat"), F.col("lng").alias("_slng")))
    # Sellers do not grow with order volume (tens of thousands at most), so
    # the main seller's state is a broadcast lookup, not a shuffle of the fact.
    f = (rows.join(F.broadcast(sell), "main_seller_id", "left")
         .join(cc, "_czip", "left")
         .join(sc, "_szip", "left"))
    return f.select(
        "order_id",
        "customer_unique_id",
        "customer_state",
        "seller_state",
        haversine_km(F.col("buyer_lat"), F.col("buyer_lng"), F.col("_slat"), F.col("_slng")).alias("distance_km"),
        "main_category",
        "purchase_ts",
        F.year("purchase_ts").cast("int").alias("purchase_year"),
        F.month("purchase_ts").cast("int").alias("purchase_month"),
        weekday0("purchase_ts").alias("purchase_dow"),
        days_between("purchase_ts", "estimated_ts").alias("promised_days"),
        "estimated_ts",
        "delivered_ts",
        F.col("item_count").cast("long").alias("item_count"),
        F.col("seller_count").cast("long").alias("seller_count"),
        "goods_value",
        "freight",
        F.col("weight_g").cast("double").alias("weight_g"),
        "paid",
        F.col("installments").cast("long").alias("installments"),
        "payment_type",
        F.col("review_score").cast("long").alias("review_score"),
        days_between("purchase_ts", "delivered_ts").alias("lead_days"),
        days_between("estimated_ts", "delivered_ts").alias("delay_days"),
        late_flag("delivered_ts", "estimated_ts").alias("is_late"),
        bad_review_flag("review_score").alias("is_bad_review"),
        *extra_columns,
    )


# ----------------------------------------------------------------------------
# Quality gate
# ----------------------------------------------------------------------------

class QualityGateError(RuntimeError):
    """Raised when the fact fails a quality check."""


def check_unique(key: str) -> Column:
    """Aggregate: rows minus distinct non-NULL keys (0 when the key is unique)."""
    return (F.count(F.lit(1)) - F.count_distinct(key)).cast("double")


def check_domain(col: str, values: tuple = (0, 1)) -> Column:
    """Aggregate: rows whose non-NULL value lies outside ``values``."""
    return F.count_if(F.col(col).isNotNull() & ~F.col(col).isin(*values)).cast("double")


def check_share(predicate: Column) -> Column:
    """Aggregate: share of all rows where ``predicate`` holds (NULL counts against)."""
    return share(F.count_if(predicate), F.count(F.lit(1)))


def check_not_null(col: str) -> Column:
    """Aggregate: rows with a NULL ``col``."""
    return F.count_if(F.col(col).isNull()).cast("double")


def quality_report(fact: DataFrame, min_lead_share: float = 0.99) -> DataFrame:
    """One row per check: ``check``, ``value`` (double), ``passed`` (never NULL).

    All checks are computed in a single aggregation over the fact.  A check
    that cannot be computed (an empty fact) fails.
    """
    m = fact.agg(
        check_unique("order_id").alias("unique_order_id"),
        check_domain("is_late", (0, 1)).alias("late_flag_domain"),
        check_share(F.col("lead_days") >= 0).alias("lead_days_non_negative"),
        check_not_null("order_id").alias("order_id_not_null"),
        F.count(F.lit(1)).cast("double").alias("row_count"),
    )
    rules: dict[str, Column] = {
        "unique_order_id": F.col("unique_order_id") == 0,
        "late_flag_domain": F.col("late_flag_domain") == 0,
        "lead_days_non_negative": F.col("lead_days_non_negative") >= min_lead_share,
        "order_id_not_null": F.col("order_id_not_null") == 0,
        "row_count": F.col("row_count") > 0,
    }
    entries = [
        F.struct(F.lit(name).alias("check"), F.col(name).alias("value"),
                 F.coalesce(rule, F.lit(False)).alias("passed"))
        for name, rule in rules.items()
    ]
    return m.select(F.inline(F.array(*entries)))


def gated_report(fact: DataFrame, min_lead_share: float = 0.99) -> DataFrame:
    """The quality report, which fails when evaluated if any check fails."""
    rep = quality_report(fact, min_lead_share)
    all_ok = F.bool_and("passed").over(_whole())
    return (rep.withColumn("_ok", F.when(all_ok, F.lit(True)).otherwise(
        F.raise_error(F.lit("fact_orders failed its quality gate"))))
        .where(F.col("_ok")).drop("_ok"))


def _whole():
    from pyspark.sql import Window
    return Window.partitionBy(F.lit(0))


def enforce_quality_gate(fact: DataFrame, min_lead_share: float = 0.99) -> list:
    """Run the gate; return its rows or raise :class:`QualityGateError`."""
    rows = quality_report(fact, min_lead_share).collect()
    failed = [r["check"] for r in rows if not r["passed"]]
    if failed:
        raise QualityGateError(f"quality checks failed: {', '.join(failed)}")
    return rows


FACT_QUALITY_GATE_SQL = """
WITH m AS (SELECT CAST(count(*) - count(DISTINCT order_id) AS DOUBLE) AS u,
               CAST(count(*) FILTER (WHERE is_late IS NOT NULL AND is_late NOT IN (0, 1)) AS DOUBLE) AS d,
               count(*) FILTER (WHERE lead_days >= 0) / NULLIF(count(*), 0) AS l,
               CAST(count(*) FILTER (WHERE order_id IS NULL) AS DOUBLE) AS z, CAST(count(*) AS DOUBLE) AS n
        FROM fact_orders)
SELECT 'unique_order_id' AS "check", u AS value, coalesce(u = 0, false) AS passed FROM m
UNION ALL SELECT 'late_flag_domain', d, coalesce(d = 0, false) FROM m
UNION ALL SELECT 'lead_days_non_negative', l, coalesce(l >= 0.99, false) FROM m
UNION ALL SELECT 'order_id_not_null', z, coalesce(z = 0, false) FROM m
UNION ALL SELECT 'row_count', n, coalesce(n > 0, false) FROM m"""
