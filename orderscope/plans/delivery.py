"""Delivery-performance drill-downs: by seller, by promised window, and by leg.

These split the headline late rate along the three levers a logistics team
controls: who ships (the order's main seller), how much time was promised,
and where the time goes between purchase and delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import period_start, seconds_between
from ..functions.exact import mean, rate, share
from ..functions.labels import delivery_status, route_label
from ..operators.ranks import exact_quantiles
from ..operators.staging import stage_orders
from .sqltext import STAGE_ORDERS_SQL

PROMISE_EDGES = (7, 14, 21, 28)


def seller_late_rate(fact: DataFrame, min_orders: int = 30) -> DataFrame:
    """Orders, late rate and mean lead time per main seller with more than ``min_orders`` orders.

    ``fact`` must carry ``main_seller_id`` (see ``build_fact_orders``'s
    ``extra_columns``).  One seller ships a twentieth of all lines; the
    grouped aggregation combines map-side, so that seller's orders never meet
    in one task before being reduced.
    """
    g = fact.groupBy(F.col("main_seller_id").alias("seller_id")).agg(
        F.count(F.lit(1)).alias("orders"), rate("is_late").alias("late_rate"),
        mean("lead_days").alias("avg_lead_days"))
    return g.where(F.col("seller_id").isNotNull() & (F.col("orders") > min_orders)) \
        .orderBy(F.col("late_rate").desc(), "seller_id")


SELLER_LATE_RATE_SQL = """
SELECT main_seller_id AS seller_id, count(*) AS orders,
       count(*) FILTER (WHERE f.is_late = 1) / count(*) AS late_rate, avg(f.lead_days) AS avg_lead_days
FROM fact_orders f WHERE main_seller_id IS NOT NULL
GROUP BY 1 HAVING count(*) > 30"""


def promise_band(promised_days: str = "promised_days"):
    """'0-7', '7-14', '14-21', '21-28', '28+' days promised (right-closed), or 'unknown'."""
    c = F.col(promised_days)
    expr = F.when(c.isNull(), F.lit("unknown"))
    lo = 0
    for edge in PROMISE_EDGES:
        expr = expr.when(c <= edge, F.lit(f"{lo}-{edge}"))
        lo = edge
    return expr.otherwise(F.lit(f"{lo}+"))


def promise_window_late_rate(fact: DataFrame) -> DataFrame:
    """Orders, late rate, mean lead time and mean delay of late orders per promised-window band."""
    return fact.groupBy(promise_band().alias("promise_band")).agg(
        F.count(F.lit(1)).alias("orders"), rate("is_late").alias("late_rate"),
        mean("lead_days").alias("avg_lead_days"),
        mean(F.when(F.col("is_late") == 1, F.col("delay_days"))).alias("avg_delay_when_late"),
    ).orderBy("promise_band")


PROMISE_WINDOW_LATE_RATE_SQL = """
SELECT CASE WHEN promised_days IS NULL THEN 'unknown' WHEN promised_days <= 7 THEN '0-7'
            WHEN promised_days <= 14 THEN '7-14' WHEN promised_days <= 21 THEN '14-21'
            WHEN promised_days <= 28 THEN '21-28' ELSE '28+' END AS promise_band,
       count(*) AS orders, count(*) FILTER (WHERE is_late = 1) / count(*) AS late_rate,
       avg(lead_days) AS avg_lead_days, avg(delay_days) FILTER (WHERE is_late = 1) AS avg_delay_when_late
FROM fact_orders GROUP BY 1"""


def lead_time_legs(fact: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Per origin state: mean days from purchase to approval, approval to carrier, carrier to customer.

    Each leg is averaged over the orders where both of its times are known
    and in order (a leg cannot be negative); the fact supplies the orders
    and their seller state, the staged headers the intermediate times.
    """
    times = stage_orders(order_headers).select("order_id", "approved_ts", "carrier_ts")
    rows = fact.select("order_id", "seller_state", "purchase_ts", "delivered_ts").join(times, "order_id", "inner")

    def leg(a: str, b: str):
        s = seconds_between(a, b)
        return F.when(F.col(a).isNotNull() & F.col(b).isNotNull() & (s >= 0), s / 86400.0)

    return rows.groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(leg("purchase_ts", "approved_ts")).alias("avg_approval_days"),
        F.avg(leg("approved_ts", "carrier_ts")).alias("avg_handover_days"),
        F.avg(leg("carrier_ts", "delivered_ts")).alias("avg_last_mile_days"),
    ).orderBy("seller_state")


LEAD_TIME_LEGS_SQL = f"""
WITH so AS ({STAGE_ORDERS_SQL})
SELECT f.seller_state, count(*) AS orders,
       avg(CASE WHEN o.approved_ts IS NOT NULL AND o.approved_ts >= f.purchase_ts
                THEN (epoch(o.approved_ts) - epoch(f.purchase_ts)) / 86400.0 END) AS avg_approval_days,
       avg(CASE WHEN o.approved_ts IS NOT NULL AND o.carrier_ts IS NOT NULL AND o.carrier_ts >= o.approved_ts
                THEN (epoch(o.carrier_ts) - epoch(o.approved_ts)) / 86400.0 END) AS avg_handover_days,
       avg(CASE WHEN o.carrier_ts IS NOT NULL AND f.delivered_ts >= o.carrier_ts
                THEN (epoch(f.delivered_ts) - epoch(o.carrier_ts)) / 86400.0 END) AS avg_last_mile_days
FROM fact_orders f JOIN so o USING (order_id)
GROUP BY 1"""


def seller_state_route_delay(fact: DataFrame) -> DataFrame:
    """Per route and purchase month: orders, late orders and the mean delay of the late ones.

    Shows whether a route is late in some seasons or all year.  Early and
    on-time orders do not lower the delay, which is NULL without late orders.
    """
    late = F.col("is_late") == 1
    return (fact.where(F.col("seller_state").isNotNull())
            .groupBy(route_label("seller_state", "customer_state").alias("route"),
                     period_start("purchase_ts", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(late).alias("late_orders"),
                 mean(F.when(late, F.col("delay_days"))).alias("avg_delay_days"))
            .orderBy("route", "month"))


SELLER_STATE_ROUTE_DELAY_SQL = """
SELECT seller_state || ' → ' || customer_state AS route, CAST(date_trunc('month', purchase_ts) AS DATE) AS month,
       count(*) AS orders, count(*) FILTER (WHERE is_late = 1) AS late_orders,
       avg(delay_days) FILTER (WHERE is_late = 1) AS avg_delay_days
FROM fact_orders WHERE seller_state IS NOT NULL GROUP BY 1, 2"""


def seller_state_lead_time_quartiles(fact: DataFrame) -> DataFrame:
    """Exact lead-time quartiles per origin state (linear interpolation), for service targets.

    Distributed exact quantiles: lead times are reduced to value counts per
    state and located by cumulative counts, so the busiest origin state is
    never gathered into one task.
    """
    rows = fact.where(F.col("seller_state").isNotNull())
    q = exact_quantiles(rows, "lead_days", [0.25, 0.5, 0.75], ["seller_state"])
    return q.select("seller_state", "n", F.col("q0").alias("q1"), F.col("q1").alias("median"),
                    F.col("q2").alias("q3")).orderBy("seller_state")


SELLER_STATE_LEAD_TIME_QUARTILES_SQL = """
SELECT seller_state, count(lead_days) AS n, quantile_cont(CAST(lead_days AS DOUBLE), 0.25) AS q1,
       quantile_cont(CAST(lead_days AS DOUBLE), 0.5) AS median, quantile_cont(CAST(lead_days AS DOUBLE), 0.75) AS q3
FROM fact_orders WHERE seller_state IS NOT NULL AND lead_days IS NOT NULL GROUP BY 1"""


def reorder_after_delivery(fact: DataFrame) -> DataFrame:
    """Share of orders after which the same person ordered again, for late versus on-time deliveries.

    Each person's latest purchase time comes from one grouped aggregation
    (combined map-side) joined back to their orders; an order was followed
    by another when its purchase is earlier than that latest one.  No window
    over a person's orders is needed, so busy accounts stay cheap.
    """
    latest = fact.groupBy("customer_unique_id").agg(F.max("purchase_ts").alias("_last"))
    rows = fact.select("customer_unique_id", "purchase_ts", "is_late").join(latest, "customer_unique_id", "inner")
    followed = F.col("purchase_ts") < F.col("_last")
    return rows.groupBy(delivery_status().alias("delivery_status")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(followed).alias("reordered"),
        share(F.count_if(followed), F.count(F.lit(1))).alias("reorder_rate")).orderBy("delivery_status")


REORDER_AFTER_DELIVERY_SQL = """
SELECT CASE WHEN f.is_late = 1 THEN 'late' ELSE 'on time' END AS delivery_status, count(*) AS orders,
       count(*) FILTER (WHERE f.purchase_ts < l.last) AS reordered,
       count(*) FILTER (WHERE f.purchase_ts < l.last) / count(*) AS reorder_rate
FROM fact_orders f JOIN (SELECT customer_unique_id, max(purchase_ts) AS last FROM fact_orders GROUP BY 1) l
  USING (customer_unique_id)
GROUP BY 1"""


def seller_scorecard(fact: DataFrame, min_orders: int = 30) -> DataFrame:
    """Per main seller above ``min_orders`` orders: late and bad-review rates, revenue and revenue at risk.

    ``fact`` must carry ``main_seller_id``.  One grouped aggregation of
    algebraic measures, so the seller with a twentieth of all lines is
    reduced map-side like any other.
    """
    g = fact.groupBy(F.col("main_seller_id").alias("seller_id")).agg(
        F.count(F.lit(1)).alias("orders"), rate("is_late").alias("late_rate"),
        share(F.count_if(F.col("is_bad_review") == 1), F.count("is_bad_review")).alias("bad_review_rate"),
        F.sum("paid").cast("decimal(18,2)").alias("revenue"),
        F.sum(F.when(F.col("is_late") == 1, F.col("paid"))).cast("decimal(18,2)").alias("revenue_at_risk"))
    return g.where(F.col("seller_id").isNotNull() & (F.col("orders") > min_orders)) \
        .orderBy(F.col("revenue_at_risk").desc_nulls_last(), "seller_id")


SELLER_SCORECARD_SQL = """
SELECT main_seller_id AS seller_id, count(*) AS orders,
       count(*) FILTER (WHERE f.is_late = 1) / count(*) AS late_rate,
       count(*) FILTER (WHERE f.is_bad_review = 1) / NULLIF(count(f.is_bad_review), 0) AS bad_review_rate,
       CAST(sum(f.paid) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(f.paid) FILTER (WHERE f.is_late = 1) AS DECIMAL(18,2)) AS revenue_at_risk
FROM fact_orders f WHERE main_seller_id IS NOT NULL
GROUP BY 1 HAVING count(*) > 30"""
