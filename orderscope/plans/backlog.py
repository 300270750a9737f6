"""Orders under way day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exact import share


def daily_delivery_backlog(fact: DataFrame) -> DataFrame:
    """Per calendar day: purchases, deliveries, orders open and overdue at its end, and the late rate of its purchases.

    Each order adds one on the day it becomes open (or overdue) and takes one
    away on the day it is delivered.  Summed along the calendar, these changes
    give the open orders, so no order is ever paired with the days it spans.
    The calendar runs from the first purchase to the last delivery.
    """
    bought, delivered = F.to_date("purchase_ts"), F.to_date("delivered_ts")
    overdue = F.greatest(bought, F.to_date("estimated_ts"))
    late_from = F.when(F.col("estimated_ts").isNotNull() & (overdue < delivered), overdue)
    opened = F.when(bought < delivered, bought)

    def change(day, **counts):
        names = ("purchased", "late", "delivered", "open_orders", "overdue_orders")
        return F.struct(day.alias("date"), *(F.lit(counts.get(name, 0)).cast("bigint").alias(name) for name in names))

    changes = F.array(
        change(bought, purchased=1, late=F.col("is_late")), change(delivered, delivered=1),
        change(opened, open_orders=1), change(F.when(opened.isNotNull(), delivered), open_orders=-1),
        change(late_from, overdue_orders=1), change(F.when(late_from.isNotNull(), delivered), overdue_orders=-1))
    daily = (fact.select(F.inline(changes)).where("date is not null").groupBy("date")
             .agg(*(F.sum(name).alias(name) for name in ("purchased", "late", "delivered", "open_orders", "overdue_orders"))))
    calendar = daily.agg(F.min(F.when(F.col("purchased") > 0, F.col("date"))).alias("first"),
                         F.max(F.when(F.col("delivered") > 0, F.col("date"))).alias("last"))
    days = calendar.where("first <= last").select(F.explode(F.sequence("first", "last")).alias("date"))
    # One row per calendar day, whatever the number of orders.
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    none = F.lit(0).cast("bigint")
    return (days.join(daily, "date", "left").select(
        "date", F.coalesce("purchased", none).alias("purchased"), F.coalesce("delivered", none).alias("delivered"),
        F.coalesce(F.sum("open_orders").over(so_far), none).alias("open_orders"),
        F.coalesce(F.sum("overdue_orders").over(so_far), none).alias("overdue_orders"),
        share(F.col("late"), F.col("purchased")).alias("late_rate")).orderBy("date"))
