"""How long deliveries take, and what can be promised."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import lookups
from ..functions.dates import period_start, whole_days_between
from ..functions.exact import share
from ..operators.materialize import materialize
from ..operators.staging import stage_customers
from .dimensions import state_lookup
from .fact import DEFAULT_SINCE

# Deliveries, in percent, that may take longer than promised.
MOST_LATE_PERCENT = 8


def delivery_promise_windows(fact: DataFrame) -> DataFrame:
    """Per destination state and month, the days to promise, judged by the deliveries known when the month starts.

    The window is the least number of whole days that at most
    ``MOST_LATE_PERCENT`` of those deliveries exceed.  Beside it stand the orders
    of the month and how often they were late, by their own promise and by this
    window.  The months run from the first with a known delivery to the one after
    the last purchase, which has no orders yet.

    Orders are counted once per state, month and whole days taken.  Every month
    then looks back on those counts, not on orders.
    """
    month = lambda name: period_start(name, "month")
    taken = F.greatest(F.ceil("lead_days"), F.lit(0)).cast("int")
    counts = materialize(
        fact.groupBy("customer_state", month("purchase_ts").alias("month"), month("delivered_ts").alias("arrived"), taken.alias("taken"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("is_late").alias("late"),
             F.sum("promised_days").alias("promised"), F.count("promised_days").alias("promises")))

    # One row per state.
    spans = (counts.groupBy("customer_state").agg(F.add_months(F.min("arrived"), 1).alias("first"), F.max("month").alias("last"))
             .withColumn("last", F.add_months(F.max("last").over(Window.partitionBy(F.lit(0))), 1)))
    months = spans.where("first <= last").select(
        "customer_state", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))

    past = counts.groupBy(F.col("customer_state").alias("state"), "arrived", "taken").agg(F.sum("orders").alias("n"))
    known = (months.join(past, (F.col("customer_state") == F.col("state")) & (F.col("arrived") < F.col("month")))
             .groupBy("customer_state", "month", "taken").agg(F.sum("n").alias("n")))
    of_month = Window.partitionBy("customer_state", "month")
    slower = F.coalesce(F.sum("n").over(of_month.orderBy(F.desc("taken")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    windows = (known.withColumn("fits", slower * 100 <= F.sum("n").over(of_month) * MOST_LATE_PERCENT).where("fits")
               .groupBy("customer_state", "month").agg(F.min("taken").alias("window_days")))

    orders = F.sum("orders")
    return (windows.join(counts.drop("arrived"), ["customer_state", "month"], "left")
            .groupBy("customer_state", "month", "window_days").agg(
                F.coalesce(orders, F.lit(0)).cast("bigint").alias("orders"), share(F.sum("late"), orders).alias("late_rate"),
                share(F.sum(F.when(F.col("taken") > F.col("window_days"), F.col("orders")).otherwise(0)), orders).alias("new_late_rate"),
                share(F.sum("promised"), F.sum("promises")).alias("avg_promised_days"))
            .orderBy("customer_state", "month"))


def delivery_survival_curve(staged_orders: DataFrame, customers: DataFrame, since: str = DEFAULT_SINCE) -> DataFrame:
    """Share of orders still under way so many days after purchase, per region (Kaplan–Meier).

    Orders that never arrived count as under way up to the last event in the
    data, so lost parcels lengthen the curve instead of dropping out of it.
    Cancelled and unavailable orders are left out, as are those marked delivered
    without a time, or delivered before they were bought.
    """
    status, arrived = F.trim("order_status"), F.col("delivered_ts").isNotNull()
    orders = staged_orders.where(
        (F.col("purchase_ts") >= F.lit(since).cast("timestamp_ntz")) & ~status.isin("canceled", "unavailable")
        & F.when(arrived, F.col("delivered_ts") >= F.col("purchase_ts")).otherwise(status != "delivered"))
    regions = F.broadcast(state_lookup(staged_orders.sparkSession).select("state", "region"))
    placed = (orders.join(stage_customers(customers).select("customer_id", "state"), "customer_id").join(regions, "state", "left")
              .withColumn("region", F.coalesce("region", F.lit(lookups.UNKNOWN_REGION))))
    # Orders under way are kept by their second of purchase until the last event is known.
    counts = materialize(placed.groupBy("region", whole_days_between("purchase_ts", "delivered_ts").alias("days"),
                                        F.when(~arrived, F.col("purchase_ts")).alias("open_since"))
                         .agg(F.count(F.lit(1)).alias("orders"), F.max(F.greatest("purchase_ts", "delivered_ts")).alias("latest")))
    end = F.lit(counts.agg(F.max("latest").cast("string")).first()[0]).cast("timestamp_ntz")
    # At most one row per region and day.
    lengths = (counts.groupBy("region", F.coalesce("days", whole_days_between("open_since", end)).cast("int").alias("days"))
               .agg(F.sum("orders").alias("orders"), F.sum(F.when(F.col("open_since").isNull(), F.col("orders"))).alias("arrived")))
    region = Window.partitionBy("region")
    still_open = 1 - F.col("arrived") / F.col("under_way")
    return (lengths.withColumn("under_way", F.sum("orders").over(region.orderBy(F.desc("days")))).where("arrived is not null")
            .select("region", "days", "under_way", "arrived", F.product(still_open).over(region.orderBy("days")).alias("open_share"))
            .orderBy("region", "days"))
