"""What was known of a seller and a route when an order was bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exact import share
from ..operators.materialize import materialize

SELLER = ("main_seller_id",)
ROUTE = ("seller_state", "customer_state")


def counts_before(events: DataFrame, keys: tuple[str, ...], time: str, counts: tuple[str, ...]) -> DataFrame:
    """For each key and instant in ``events``, the sums of ``counts`` over all strictly earlier events of the key.

    Events are first summed per key and instant, then per key and day.  A
    running sum within each day is added to one over the days before.  Both are
    bounded by the calendar, not by the number of events: a key has at most
    86,400 seconds in a day, and its days are spread over the tasks.
    """
    instants = events.groupBy(*keys, time).agg(*(F.sum(c).alias(c) for c in counts)).withColumn("_day", F.to_date(time))
    days = instants.groupBy(*keys, "_day").agg(*(F.sum(c).alias(f"_{c}") for c in counts))
    earlier_days = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(*keys, "_day", *(F.sum(f"_{c}").over(earlier_days).alias(f"_{c}") for c in counts))
    same_day = Window.partitionBy(*keys, "_day").orderBy(time).rowsBetween(Window.unboundedPreceding, -1)
    running = instants.select(*keys, "_day", time, *(F.sum(c).over(same_day).alias(c) for c in counts))
    return running.join(carried, [*keys, "_day"]).select(
        *keys, time, *((F.coalesce(c, F.lit(0)) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in counts))


def delivery_record_at_purchase(fact: DataFrame) -> DataFrame:
    """Per order: earlier deliveries of its main seller and of its route, and the share of them that were late.

    ``fact`` must carry ``main_seller_id`` (see ``build_fact_orders``'s
    ``extra_columns``).  Only deliveries made before the purchase count, so the
    figures can feed a forecast made at that moment.  An order without seller
    has no record: counts of 0 and NULL rates.
    """
    rows = materialize(fact.select("order_id", *SELLER, *ROUTE, "purchase_ts", "delivered_ts", "is_late"))
    out = rows
    # An order delivered before its own purchase time is no earlier delivery of itself.
    own = (F.col("delivered_ts") < F.col("purchase_ts")).cast("int")
    for name, keys in (("seller", SELLER), ("route", ROUTE)):
        keyed = rows.dropna(subset=list(keys))
        events = keyed.select(*keys, F.explode(F.array(
            F.struct(F.col("delivered_ts").alias("ts"), F.lit(1).alias("n"), F.col("is_late").alias("late")),
            F.struct(F.col("purchase_ts").alias("ts"), F.lit(0).alias("n"), F.lit(0).alias("late")))).alias("e")).select(*keys, "e.*")
        known = counts_before(events, keys, "ts", ("n", "late")).withColumnsRenamed({"ts": "purchase_ts", "n": "_n", "late": "_late"})
        deliveries = F.coalesce(F.col("_n") - own, F.lit(0)).cast("bigint")
        out = (out.join(known, [*keys, "purchase_ts"], "left")
               .withColumn(f"{name}_deliveries", deliveries)
               .withColumn(f"{name}_late_rate", share(F.col("_late") - own * F.col("is_late"), deliveries))
               .drop("_n", "_late"))
    return out.select("order_id", "seller_deliveries", "seller_late_rate", "route_deliveries", "route_late_rate")
