"""What lies behind late orders and bad reviews: sellers, carriers, or neither."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import SECONDS_PER_DAY, parse_time, period_start, seconds_between
from ..functions.exact import mean, rate_of_known, share

CAUSES = ("seller", "both", "transport", "unknown")


def late_orders_by_cause(fact: DataFrame, order_items: DataFrame) -> DataFrame:
    """Late orders by who held them up, with their delay, bad reviews and the money paid for them.

    ``fact`` must carry ``carrier_ts``.  The seller's overrun is the time from the
    latest shipping limit of the order's items to the hand-over to the carrier:

    * ``seller``: without the overrun the order would have been on time;
    * ``both``: there was an overrun, but the order would have been late anyway;
    * ``transport``: the seller kept the limit;
    * ``unknown``: the hand-over or the limit is not known.
    """
    limits = order_items.groupBy("order_id").agg(F.max(parse_time("shipping_limit_date")).alias("_limit"))
    overrun, delay = seconds_between("_limit", "carrier_ts"), seconds_between("estimated_ts", "delivered_ts")
    cause = (F.when(overrun.isNull(), "unknown").when(overrun <= 0, "transport")
             .when(overrun >= delay, "seller").otherwise("both"))
    found = fact.where("is_late = 1").join(limits, "order_id", "left").groupBy(cause.alias("cause")).agg(
        F.count(F.lit(1)).alias("orders"), mean("delay_days").alias("avg_delay_days"),
        rate_of_known("is_bad_review").alias("bad_review_rate"), F.sum("paid").alias("paid"))
    asked = fact.sparkSession.createDataFrame(list(enumerate(CAUSES)), "place int, cause string")
    return (asked.join(found, "cause", "left").orderBy("place")
            .select("cause", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), "avg_delay_days", "bad_review_rate",
                    F.coalesce("paid", F.lit(0)).cast("decimal(18,2)").alias("revenue_at_risk")))


def carrier_scorecard(fact: DataFrame, order_carriers: DataFrame) -> DataFrame:
    """Late rate and last leg of each carrier beside what is usual where and when it delivered.

    ``fact`` must carry ``carrier_ts``.  What is usual for an order is the mean over
    all orders of the same destination state and purchase month, whoever brought
    them.  Orders without a known carrier share one row.

    Orders are counted once per carrier, state and month; all figures come from
    those counts, whose number does not grow with the orders.
    """
    last_leg = seconds_between("carrier_ts", "delivered_ts")
    counts = (fact.join(order_carriers.select("order_id", "carrier_id"), "order_id", "left")
              .groupBy("carrier_id", "customer_state", period_start("purchase_ts", "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("is_late").alias("late"),
                   F.count(last_leg).alias("legs"), F.sum(last_leg).alias("seconds")))
    alike = Window.partitionBy("customer_state", "month")
    usual = counts.withColumns({
        "usual_late": share(F.sum("late").over(alike), F.sum("orders").over(alike)),
        "usual_seconds": share(F.sum("seconds").over(alike), F.sum("legs").over(alike))})
    orders, leg_days = F.sum("orders"), F.sum("legs") * SECONDS_PER_DAY
    return usual.groupBy("carrier_id").agg(
        orders.alias("orders"),
        share(F.sum("late"), orders).alias("late_rate"),
        share(F.sum(F.col("orders") * F.col("usual_late")), orders).alias("expected_late_rate"),
        share(F.sum("seconds"), leg_days).alias("avg_last_leg_days"),
        share(F.sum(F.col("legs") * F.col("usual_seconds")), leg_days).alias("expected_last_leg_days"),
    ).orderBy("carrier_id")


def bad_reviews_from_lateness(fact: DataFrame) -> DataFrame:
    """Per destination state, bad reviews of late orders beyond those to expect had they been on time.

    The peers of a late order are the reviewed on-time orders of the same state
    and main category; their share of bad reviews is what to expect.  Late orders
    without peers are counted, but not compared.
    """
    late, bad = F.col("is_late") == 1, F.col("is_bad_review") == 1
    counts = fact.where("is_bad_review is not null").groupBy("customer_state", "main_category").agg(
        F.count_if(late).alias("late"), F.count_if(late & bad).alias("late_bad"),
        F.count_if(~late).alias("peers"), F.count_if(~late & bad).alias("peers_bad"))
    with_peers = lambda name: F.coalesce(F.sum(F.when(F.col("peers") > 0, F.col(name))), F.lit(0)).alias(name)
    return (counts.groupBy("customer_state").agg(
        F.sum("late").alias("late_reviews"), with_peers("late").alias("compared"), with_peers("late_bad").alias("bad_reviews"),
        F.coalesce(F.sum(share(F.col("late") * F.col("peers_bad"), F.col("peers"))), F.lit(0.0)).alias("expected_bad"))
        .where("late_reviews > 0").withColumn("extra_bad", F.col("bad_reviews") - F.col("expected_bad")).orderBy("customer_state"))
