"""Where the raw orders and payments go on their way to the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .fact import DEFAULT_SINCE

OUTCOMES = ("no header", "not delivered", "no delivery time", "before 2017", "no customer", "in fact")


def fact_reconciliation(staged_orders: DataFrame, customers: DataFrame, order_payments: DataFrame, since: str = DEFAULT_SINCE) -> DataFrame:
    """Orders and money per outcome: the first rule that keeps an order out of the fact, or ``in fact``.

    Every order id found among the orders or the payments gets exactly one
    outcome, so the orders and the money of all rows add up to the raw tables'.
    """
    known = customers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    orders = staged_orders.join(known, "customer_id", "left").select(
        "order_id", "order_status", "purchase_ts", "delivered_ts", "_known", F.lit(True).alias("_header"))
    paid = order_payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    bought = F.coalesce(F.col("purchase_ts") >= F.lit(since).cast("timestamp_ntz"), F.lit(False))
    outcome = (F.when(F.col("_header").isNull(), OUTCOMES[0])
               .when(~F.col("order_status").eqNullSafe("delivered"), OUTCOMES[1])
               .when(F.col("delivered_ts").isNull(), OUTCOMES[2])
               .when(~bought, OUTCOMES[3])
               .when(F.col("_known").isNull(), OUTCOMES[4]).otherwise(OUTCOMES[5]))
    counts = orders.join(paid, "order_id", "full").groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("paid").alias("paid"))
    asked = staged_orders.sparkSession.createDataFrame([(i, name) for i, name in enumerate(OUTCOMES)], "place int, outcome string")
    return (asked.join(counts, "outcome", "left").orderBy("place")
            .select("outcome", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("paid", F.lit(0)).cast("decimal(18,2)").alias("paid")))
