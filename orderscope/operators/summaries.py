"""Per-order reductions of the 1:N child tables.

Children are reduced to one row per order *before* they meet the orders, so
the fact never fans out.  Each reduction is a single hash aggregation keyed
by ``order_id``; arg-max picks use ``min_by`` on a composite key, so the
whole row of the winning child comes from one item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_item_summary(order_items: DataFrame, products: DataFrame,
                       translation: DataFrame) -> DataFrame:
    """Item count, distinct sellers, value sums, weight, and the main item.

    The main item has the highest price (ties: smallest item id); its English
    category ('unknown' if product, category or translation is missing) and
    its seller are reported.  A missing weight counts as 0.

    The category list is a fixed catalogue of a few dozen names and is
    broadcast.  The product join is the one join on a skewed key (a dozen products carry
    a few percent of all lines); products hold one row per key, so when they
    are too large to broadcast, adaptive execution splits the hot item
    partitions and replicates the matching product partition.
    """
    # One row per product and per category by construction: only then can Spark leave out these
    # joins for reports that use neither weight nor category.
    p = products.groupBy("product_id").agg(F.first("product_category_name").alias("product_category_name"),
                                           F.first("product_weight_g").alias("product_weight_g"))
    t = (translation.select(F.col("product_category_name").alias("_pt"), F.col("product_category_name_english").alias("_en"))
         .groupBy("_pt").agg(F.first("_en").alias("_en")))
    items = (
        order_items.select("order_id", "order_item_id", "product_id", "seller_id",
                           "price", "freight_value")
        .join(p, "product_id", "left")
        .join(F.broadcast(t), F.col("product_category_name") == F.col("_pt"), "left")
        .select(
            "order_id", "order_item_id", "seller_id", "price", "freight_value",
            F.coalesce("product_weight_g", F.lit(0.0)).alias("_w"),
            F.coalesce("_en", F.lit("unknown")).alias("_cat"),
        )
    )
    dearest = F.struct((-F.col("price")).alias("p"), F.col("order_item_id").alias("i"))
    # Pre-partitioning by order id lets the distinct-seller count and the
    # arg-max share one exchange instead of two.
    return (
        items.repartition("order_id")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("item_count"),
            F.count_distinct("seller_id").alias("seller_count"),
            F.sum("price").cast("decimal(18,2)").alias("goods_value"),
            F.sum("freight_value").cast("decimal(18,2)").alias("freight"),
            F.sum("_w").alias("weight_g"),
            F.min_by("_cat", dearest).alias("main_category"),
            F.min_by("seller_id", dearest).alias("main_seller_id"),
        )
    )


def order_payment_summary(order_payments: DataFrame) -> DataFrame:
    """Amount paid, and instalments and type of the largest payment.

    Ties between equal payments go to the smallest payment sequence number.
    """
    main = F.min_by(
        F.struct(F.col("payment_installments").alias("n"), F.col("payment_type").alias("t")),
        F.struct((-F.col("payment_value")).alias("v"), F.col("payment_sequential").alias("q")),
    )
    return (
        order_payments.groupBy("order_id")
        .agg(F.sum("payment_value").cast("decimal(18,2)").alias("paid"), main.alias("_m"))
        .select("order_id", "paid", F.col("_m.n").alias("installments"),
                F.col("_m.t").alias("payment_type"))
    )


def payment_mode_summary(order_payments: DataFrame) -> DataFrame:
    """Alternative payment summary: maximum instalments and commonest type.

    Type counts are reduced per (order, type) first; the commonest type per
    order (ties: alphabetically smallest) is an arg-max over those few rows.
    """
    per_type = order_payments.groupBy("order_id", "payment_type").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("payment_value").alias("_v"),
        F.max("payment_installments").alias("_i"),
    )
    common = F.min_by(F.col("payment_type"), F.struct((-F.col("_n")).alias("n"),
                                                     F.col("payment_type").alias("t")))
    return per_type.groupBy("order_id").agg(
        F.sum("_v").cast("decimal(18,2)").alias("paid"),
        F.max("_i").alias("max_installments"),
        common.alias("common_type"),
    )
