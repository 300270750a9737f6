"""The delivered-order fact maintained from streams of raw rows.

Order headers, items, payments and reviews arrive as four file streams.
They are merged into one stream of per-order changes and reduced by a
stateful streaming aggregation keyed by ``order_id``, which keeps each
order's running item, payment and review summaries in the checkpointed state
store (no watermark: rows arriving long after their event are never
dropped).  Every micro-batch emits the orders it changed; those are finished
into fact rows with the static customer, seller and postcode tables and
replace the earlier rows of their ``order_id``.  After all input is consumed the table equals the
batch fact over the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import parse_time, seconds_between
from ..plans.fact import DEFAULT_SINCE, FACT_COLUMNS, attach_customers, delivered_orders, finish_fact
from .changes import maintain, newest_rows
from .sources import MAX_FILES, raw_stream


def _epoch():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

STREAMED_TABLES = ("order_headers", "order_items", "order_payments", "order_reviews")

# Columns of the maintained table that the streaming job returns.
REPORTED_COLUMNS = ("order_id", "customer_unique_id", "customer_state", "seller_state", "distance_km",
                    "main_category", "purchase_ts", "item_count", "goods_value", "freight", "paid",
                    "payment_type", "review_score", "lead_days", "delay_days", "is_late", "is_bad_review")


def order_changes(headers: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame,
                  products: DataFrame, translation: DataFrame) -> DataFrame:
    """One stream of tagged child rows keyed by ``order_id`` (works for batch input too).

    Items are enriched with product weight and English category through
    stream-static joins before they are merged.
    """
    p = products.select("product_id", "product_category_name", F.col("product_weight_g").alias("weight"))
    t = translation.select(F.col("product_category_name").alias("_pt"),
                           F.col("product_category_name_english").alias("_en"))
    it = (items.join(p, "product_id", "left")
          .join(F.broadcast(t), F.col("product_category_name") == F.col("_pt"), "left")
          .select("order_id", F.lit("i").alias("kind"), "order_item_id", "seller_id", "price",
                  "freight_value", F.coalesce("weight", F.lit(0.0)).alias("weight"),
                  F.coalesce("_en", F.lit("unknown")).alias("category")))
    hd = headers.select("order_id", F.lit("h").alias("kind"), "customer_id", "order_status",
                        "order_purchase_timestamp", "order_delivered_customer_date",
                        "order_estimated_delivery_date")
    pm = payments.select("order_id", F.lit("p").alias("kind"), "payment_sequential", "payment_type",
                         "payment_installments", "payment_value")
    rv = reviews.select("order_id", F.lit("r").alias("kind"), "review_id", "review_score",
                        "review_creation_date")
    return (hd.unionByName(it, allowMissingColumns=True)
            .unionByName(pm, allowMissingColumns=True)
            .unionByName(rv, allowMissingColumns=True))


def _is(kind: str) -> Column:
    return F.col("kind") == kind


def _sum_of(rows: str, field: str, kind: str) -> Column:
    """Sum of one field over an array of structs; NULL without a value, as in an aggregation."""
    values = F.filter(F.col(rows)[field], lambda value: value.isNotNull())
    total = F.aggregate(values, F.lit(0).cast(kind), lambda a, b: (a + b).cast(kind))
    return F.when(F.size(values) > 0, total)


def order_state(changes: DataFrame) -> DataFrame:
    """Reduce tagged rows to one running summary per order (streaming-safe aggregates)."""
    review_ts = parse_time("review_creation_date")
    return changes.groupBy("order_id").agg(
        # A later header that has the delivery time wins over the one of an order still under way.
        F.max(F.when(_is("h"), F.struct(
            F.col("order_delivered_customer_date").isNotNull().alias("arrived"), "customer_id", "order_status", "order_purchase_timestamp",
            "order_delivered_customer_date", "order_estimated_delivery_date"))).alias("_h"),
        # Kept as sets, so that rows delivered again change nothing.
        F.collect_set(F.when(_is("i"), F.struct("order_item_id", "price", "freight_value", "weight"))).alias("_lines"),
        F.size(F.collect_set(F.when(_is("i"), F.col("seller_id")))).alias("_sellers"),
        F.min_by(F.struct("category", "seller_id"),
                 F.struct(~_is("i"), -F.col("price"), F.col("order_item_id"))).alias("_main"),
        F.collect_set(F.when(_is("p"), F.struct("payment_sequential", "payment_value"))).alias("_parts"),
        F.min_by(F.struct("payment_installments", "payment_type"),
                 F.struct(~_is("p"), -F.col("payment_value"), F.col("payment_sequential"))).alias("_pay"),
        F.count_if(_is("r")).alias("_reviews"),
        F.min_by(F.col("review_score"),
                 F.struct(~_is("r"), -seconds_between(_epoch(), review_ts), F.col("review_id"))).alias("_score"),
    ).withColumns({
        "_items": F.size("_lines").cast("bigint"), "_pays": F.size("_parts").cast("bigint"),
        "_goods": _sum_of("_lines", "price", "decimal(28,2)"),
        "_freight": _sum_of("_lines", "freight_value", "decimal(28,2)"),
        "_weight": _sum_of("_lines", "weight", "double"),
        "_paid": _sum_of("_parts", "payment_value", "decimal(28,2)"),
    }).drop("_lines", "_parts")


def orders_with_children(state: DataFrame, since: str = DEFAULT_SINCE) -> DataFrame:
    """Qualifying orders with their child summaries, from the running order state."""
    has_items, has_pays = F.col("_items") > 0, F.col("_pays") > 0
    staged = state.where(F.col("_h").isNotNull()).select(
        "order_id",
        F.col("_h.customer_id").alias("customer_id"),
        F.lower(F.col("_h.order_status")).alias("order_status"),
        parse_time(F.col("_h.order_purchase_timestamp")).alias("purchase_ts"),
        parse_time(F.col("_h.order_delivered_customer_date")).alias("delivered_ts"),
        parse_time(F.col("_h.order_estimated_delivery_date")).alias("estimated_ts"),
        F.when(has_items, F.col("_items")).alias("item_count"),
        F.when(has_items, F.col("_sellers")).alias("seller_count"),
        F.when(has_items, F.col("_goods").cast("decimal(18,2)")).alias("goods_value"),
        F.when(has_items, F.col("_freight").cast("decimal(18,2)")).alias("freight"),
        F.when(has_items, F.col("_weight")).alias("weight_g"),
        F.when(has_items, F.col("_main.category")).alias("main_category"),
        F.when(has_items, F.col("_main.seller_id")).alias("main_seller_id"),
        F.when(has_pays, F.col("_paid").cast("decimal(18,2)")).alias("paid"),
        F.when(has_pays, F.col("_pay.payment_installments")).alias("installments"),
        F.when(has_pays, F.col("_pay.payment_type")).alias("payment_type"),
        F.when(F.col("_reviews") > 0, F.col("_score")).alias("review_score"),
    )
    return delivered_orders(staged, since)


def run_fact_stream(spark: SparkSession, source: str, folder: str, customers: DataFrame, sellers: DataFrame,
                    products: DataFrame, translation: DataFrame, geolocation: DataFrame, since: str = DEFAULT_SINCE,
                    max_files: int = MAX_FILES, **trigger) -> StreamingQuery:
    """Start (or resume) the fact stream; each micro-batch replaces the orders it changed.

    ``folder`` holds the checkpoint and the result (see :func:`streamed_fact`);
    ``trigger`` is passed to :func:`~orderscope.streaming.changes.maintain`.
    """
    state = order_state(order_changes(*(raw_stream(spark, source, name, max_files) for name in STREAMED_TABLES),
                                      products, translation))

    def changed_rows(batch: DataFrame) -> DataFrame:
        fact = finish_fact(attach_customers(orders_with_children(batch, since), customers), sellers, geolocation)
        # An order that no longer qualifies has no row in the fact and is gone.
        return batch.select("order_id").join(fact.withColumn("present", F.lit(True)), "order_id", "left")

    return maintain(state, folder, changed_rows, **trigger)


def streamed_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The fact a stream has reached."""
    return newest_rows(spark, folder, "order_id").select(*FACT_COLUMNS)


# After all input is consumed the maintained table equals the batch fact.
STREAMING_FACT_ORDERS_SQL = f"SELECT {', '.join(REPORTED_COLUMNS)} FROM fact_orders"
