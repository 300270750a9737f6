"""Staging: typed, normalised views of the raw tables.

Staging never stores data; each function is a lazy projection or a per-key
reduction that Catalyst folds into whichever job reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_time, seconds_between

def _epoch():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def stage_orders(order_headers: DataFrame) -> DataFrame:
    """Lower-cased status (not trimmed) and the five lifecycle times parsed.

    Blank time text becomes NULL; any other unparseable text fails the job.
    """
    return order_headers.select(
        "order_id",
        "customer_id",
        F.lower("order_status").alias("order_status"),
        parse_time("order_purchase_timestamp").alias("purchase_ts"),
        parse_time("order_approved_at").alias("approved_ts"),
        parse_time("order_delivered_carrier_date").alias("carrier_ts"),
        parse_time("order_delivered_customer_date").alias("delivered_ts"),
        parse_time("order_estimated_delivery_date").alias("estimated_ts"),
    )


def stage_customers(customers: DataFrame) -> DataFrame:
    """Zip prefix as an integer; city trimmed and lower-cased; state trimmed and upper-cased."""
    return customers.select(
        "customer_id",
        "customer_unique_id",
        F.col("customer_zip_code_prefix").cast("int").alias("zip_prefix"),
        F.lower(F.trim("customer_city")).alias("city"),
        F.upper(F.trim("customer_state")).alias("state"),
    )


def stage_sellers(sellers: DataFrame) -> DataFrame:
    """As :func:`stage_customers`, for sellers."""
    return sellers.select(
        "seller_id",
        F.col("seller_zip_code_prefix").cast("int").alias("zip_prefix"),
        F.lower(F.trim("seller_city")).alias("city"),
        F.upper(F.trim("seller_state")).alias("state"),
    )


def stage_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with English and Portuguese category names ('unknown' when missing).

    The translation list is a small fixed catalogue (a few dozen names) and
    is broadcast.
    """
    t = translation.select(
        F.col("product_category_name").alias("_pt"),
        F.col("product_category_name_english").alias("_en"),
    )
    return (
        products.join(F.broadcast(t), products["product_category_name"] == t["_pt"], "left")
        .select(
            "product_id",
            F.coalesce("_en", F.lit("unknown")).alias("category_en"),
            F.coalesce("product_category_name", F.lit("unknown")).alias("category_pt"),
            F.col("product_weight_g").alias("weight_g"),
            F.col("product_length_cm").alias("length_cm"),
            F.col("product_height_cm").alias("height_cm"),
            F.col("product_width_cm").alias("width_cm"),
        )
    )


def latest_review(order_reviews: DataFrame, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """The newest review of each order; ties go to the smallest review id.

    One aggregation per order with ``min_by`` on (−creation time, review id),
    which combines map-side, so repeated rows and hot orders cost nothing extra.
    A review without a creation time sorts first, as newest-first orderings
    put NULLs first.  ``extra_columns`` of the chosen review are kept too.
    """
    ts = parse_time("review_creation_date")
    r = order_reviews.select("order_id", "review_id", "review_score", ts.alias("review_ts"), *extra_columns)
    newest_first = F.struct((-seconds_between(_epoch(), F.col("review_ts"))).alias("k"),
                            F.col("review_id").alias("id"))
    chosen = F.min_by(F.struct("review_score", "review_ts", *extra_columns), newest_first)
    return (r.groupBy("order_id").agg(chosen.alias("_r"))
            .select("order_id", F.col("_r.review_score").alias("review_score"),
                    F.col("_r.review_ts").alias("review_ts"), *(F.col(f"_r.{c}").alias(c) for c in extra_columns)))


def best_review(order_reviews: DataFrame) -> DataFrame:
    """The highest review score of each order."""
    return order_reviews.groupBy("order_id").agg(F.max("review_score").alias("review_score"))


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean coordinates and alphabetically greatest state per postcode prefix.

    Every point counts, repeats included.  Means and max are algebraic, so the
    aggregation combines map-side and a hot prefix never lands whole on one task.
    """
    return geolocation.groupBy(
        F.col("geolocation_zip_code_prefix").cast("int").alias("zip_prefix")
    ).agg(
        F.avg("geolocation_lat").alias("lat"),
        F.avg("geolocation_lng").alias("lng"),
        F.max("geolocation_state").alias("state"),
    )


def complete_cases(df: DataFrame, cols: list[str], predicate=None) -> DataFrame:
    """Rows with no NULL in ``cols`` (and satisfying ``predicate`` when given)."""
    out = df.dropna(subset=list(cols))
    return out.where(predicate) if predicate is not None else out
