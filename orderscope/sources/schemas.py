"""Declared schemas of the nine raw marketplace tables.

Times arrive as text (``yyyy-MM-dd HH:mm:ss``) and are parsed in staging, so
a malformed export fails there, loudly, instead of at read time.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


MONEY = DecimalType(18, 2)

RAW_SCHEMAS: dict[str, StructType] = {
    "order_headers": _schema(
        ("order_id", StringType()),
        ("customer_id", StringType()),
        ("order_status", StringType()),
        ("order_purchase_timestamp", StringType()),
        ("order_approved_at", StringType()),
        ("order_delivered_carrier_date", StringType()),
        ("order_delivered_customer_date", StringType()),
        ("order_estimated_delivery_date", StringType()),
    ),
    "order_items": _schema(
        ("order_id", StringType()),
        ("order_item_id", IntegerType()),
        ("product_id", StringType()),
        ("seller_id", StringType()),
        ("shipping_limit_date", StringType()),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "order_payments": _schema(
        ("order_id", StringType()),
        ("payment_sequential", IntegerType()),
        ("payment_type", StringType()),
        ("payment_installments", LongType()),
        ("payment_value", MONEY),
    ),
    "order_reviews": _schema(
        ("review_id", StringType()),
        ("order_id", StringType()),
        ("review_score", LongType()),
        ("review_comment_title", StringType()),
        ("review_comment_message", StringType()),
        ("review_creation_date", StringType()),
        ("review_answer_timestamp", StringType()),
    ),
    "customers": _schema(
        ("customer_id", StringType()),
        ("customer_unique_id", StringType()),
        ("customer_zip_code_prefix", IntegerType()),
        ("customer_city", StringType()),
        ("customer_state", StringType()),
    ),
    "sellers": _schema(
        ("seller_id", StringType()),
        ("seller_zip_code_prefix", IntegerType()),
        ("seller_city", StringType()),
        ("seller_state", StringType()),
    ),
    "products": _schema(
        ("product_id", StringType()),
        ("product_category_name", StringType()),
        ("product_name_lenght", DoubleType()),
        ("product_description_lenght", DoubleType()),
        ("product_photos_qty", DoubleType()),
        ("product_weight_g", DoubleType()),
        ("product_length_cm", DoubleType()),
        ("product_height_cm", DoubleType()),
        ("product_width_cm", DoubleType()),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", IntegerType()),
        ("geolocation_lat", DoubleType()),
        ("geolocation_lng", DoubleType()),
        ("geolocation_city", StringType()),
        ("geolocation_state", StringType()),
    ),
    "category_translation": _schema(
        ("product_category_name", StringType()),
        ("product_category_name_english", StringType()),
    ),
    "order_carriers": _schema(
        ("order_id", StringType()),
        ("carrier_id", LongType()),
    ),
}

# The tables of every export; the carriers come as a separate file.
RAW_TABLES: tuple[str, ...] = tuple(name for name in RAW_SCHEMAS if name != "order_carriers")
