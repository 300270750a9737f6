"""Daily order KPIs maintained from the order-header stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import parse_time
from .changes import maintain, newest_rows
from .sources import MAX_FILES, raw_stream


def daily_order_counts(order_headers: DataFrame) -> DataFrame:
    """Per purchase day: orders, delivered orders (with a delivery time), late deliveries.

    Works on a batch or a streaming DataFrame.  No watermark: a row arriving
    months after its purchase day still updates that day.
    """
    delivered_ts = parse_time("order_delivered_customer_date")
    delivered = (F.lower("order_status") == "delivered") & delivered_ts.isNotNull()
    late = delivered & (delivered_ts > parse_time("order_estimated_delivery_date"))
    return (order_headers
            .groupBy(F.to_date(parse_time("order_purchase_timestamp")).alias("purchase_date"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(delivered).alias("delivered"),
                 F.count_if(F.coalesce(late, F.lit(False))).alias("late")))


def run_daily_order_kpis(spark: SparkSession, source: str, folder: str, max_files: int = MAX_FILES, **trigger) -> StreamingQuery:
    """Start (or resume) the stream; each micro-batch replaces the days it changed.

    ``folder`` holds the checkpoint and the result (see :func:`daily_order_kpis`);
    ``trigger`` is passed to :func:`~orderscope.streaming.changes.maintain`.
    """
    counts = daily_order_counts(raw_stream(spark, source, "order_headers", max_files))
    return maintain(counts, folder, lambda batch: batch.withColumn("present", F.lit(True)), **trigger)


def daily_order_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The daily counts a stream has reached."""
    return newest_rows(spark, folder, "purchase_date")


STREAMING_DAILY_ORDER_KPIS_SQL = """
SELECT CAST(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS purchase_date,
       count(*) AS orders,
       count(*) FILTER (WHERE lower(order_status) = 'delivered' AND d IS NOT NULL) AS delivered,
       count(*) FILTER (WHERE lower(order_status) = 'delivered' AND d IS NOT NULL AND d > e) AS late
FROM (SELECT *,
        CASE WHEN trim(order_delivered_customer_date) = '' THEN NULL
             ELSE strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS d,
        CASE WHEN trim(order_estimated_delivery_date) = '' THEN NULL
             ELSE strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS e
      FROM order_headers)
GROUP BY 1"""
