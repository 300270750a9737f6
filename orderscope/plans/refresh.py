"""Loading and publishing: raw ingest, the gated fact, and the full refresh.

All writes go through :class:`~orderscope.sources.warehouse.Warehouse`: each
run writes new table versions and publishes them with one manifest at the
end, so readers never see a half-finished refresh, a failed quality gate
leaves the previous tables in place, and a rerun (or a restart after a
stop) publishes the same tables and counts without appending anything.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.staging import (
    latest_review,
    stage_customers,
    stage_orders,
    stage_products,
    stage_sellers,
    zip_centroids,
)
from ..sources.raw import read_raw
from ..sources.schemas import RAW_TABLES
from ..sources.warehouse import LAYERS, Warehouse, new_run_id
from . import dimensions as dims
from .fact import DEFAULT_SINCE, FACT_COLUMNS, build_fact_orders, enforce_quality_gate

PUBLISHED_TABLES = ("fact_orders", "dim_date", "dim_geography", "dim_category", "dim_payment",
                    "dim_customer", "mart_logistics", "mart_satisfaction")


def ensure_layers(spark: SparkSession, root: str) -> None:
    """Create the raw, staging and analytics namespaces if missing."""
    for layer in LAYERS:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{root.rstrip('/')}/{layer}'")


def _report(spark: SparkSession, counts: Iterable[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(list(counts), "table_name string, row_count bigint")


def _write_raw(spark: SparkSession, wh: Warehouse, source: str, run_id: str, fmt: str,
               tables: Iterable[str], file_stems: Mapping[str, str] | None = None
               ) -> dict[tuple[str, str], tuple[str, int]]:
    written = {}
    stems = file_stems or {}
    for name in tables:
        df = read_raw(spark, source, name, fmt, file_stem=stems.get(name))
        written[("raw", name)] = wh.write_counted(df, "raw", name, run_id)
    return written


def ingest_raw_tables(spark: SparkSession, source: str, root: str, fmt: str = "parquet",
                      tables: Iterable[str] = RAW_TABLES,
                      file_stems: Mapping[str, str] | None = None) -> DataFrame:
    """Load the raw export into the raw layer, replacing any earlier load.

    Each of the nine tables is read by name with its declared schema (extra
    columns kept, nothing cleaned or deduplicated); other files in the source
    folder are ignored.  ``fmt`` is ``parquet`` or ``csv`` (header row, quoted
    fields, multi-line review texts); ``file_stems`` maps table names to file
    names when the export names its files differently.  Returns rows per table.
    """
    ensure_layers(spark, root)
    wh = Warehouse(spark, root)
    run_id = new_run_id()
    written = _write_raw(spark, wh, source, run_id, fmt, tables, file_stems)
    wh.commit(run_id, written)
    return _report(spark, [(name, n) for (_, name), (_, n) in written.items()])


def publish_staging_views(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Register the staging views of the current session (lazy, never stored)."""
    views = {
        "stage_orders": stage_orders(raw["order_headers"]),
        "stage_customers": stage_customers(raw["customers"]),
        "stage_sellers": stage_sellers(raw["sellers"]),
        "stage_products": stage_products(raw["products"], raw["category_translation"]),
        "latest_review": latest_review(raw["order_reviews"]),
        "zip_centroids": zip_centroids(raw["geolocation"]),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


FACT_PARTITIONS = ("purchase_year", "purchase_month")


def _by_month(fact: DataFrame) -> DataFrame:
    """Group the fact's rows by purchase month; Spark splits a large month over several writers by its size."""
    return fact.hint("rebalance", *FACT_PARTITIONS)


def _write_gated_fact(wh: Warehouse, raw: Mapping[str, DataFrame], run_id: str, since: str) -> tuple[str, int]:
    """Write the fact as an unpublished version, by purchase month, and gate it; raise if it fails."""
    built = build_fact_orders(raw, since)
    path, rows = wh.write_counted(_by_month(built), "analytics", "fact_orders", run_id,
                                  partition_by=FACT_PARTITIONS)
    # An empty fact writes no month folders; gate it as the empty table it is.
    written = read_fact(wh.spark, path) if rows else wh.spark.createDataFrame([], built.schema)
    enforce_quality_gate(written)
    return path, rows


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read a written fact version with its columns in their usual order."""
    return spark.read.parquet(path).select(*FACT_COLUMNS)


def publish_fact_orders(spark: SparkSession, source: str, root: str, since: str = DEFAULT_SINCE,
                        fmt: str = "parquet") -> DataFrame:
    """Build the fact from a raw export, gate it, and publish it; return the published fact."""
    wh = Warehouse(spark, root)
    run_id = new_run_id()
    raw = {name: read_raw(spark, source, name, fmt, keep_extra=False) for name in RAW_TABLES}
    path, rows = _write_gated_fact(wh, raw, run_id, since)
    wh.commit(run_id, {("analytics", "fact_orders"): (path, rows)})
    return read_fact(spark, path)


def _register(spark: SparkSession, layer: str, name: str, path: str) -> None:
    """Let ``layer.name`` in the catalog show the files of a published version.

    Names in the catalog are views, as a view is replaced in one step: a reader
    finds the earlier version or the new one, never nothing.
    """
    view = f"{layer}.{name}"
    if spark.catalog.tableExists(view) and spark.catalog.getTable(view).tableType != "VIEW":
        # Left by an earlier release; only the entry goes, its files stay.
        spark.sql(f"DROP TABLE {view}")
    columns = ", ".join(FACT_COLUMNS) if name == "fact_orders" else "*"
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} FROM parquet.`{path}`")


def warehouse_refresh(spark: SparkSession, source: str, root: str, since: str = DEFAULT_SINCE,
                      fmt: str = "parquet") -> DataFrame:
    """Full refresh: raw load, staging views, gated fact, calendar, dimensions, marts.

    The fact is gated before anything is published; a failing gate raises
    and publishes nothing.  Downstream tables read the written fact, so the
    expensive joins run once.  Returns rows per published analytics table.
    """
    ensure_layers(spark, root)
    wh = Warehouse(spark, root)
    run_id = new_run_id()
    written = _write_raw(spark, wh, source, run_id, fmt, RAW_TABLES)
    raw = {name: spark.read.parquet(written[("raw", name)][0]) for name in RAW_TABLES}
    publish_staging_views(raw)
    fact_path, fact_rows = _write_gated_fact(wh, raw, run_id, since)
    written[("analytics", "fact_orders")] = (fact_path, fact_rows)
    fact = read_fact(spark, fact_path)
    builders = {
        "dim_date": dims.dim_date, "dim_geography": dims.dim_geography,
        "dim_category": dims.dim_category, "dim_payment": dims.dim_payment,
        "dim_customer": dims.dim_customer, "mart_logistics": dims.mart_logistics,
        "mart_satisfaction": dims.mart_satisfaction,
    }
    for name, build in builders.items():
        written[("analytics", name)] = wh.write_counted(build(fact), "analytics", name, run_id)
    wh.commit(run_id, written)
    for (layer, name), (path, _) in written.items():
        _register(spark, layer, name, path)
    return _report(spark, [(name, written[("analytics", name)][1]) for name in PUBLISHED_TABLES])


INGEST_RAW_TABLES_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in RAW_TABLES)

WAREHOUSE_REFRESH_SQL = """
SELECT 'fact_orders' AS table_name, count(*) AS row_count FROM fact_orders
UNION ALL SELECT 'dim_date', CAST(max(CAST(purchase_ts AS DATE)) - min(CAST(purchase_ts AS DATE)) + 1 AS BIGINT)
  FROM fact_orders
UNION ALL SELECT 'dim_geography', count(*) FROM (
  SELECT customer_state FROM fact_orders WHERE customer_state IS NOT NULL
  UNION SELECT seller_state FROM fact_orders WHERE seller_state IS NOT NULL)
UNION ALL SELECT 'dim_category', count(DISTINCT main_category) FROM fact_orders
UNION ALL SELECT 'dim_payment', count(DISTINCT payment_type) FROM fact_orders
UNION ALL SELECT 'dim_customer', count(DISTINCT customer_unique_id) FROM fact_orders
UNION ALL SELECT 'mart_logistics', count(*) FROM fact_orders
UNION ALL SELECT 'mart_satisfaction', count(*) FROM fact_orders WHERE review_score IS NOT NULL"""
