"""Raw ingest, gated publishing and the full refresh, on scratch folders."""

import os

import pytest

from orderscope.plans import refresh
from orderscope.plans.fact import QualityGateError, build_fact_orders
from orderscope.sources.raw import RawTables
from orderscope.sources.warehouse import Warehouse


@pytest.fixture()
def root(tmp_path):
    return str(tmp_path / "warehouse")


def _counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def test_ingest_reports_rows_and_rerun_replaces(spark, data_root, root):
    folder = os.path.join(data_root, "odd")
    first = _counts(refresh.ingest_raw_tables(spark, folder, root))
    second = _counts(refresh.ingest_raw_tables(spark, folder, root))
    assert first == second
    raw = RawTables(spark, folder, keep_extra=True)
    assert first == {name: raw[name].count() for name in first}
    wh = Warehouse(spark, root)
    assert wh.read("raw", "order_reviews").count() == first["order_reviews"]
    assert set(wh.read("raw", "products").columns) >= {"product_name_lenght", "product_photos_qty"}


def test_refresh_publishes_all_tables_and_is_repeatable(spark, data_root, root):
    folder = os.path.join(data_root, "sf0.001")
    first = _counts(refresh.warehouse_refresh(spark, folder, root))
    assert set(first) == set(refresh.PUBLISHED_TABLES)
    fact = build_fact_orders(RawTables(spark, folder))
    assert first["fact_orders"] == fact.count()
    assert first["mart_logistics"] == first["fact_orders"]
    second = _counts(refresh.warehouse_refresh(spark, folder, root))
    assert first == second
    wh = Warehouse(spark, root)
    assert wh.read("analytics", "fact_orders").count() == first["fact_orders"]
    assert spark.table("analytics.dim_customer").count() == first["dim_customer"]


def test_failed_gate_keeps_previous_fact(spark, data_root, root):
    folder = os.path.join(data_root, "sf0.001")
    published = refresh.publish_fact_orders(spark, folder, root).count()
    wh = Warehouse(spark, root)
    before = wh.current_path("analytics", "fact_orders")
    with pytest.raises(QualityGateError):
        refresh.publish_fact_orders(spark, folder, root, since="2031-01-01 00:00:00")
    assert wh.current_path("analytics", "fact_orders") == before
    assert wh.read("analytics", "fact_orders").count() == published


def test_csv_export_with_other_file_names(spark, data_root, tmp_path):
    """CSV files under different names, with quoted multi-line review texts, load like Parquet."""
    import pandas as pd

    from orderscope.sources.raw import read_raw_tables
    from orderscope.sources.schemas import RAW_TABLES

    folder = os.path.join(data_root, "odd")
    export = tmp_path / "csv"
    export.mkdir()
    stems = {name: f"export_{name}_v2" for name in RAW_TABLES}
    for name in RAW_TABLES:
        pd.read_parquet(os.path.join(folder, f"{name}.parquet")).to_csv(export / f"{stems[name]}.csv", index=False)
    (export / "notes.csv").write_text("not,a,table\n1,2,3\n")
    reviews = pd.read_parquet(os.path.join(folder, "order_reviews.parquet"))
    assert reviews["review_comment_message"].fillna("").str.contains("\n").any()

    counts = _counts(refresh.ingest_raw_tables(spark, str(export), str(tmp_path / "wh"), fmt="csv",
                                               file_stems=stems))
    parquet_raw = RawTables(spark, folder, keep_extra=True)
    assert counts == {name: parquet_raw[name].count() for name in RAW_TABLES}
    from_csv = build_fact_orders(read_raw_tables(spark, str(export), fmt="csv", file_stems=stems))
    from_parquet = build_fact_orders(RawTables(spark, folder))
    assert from_csv.exceptAll(from_parquet).count() == 0 and from_parquet.exceptAll(from_csv).count() == 0


def test_published_fact_prunes_months(spark, data_root, root):
    from pyspark.sql import functions as F

    folder = os.path.join(data_root, "sf0.001")
    published = refresh.publish_fact_orders(spark, folder, root)
    fact = Warehouse(spark, root).read("analytics", "fact_orders")
    month = fact.where((F.col("purchase_year") == 2018) & (F.col("purchase_month") == 3))
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "purchase_month" in plan.split("PartitionFilters: [")[1].split("]")[0]
    want = published.where((F.col("purchase_year") == 2018) & (F.col("purchase_month") == 3)).count()
    assert month.count() == want > 0
