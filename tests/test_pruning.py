"""What a job reads, and what it does with bad input, whatever the session's settings."""

import os

import pytest
from pyspark.sql import functions as F

from orderscope import jobs
from orderscope.functions.dates import parse_time
from orderscope.plans.hypothesis import spearman
from orderscope.plans.refresh import warehouse_refresh


@pytest.mark.parametrize("job", ["late_by_customer_state", "quarterly_trend", "score_mix", "payment_type_profile",
                                 "customer_value_kpis", "dim_customer"])
def test_reports_without_item_columns_do_not_read_items(spark, data_root, job):
    files = getattr(jobs, job)(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "seller_id" not in files and "product_id" not in files


def test_published_tables_hold_their_rows_in_the_catalog(spark, data_root, tmp_path):
    for _ in range(2):
        report = warehouse_refresh(spark, os.path.join(data_root, "sf0.001"), str(tmp_path / "warehouse")).collect()
        assert {r.table_name: spark.table(f"analytics.{r.table_name}").count() for r in report} == {
            r.table_name: r.row_count for r in report}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_bad_time_text_fails_in_every_session(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception):
            spark.createDataFrame([("junk",)], "t string").select(parse_time("t")).collect()
        assert spark.createDataFrame([(" ",)], "t string").select(parse_time("t")).first()[0] is None
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_constant_column_has_no_rank_correlation(spark):
    rows = spark.range(2000).select(F.lit(3.5).alias("x"), F.rand(1).alias("y"))
    assert spearman(rows, "x", "y").first()["rho"] is None
