"""Physical-plan properties that matter at scale."""

import os
import re

from orderscope import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")


def _restore(spark):
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.enabled")


def test_fact_plan_is_native_and_children_meet_orders_without_reshuffle(spark, data_root):
    _no_broadcast(spark)
    try:
        plan = _plan(jobs.fact(spark, os.path.join(data_root, "sf0.001")))
    finally:
        _restore(spark)
    assert "Python" not in plan
    assert "SinglePartition" not in plan
    # Orders are shuffled on order_id once; the three child reductions arrive already
    # partitioned on order_id, so only the orders side and the children's own
    # aggregations shuffle on that key.
    exchanges = re.findall(r"Exchange hashpartitioning\((\w+)#", plan)
    assert exchanges.count("order_id") == 4
    # Only bounded lookups are broadcast: the category list, the sellers and the
    # postcode centroids (one exchange, reused for customer and seller).  The
    # fact rows themselves are never shuffled on a seller or category key.
    ops = [line.strip().lstrip("+- :*()0123456789") for line in plan.splitlines()]
    assert sum(op.startswith("BroadcastExchange") for op in ops) == 3
    assert any(op.startswith("ReusedExchange") for op in ops)
    assert "main_seller_id" not in exchanges and "product_category_name" not in exchanges


def test_pushdown_and_pruning_reach_the_scan(spark, data_root):
    plan = _plan(jobs.late_by_customer_state(spark, os.path.join(data_root, "sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    headers = [s for s in scans if "order_headers" in s or "order_status" in s]
    assert headers and "order_approved_at" not in headers[0]
    assert "PushedFilters: [IsNotNull(order_status)" in headers[0]


def test_rank_tests_use_no_python_on_rows_and_no_global_window(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    from orderscope.operators.ranks import midranks, value_counts
    counts = value_counts(jobs.fact(spark, folder), "freight")
    plan = _plan(midranks(counts, "freight"))
    assert "Python" not in plan
    windows = [line for line in plan.splitlines() if line.strip().lstrip("+- *()0123456789").startswith("Window")]
    assert windows and all("_bucket" in w for w in windows)
