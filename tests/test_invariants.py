"""Invariants that must hold on any export."""

import os

import pytest
from pyspark.sql import functions as F

from orderscope import jobs
from orderscope.operators.staging import stage_customers, stage_orders
from orderscope.plans import dashboards, dimensions, hypothesis
from orderscope.plans.fact import delivered_orders
from orderscope.sources.raw import RawTables


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def ctx(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    return spark, folder, jobs.fact(spark, folder)


def test_fact_rows_are_in_scope_orders_with_a_customer(ctx):
    spark, folder, fact = ctx
    raw = RawTables(spark, folder)
    in_scope = delivered_orders(stage_orders(raw.order_headers)).join(
        stage_customers(raw.customers).select("customer_id"), "customer_id", "left_semi")
    assert fact.count() == in_scope.count() == fact.select("order_id").distinct().count()


def test_customer_totals_add_up_to_revenue(ctx):
    _, _, fact = ctx
    total = dimensions.dim_customer(fact).agg(F.sum("total_paid")).first()[0]
    revenue = dashboards.customer_value_kpis(fact).first()["revenue"]
    assert total == revenue
    persons = dimensions.dim_customer(fact).agg(F.sum("orders")).first()[0]
    assert persons == fact.count()


def test_rank_tests_do_not_depend_on_partitioning(ctx):
    _, _, fact = ctx
    a = hypothesis.lateness_score_mann_whitney(fact).first()
    b = hypothesis.lateness_score_mann_whitney(fact.repartition(13, "order_id")).first()
    assert a == b
    k1 = hypothesis.freight_state_kruskal(fact).first()
    k2 = hypothesis.freight_state_kruskal(fact.repartition(5)).first()
    assert k1["h"] == pytest.approx(k2["h"], rel=1e-12) and k1["n"] == k2["n"]
