"""Backlog, words, cohorts, reconciliation, export check and sliced trend on rows written by hand."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from orderscope.operators.staging import latest_review, stage_orders
from orderscope.plans.backlog import daily_delivery_backlog
from orderscope.plans.cohorts import customer_cohort_retention
from orderscope.plans.dashboards import filtered_kpi_trend
from orderscope.plans.export_check import raw_export_check
from orderscope.plans.reconciliation import fact_reconciliation
from orderscope.plans.review_words import bad_review_words
from orderscope.sources.schemas import RAW_SCHEMAS
from tests.edge_tables import TABLES, edge_raw


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def ts(text):
    return dt.datetime.fromisoformat(text)


def day(text):
    return dt.date.fromisoformat(text)


def test_backlog_counts_open_and_overdue_orders_at_midnight(spark):
    fact = spark.createDataFrame([
        (ts("2018-03-01 09:00:00"), ts("2018-03-04 00:00:00"), ts("2018-03-03 00:00:00"), 1),
        (ts("2018-03-01 10:00:00"), ts("2018-03-01 23:00:00"), None, 0),
        (ts("2018-03-03 10:00:00"), ts("2018-03-06 08:00:00"), None, 0),
        (ts("2018-03-04 10:00:00"), ts("2018-03-02 08:00:00"), ts("2018-03-01 00:00:00"), 1),
    ], "purchase_ts timestamp_ntz, delivered_ts timestamp_ntz, estimated_ts timestamp_ntz, is_late int")
    assert rows_of(daily_delivery_backlog(fact)) == [
        (day("2018-03-01"), 2, 1, 1, 0, 0.5),
        (day("2018-03-02"), 0, 1, 1, 0, None),
        # Delivered at the very midnight that ends the 3rd: still open and, as promised for that morning, overdue.
        (day("2018-03-03"), 1, 0, 2, 1, 0.0),
        (day("2018-03-04"), 1, 1, 1, 0, 1.0),
        (day("2018-03-05"), 0, 0, 1, 0, None),
        (day("2018-03-06"), 0, 1, 0, 0, None),
    ]
    assert rows_of(daily_delivery_backlog(fact.limit(0))) == []


def test_words_keep_accents_and_marks_and_count_once_a_message(spark):
    fact = spark.createDataFrame([("a", 1, 0, 1), ("b", 5, 0, 0), ("c", 2, 1, 1), ("d", None, 0, None), ("e", 1, 0, 1)],
                                 "order_id string, review_score long, is_late int, is_bad_review int")
    # Messages made up for the test; "café" ends in a combining accent.
    told = spark.createDataFrame([("a", "NÃO chegou, não\r\nchegou!"), ("b", "nao\U0001F600nota10x café"), ("c", "não"),
                                  ("d", "sem nota"), ("e", None)], "order_id string, review_comment_message string")
    assert {r[0]: r[1:] for r in rows_of(bad_review_words(fact, told))} == {
        "não": (2, 1.0, 1, 1.0), "chegou": (1, 1.0, 1, 1.0), "nao": (1, 0.0, 1, 0.0), "nota": (1, 0.0, 1, 0.0),
        "x": (1, 0.0, 1, 0.0), "café": (1, 0.0, 1, 0.0)}
    plan = bad_review_words(fact, told)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_words_come_from_the_chosen_review(spark):
    reviews = spark.createDataFrame([
        ("r1", "o", 5, None, "antiga", "2018-01-01 00:00:00", "x"), ("r3", "o", 1, None, "segunda", "2018-01-02 00:00:00", "x"),
        ("r2", "o", 2, None, "primeira", "2018-01-02 00:00:00", "x")], RAW_SCHEMAS["order_reviews"])
    chosen = latest_review(reviews, ("review_comment_message",)).first()
    assert (chosen.review_score, chosen.review_comment_message) == (2, "primeira")


def test_cohorts_count_people_once_a_month(spark):
    fact = spark.createDataFrame([
        ("ann", ts("2018-01-31 23:00:00"), D("10.00")), ("ann", ts("2018-02-01 01:00:00"), None), ("ann", ts("2018-02-20 00:00:00"), D("5.50")),
        ("bob", ts("2018-01-02 00:00:00"), D("1.00")), ("cat", ts("2018-02-02 00:00:00"), None)],
        "customer_unique_id string, purchase_ts timestamp_ntz, paid decimal(18,2)")
    assert rows_of(customer_cohort_retention(fact)) == [
        (day("2018-01-01"), 0, 2, 2, 1.0, D("11.00")), (day("2018-01-01"), 1, 2, 1, 0.5, D("5.50")),
        (day("2018-02-01"), 0, 1, 1, 1.0, D("0.00"))]


def test_every_order_and_payment_gets_one_outcome(spark):
    raw = edge_raw(spark)
    stray = spark.createDataFrame([("gone", 1, "voucher", 1, D("7.00")), ("gone", 2, "voucher", 1, D("1.00"))], RAW_SCHEMAS["order_payments"])
    payments = raw["order_payments"].union(stray)
    found = {r[0]: r[1:] for r in rows_of(fact_reconciliation(stage_orders(raw["order_headers"]), raw["customers"], payments))}
    assert list(found) == ["no header", "not delivered", "no delivery time", "before 2017", "no customer", "in fact"]
    assert found["no header"] == (1, D("8.00"))
    assert found["not delivered"] == (2, D("220.00"))
    assert found["no delivery time"] == (2, D("220.00"))
    assert found["before 2017"] == found["no customer"] == (1, D("110.00"))
    assert sum(n for n, _ in found.values()) == len(TABLES["order_headers"]) + 1
    assert sum(paid for _, paid in found.values()) == payments.agg(F.sum("payment_value")).first()[0]


def test_export_check_reports_and_quarantines_what_breaks_rules(spark, tmp_path):
    raw = edge_raw(spark)
    # A made-up order that breaks four rules at once.
    bad = ("bad", "nobody", " shipped", "2018-02-30 10:00:00", " ", None, "2018-01-01 00:00:00", "soon")
    reversed_ = ("back", "c_base", "delivered", "2018-01-02 00:00:00", None, None, "2018-01-01 00:00:00", None)
    raw["order_headers"] = raw["order_headers"].union(spark.createDataFrame([bad, reversed_, reversed_], RAW_SCHEMAS["order_headers"]))
    raw["sellers"] = raw["sellers"].union(spark.createDataFrame([("s_c", 5, "x", " xx ")], RAW_SCHEMAS["sellers"]))
    found = {r[:2]: r[2:] for r in rows_of(raw_export_check(raw, f"{tmp_path}/quarantine"))}
    headers = len(TABLES["order_headers"]) + 3
    assert len(found) == 15
    assert found["order_headers", "unreadable time"] == (headers, 1)
    assert found["order_headers", "delivered before purchase"] == (headers, 2)
    assert found["order_headers", "padded status"] == (headers, 2)
    assert found["order_headers", "no customer"] == (headers, 2)
    assert found["sellers", "unknown state"] == found["sellers", "no postcode"] == (3, 1)
    assert found["customers", "no postcode"][1] == 1
    assert all(failed == 0 for (table, _), (_, failed) in found.items() if table in ("order_items", "order_payments", "order_reviews"))
    kept = spark.read.parquet(f"{tmp_path}/quarantine")
    assert kept.count() == sum(failed for _, failed in found.values())
    assert '"order_approved_at":" "' in kept.where("rule = 'unreadable time'").first()["row"]


def test_trend_compares_the_same_days_of_the_quarter_before(spark):
    def order(day_, late, score, state="SP", kind="credit_card"):
        return ts(f"{day_} 12:00:00"), late, score, state, kind

    fact = spark.createDataFrame([
        order("2018-02-20", 1, 1), order("2018-03-01", 0, 5), order("2018-03-02", 1, 1, state="MG"),
        order("2017-11-30", 1, 2), order("2017-11-10", 0, 4), order("2018-05-01", 0, None), order("2018-02-01", 1, 3),
        order("2018-05-31", 0, 4, kind="boleto")],
        "purchase_ts timestamp_ntz, is_late int, review_score long, customer_state string, payment_type string")
    # Of the fourth quarter only 30 November falls on a visible day, 28 February.  1 March would fall on 1 June,
    # which the calendar lacks: it ends with the last purchase, on 31 May.
    assert rows_of(filtered_kpi_trend(fact)) == [
        (2018, 1, 2, 0.5, 1.0, -0.5, 3.0, 2.0, 1.0),
        (2018, 2, 1, 0.0, 1.0, -1.0, None, 2.0, None)]
    assert [r[:3] for r in rows_of(filtered_kpi_trend(fact, None, None, {"year_quarter": ["2018-T1"], "customer_state": []}))] == [(2018, 1, 4)]
