import datetime as dt
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from math import asin, cos, dist, radians, sin
from statistics import mean

import pyarrow.parquet as pq
import pytest

from orderscope.plans.fact import (
    FACT_COLUMNS,
    QualityGateError,
    build_fact_orders,
    enforce_quality_gate,
    gated_report,
    quality_report,
)
from orderscope.sources.raw import RawTables
from tests.edge_tables import edge_raw


@pytest.fixture(scope="module")
def fact(spark):
    return {r["order_id"]: r for r in build_fact_orders(edge_raw(spark)).collect()}


def test_rows_kept_and_dropped(fact):
    kept = {"base", "at_estimate", "minute_late", "ten_hours_late", "no_estimate", "upper_status",
            "at_cutoff", "three_items", "no_items", "untranslated", "two_payments", "two_reviews",
            "no_review", "no_zip_point"}
    assert set(fact) == kept


def test_base_order(fact):
    r = fact["base"]
    assert (r["promised_days"], r["lead_days"], r["delay_days"]) == (Decimal("10.00"), Decimal("5.00"),
                                                                     Decimal("-5.00"))
    assert (r["is_late"], r["purchase_dow"], r["distance_km"]) == (0, 0, Decimal("111.19"))
    assert (r["customer_state"], r["seller_state"]) == ("SP", "RJ")
    assert (r["main_category"], r["review_score"], r["is_bad_review"]) == ("bed_bath_table", 5, 0)


def test_lateness_edges(fact):
    assert (fact["at_estimate"]["is_late"], fact["at_estimate"]["delay_days"]) == (0, Decimal("0.00"))
    assert (fact["minute_late"]["is_late"], fact["minute_late"]["delay_days"]) == (1, Decimal("0.00"))
    assert (fact["ten_hours_late"]["is_late"], fact["ten_hours_late"]["delay_days"]) == (1, Decimal("0.42"))
    assert (fact["no_estimate"]["is_late"], fact["no_estimate"]["delay_days"]) == (0, None)


def test_items_payments_reviews(fact):
    r = fact["three_items"]
    assert (r["item_count"], r["seller_count"], r["goods_value"]) == (3, 2, Decimal("180.00"))
    assert r["seller_state"] == "SP"
    n = fact["no_items"]
    assert all(n[c] is None for c in ("item_count", "seller_count", "goods_value", "freight", "weight_g",
                                      "main_category", "seller_state", "distance_km"))
    u = fact["untranslated"]
    assert (u["main_category"], u["weight_g"]) == ("unknown", 0.0)
    p = fact["two_payments"]
    assert (p["paid"], p["payment_type"], p["installments"]) == (Decimal("110.00"), "voucher", 1)
    assert (fact["two_reviews"]["review_score"], fact["two_reviews"]["is_bad_review"]) == (2, 1)
    assert (fact["no_review"]["review_score"], fact["no_review"]["is_bad_review"]) == (None, None)
    assert fact["no_zip_point"]["distance_km"] is None


def test_columns_in_order(spark):
    assert tuple(build_fact_orders(edge_raw(spark)).columns) == FACT_COLUMNS


def plain_fact(folder):
    """The fact of a folder, worked out order by order."""
    table = lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    time = lambda text: dt.datetime.fromisoformat(text) if (text or "").strip() else None

    def by(rows, key):
        out = defaultdict(list)
        for row in rows:
            out[row[key]].append(row)
        return out

    def days(a, b):
        return a and b and (Decimal((b - a).total_seconds()) / 86400).quantize(Decimal("0.01"), ROUND_HALF_UP)

    english = {r["product_category_name"]: r["product_category_name_english"] for r in table("category_translation")}
    products, customers, sellers = ({r[k]: r for r in table(t)} for t, k in (
        ("products", "product_id"), ("customers", "customer_id"), ("sellers", "seller_id")))
    items, payments, reviews = (by(table(t), "order_id") for t in ("order_items", "order_payments", "order_reviews"))
    points = {k: (mean(p["geolocation_lat"] for p in v), mean(p["geolocation_lng"] for p in v))
              for k, v in by(table("geolocation"), "geolocation_zip_code_prefix").items()}
    for order in table("order_headers"):
        bought, delivered, promised = (time(order[f"order_{c}"]) for c in (
            "purchase_timestamp", "delivered_customer_date", "estimated_delivery_date"))
        buyer = customers.get(order["customer_id"])
        if order["order_status"].lower() != "delivered" or not delivered or bought.year < 2017 or not buyer:
            continue
        lines, paid, told = (t[order["order_id"]] for t in (items, payments, reviews))
        main = min(lines, key=lambda r: (-r["price"], r["order_item_id"]), default=None)
        most = min(paid, key=lambda r: (-r["payment_value"], r["payment_sequential"]), default={})
        newest = max((r["review_creation_date"] for r in told), default=None)
        score = min(((r["review_id"], r["review_score"]) for r in told if r["review_creation_date"] == newest), default=(None, None))[1]
        seller = main and sellers.get(main["seller_id"])
        ends = [points.get(p) for p in (buyer["customer_zip_code_prefix"], seller and seller["seller_zip_code_prefix"])]
        product = products.get(main["product_id"], {}) if main else {}
        yield order["order_id"], {
            "customer_unique_id": buyer["customer_unique_id"], "customer_state": buyer["customer_state"].strip().upper(),
            "seller_state": seller and seller["seller_state"].strip().upper(), "distance_km": None not in ends and great_circle(*ends) or None,
            "main_category": main and english.get(product.get("product_category_name"), "unknown"),
            "purchase_ts": bought, "purchase_year": bought.year, "purchase_month": bought.month, "purchase_dow": bought.isoweekday() % 7,
            "promised_days": days(bought, promised), "estimated_ts": promised, "delivered_ts": delivered,
            "item_count": len(lines) or None, "seller_count": len({r["seller_id"] for r in lines}) or None,
            "goods_value": sum(r["price"] for r in lines) if lines else None, "freight": sum(r["freight_value"] for r in lines) if lines else None,
            "weight_g": sum(products.get(r["product_id"], {}).get("product_weight_g") or 0 for r in lines) if lines else None,
            "paid": sum(r["payment_value"] for r in paid) if paid else None, "installments": most.get("payment_installments"),
            "payment_type": most.get("payment_type"), "review_score": score, "lead_days": days(bought, delivered),
            "delay_days": days(promised, delivered), "is_late": int(bool(promised) and delivered > promised),
            "is_bad_review": None if score is None else int(score <= 3)}


def great_circle(a, b):
    """Kilometres by the angle between two unit vectors."""
    unit = lambda p: (cos(radians(p[0])) * cos(radians(p[1])), cos(radians(p[0])) * sin(radians(p[1])), sin(radians(p[0])))
    return 6371 * 2 * asin(min(1, dist(unit(a), unit(b)) / 2))


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_fact_is_the_same_worked_out_order_by_order(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    expected = dict(plain_fact(folder))
    found = {r["order_id"]: r.asDict() for r in build_fact_orders(RawTables(spark, folder)).collect()}
    assert set(found) == set(expected) and len(found) > 100
    for order, row in expected.items():
        for name, value in row.items():
            got = found[order][name]
            if name in ("distance_km", "weight_g") and None not in (value, got):
                assert float(got) == pytest.approx(float(value), abs=0.0051), (order, name)
            else:
                assert got == value or (name == "distance_km" and not got and not value), (order, name)


def test_gate_passes_and_reports_every_check(spark):
    rows = {r["check"]: r for r in quality_report(build_fact_orders(edge_raw(spark))).collect()}
    assert set(rows) == {"unique_order_id", "late_flag_domain", "lead_days_non_negative",
                         "order_id_not_null", "row_count"}
    assert all(r["passed"] for r in rows.values())
    assert rows["row_count"]["value"] == 14.0


def test_gate_fails_on_empty_fact_and_negative_leads(spark):
    empty = build_fact_orders(edge_raw(spark), since="2030-01-01 00:00:00")
    rows = {r["check"]: r for r in quality_report(empty).collect()}
    assert rows["row_count"]["passed"] is False and rows["lead_days_non_negative"]["passed"] is False
    with pytest.raises(QualityGateError):
        enforce_quality_gate(empty)
    with pytest.raises(Exception):
        gated_report(empty).collect()


def test_gate_share_threshold_is_inclusive(spark):
    from pyspark.sql import functions as F
    base = spark.range(100).select(F.col("id").cast("string").alias("order_id"), F.lit(0).alias("is_late"))
    one_bad = base.withColumn("lead_days", F.when(F.col("order_id") == "0", -1.0).otherwise(1.0))
    two_bad = base.withColumn("lead_days", F.when(F.col("order_id").isin("0", "1"), -1.0).otherwise(1.0))
    assert enforce_quality_gate(one_bad)
    with pytest.raises(QualityGateError):
        enforce_quality_gate(two_bad)
