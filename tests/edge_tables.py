"""Small raw tables written by hand to exercise the fact's edge cases.

All rows are made up for the tests.  Each order id names the case it covers.
"""

from __future__ import annotations

from decimal import Decimal

from orderscope.sources.schemas import RAW_SCHEMAS

D = Decimal
BASE_BUY, BASE_EST, BASE_DEL = "2018-01-07 00:00:00", "2018-01-17 00:00:00", "2018-01-12 00:00:00"


def _header(oid, status="delivered", buy=BASE_BUY, dlv=BASE_DEL, est=BASE_EST, cust=None):
    return (oid, cust or f"c_{oid}", status, buy, None, None, dlv, est)


HEADERS = [
    _header("base"),
    _header("at_estimate", dlv=BASE_EST),
    _header("minute_late", dlv="2018-01-17 00:01:00"),
    _header("ten_hours_late", dlv="2018-01-17 10:00:00"),
    _header("no_estimate", est=None),
    _header("upper_status", status="DELIVERED"),
    _header("trailing_space", status="delivered "),
    _header("canceled", status="canceled"),
    _header("no_delivery_time", dlv=None),
    _header("blank_delivery_time", dlv="  "),
    _header("before_cutoff", buy="2016-12-31 23:59:59"),
    _header("at_cutoff", buy="2017-01-01 00:00:00"),
    _header("unknown_customer", cust="nobody"),
    _header("three_items"),
    _header("no_items"),
    _header("untranslated"),
    _header("two_payments"),
    _header("two_reviews"),
    _header("no_review"),
    _header("no_zip_point"),
]

CUSTOMERS = [(f"c_{h[0]}", f"person_{h[0]}", 1001, "  São Paulo ", " sp ") for h in HEADERS
             if h[1] != "nobody"]
CUSTOMERS = [c if c[0] != "c_no_zip_point" else (c[0], c[1], 9999, c[3], c[4]) for c in CUSTOMERS]
# Two orders of the same person, so the customer dimension sees a repeat buyer.
CUSTOMERS = [c if c[0] != "c_at_cutoff" else (c[0], "person_base", c[2], c[3], c[4]) for c in CUSTOMERS]

SELLERS = [("s_a", 2002, "Rio / RJ", "rj"), ("s_b", 1001, "campinas", "SP")]

PRODUCTS = [("p_cat", "cama_mesa", None, None, None, 500.0, 10.0, 10.0, 10.0),
            ("p_untranslated", "sem_traducao", None, None, None, None, None, None, None)]

TRANSLATION = [("cama_mesa", "bed_bath_table")]

# Customer zip 1001 sits at (-23, -46); seller zip 2002 averages (-23, -23, -20) -> -22.
GEO = [(1001, -23.0, -46.0, "x", "SP"), (2002, -23.0, -46.0, "x", "RJ"), (2002, -23.0, -46.0, "x", "RJ"),
       (2002, -20.0, -46.0, "x", "RJ")]


def _item(oid, n, price, seller="s_a", product="p_cat"):
    return (oid, n, product, seller, "2018-01-08 00:00:00", D(price), D("10.00"))


ITEMS = [_item(h[0], 1, "100.00") for h in HEADERS if h[0] not in ("three_items", "no_items", "untranslated")]
ITEMS += [_item("three_items", 1, "50.00"), _item("three_items", 2, "50.00"),
          _item("three_items", 3, "80.00", seller="s_b"),
          _item("untranslated", 1, "30.00", product="p_untranslated")]


def _pay(oid, seq, kind, inst, value):
    return (oid, seq, kind, inst, D(value))


PAYMENTS = [_pay(h[0], 1, "credit_card", 2, "110.00") for h in HEADERS if h[0] != "two_payments"]
PAYMENTS += [_pay("two_payments", 1, "credit_card", 6, "20.00"), _pay("two_payments", 2, "voucher", 1, "90.00")]


def _rev(rid, oid, score, day):
    return (rid, oid, score, None, None, day, day)


REVIEWS = [_rev(f"r_{h[0]}", h[0], 5, "2018-01-13 00:00:00") for h in HEADERS
           if h[0] not in ("two_reviews", "no_review")]
REVIEWS += [_rev("r_first", "two_reviews", 5, "2018-01-13 00:00:00"),
            _rev("r_second", "two_reviews", 2, "2018-01-20 00:00:00"),
            _rev("r_second", "two_reviews", 2, "2018-01-20 00:00:00")]

TABLES = {
    "order_headers": HEADERS, "customers": CUSTOMERS, "sellers": SELLERS, "products": PRODUCTS,
    "category_translation": TRANSLATION, "geolocation": GEO, "order_items": ITEMS,
    "order_payments": PAYMENTS, "order_reviews": REVIEWS,
}


def edge_raw(spark):
    """The hand-built raw tables as DataFrames with their declared schemas."""
    return {name: spark.createDataFrame(rows, RAW_SCHEMAS[name]) for name, rows in TABLES.items()}


def write_edge_folder(spark, folder):
    """Write the hand-built tables as ``<name>.parquet`` files under ``folder``."""
    for name, df in edge_raw(spark).items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
