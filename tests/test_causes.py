"""Causes of lateness, promises and sites: literal cases, and comparisons with plain Python over made-up orders."""

import datetime as dt
import itertools
import math
import random
from decimal import Decimal as D

import numpy as np
import pytest

from orderscope.operators.staging import stage_orders
from orderscope.plans.causes import bad_reviews_from_lateness, carrier_scorecard, late_orders_by_cause
from orderscope.plans.promises import delivery_promise_windows, delivery_survival_curve
from orderscope.plans.sites import unit_vectors, warehouse_sites
from orderscope.sources.schemas import RAW_SCHEMAS


def at(day, hour=0, second=0):
    return dt.datetime(2018, 1, 1) + dt.timedelta(days=day, hours=hour, seconds=second)


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_each_late_order_has_one_cause(spark):
    estimate = at(10)
    orders = [  # handed over, delivered, late, bad review, paid; the limit is day 4
        ("seller", at(6), at(12), 1, 1, D("10.00")), ("both", at(5), at(12), 1, 0, D("5.00")),
        ("a second over", at(4, second=1), at(12), 1, None, None), ("at the limit", at(4), at(11), 1, 1, D("1.00")),
        ("not handed over", None, at(11), 1, 1, D("2.00")), ("no items", at(9), at(11), 1, 0, None), ("on time", at(9), at(9), 0, 1, D("99.00"))]
    fact = spark.createDataFrame([(o, c, estimate, d, D((d - estimate).days), late, bad, paid) for o, c, d, late, bad, paid in orders],
                                 "order_id string, carrier_ts timestamp_ntz, estimated_ts timestamp_ntz, delivered_ts timestamp_ntz, "
                                 "delay_days decimal(18,2), is_late int, is_bad_review int, paid decimal(18,2)")
    items = spark.createDataFrame([(o[0], n, "p", "s", str(at(limit)), D(1), D(1)) for o in orders if o[0] != "no items"
                                   for n, limit in ((1, 2), (2, 4))], RAW_SCHEMAS["order_items"])
    assert rows_of(late_orders_by_cause(fact, items)) == [
        ("seller", 1, 2.0, 1.0, D("10.00")), ("both", 2, 2.0, 0.0, D("5.00")), ("transport", 1, 1.0, 1.0, D("1.00")),
        ("unknown", 2, 1.0, 0.5, D("2.00"))]
    assert rows_of(late_orders_by_cause(fact.where("is_late = 0"), items))[0] == ("seller", 0, None, None, D("0.00"))


def test_carriers_are_judged_by_their_destinations(spark):
    orders = [("a", "AM", at(1), at(2), at(12), 1), ("b", "AM", at(2), at(3), at(9), 1), ("c", "SP", at(3), None, at(9), 0),
              ("d", "SP", at(4), at(8), at(7), 0), ("e", "SP", at(40), at(41), at(43), 1), ("f", "SP", at(5), at(6), at(9), 1)]
    fact = spark.createDataFrame(orders, "order_id string, customer_state string, purchase_ts timestamp_ntz, carrier_ts timestamp_ntz, "
                                         "delivered_ts timestamp_ntz, is_late int")
    carriers = spark.createDataFrame([("a", 1), ("b", 2), ("c", 2), ("d", 1), ("e", None), ("z", 3)], RAW_SCHEMAS["order_carriers"])
    found = {r[0]: r[1:] for r in rows_of(carrier_scorecard(fact, carriers))}
    # Last legs: a 10 days, b 6, d -1, e 2, f 3; c has none.  In January SP is late in one of three orders.
    assert found == {
        None: (2, 1.0, pytest.approx((1 + 1 / 3) / 2), 2.5, pytest.approx((2 + 1) / 2)),
        1: (2, 0.5, pytest.approx((1 + 1 / 3) / 2), 4.5, pytest.approx((8 + 1) / 2)),
        2: (2, 0.5, pytest.approx((1 + 1 / 3) / 2), 6.0, 8.0)}
    assert sum(r[0] * r[1] for r in found.values()) == pytest.approx(sum(r[0] * r[2] for r in found.values()))


def test_late_reviews_are_compared_with_their_peers(spark):
    fact = spark.createDataFrame([
        ("SP", "toys", 1, 1), ("SP", "toys", 1, 0), ("SP", "toys", 0, 1), ("SP", "toys", 0, 0), ("SP", "toys", 0, 0), ("SP", "toys", 0, None),
        ("SP", None, 1, 1), ("SP", None, 0, 1), ("SP", "art", 1, 1), ("RJ", "toys", 1, 1), ("AC", "toys", 0, 1)],
        "customer_state string, main_category string, is_late int, is_bad_review int")
    assert rows_of(bad_reviews_from_lateness(fact)) == [
        ("RJ", 1, 0, 0, 0.0, 0.0), ("SP", 4, 3, 2, pytest.approx(1 + 2 / 3), pytest.approx(1 / 3))]


def test_promised_windows_look_back_only(spark):
    rng = random.Random(6)
    orders = []
    for _ in range(500):
        bought, lead = at(rng.randrange(150), rng.randrange(24)), D(rng.choice([-10, 500, 700, 701, 1250, 3000, 9000])) / 100
        orders.append((rng.choice(["SP", "SP", "RJ"]), bought, bought + dt.timedelta(days=float(lead)), lead,
                       rng.choice([None, D("7.50"), D("20.00")]), rng.randrange(2)))
    orders.append(("AC", at(0), at(3), D("3.00"), None, 0))
    fact = spark.createDataFrame(orders, "customer_state string, purchase_ts timestamp_ntz, delivered_ts timestamp_ntz, "
                                         "lead_days decimal(18,2), promised_days decimal(18,2), is_late int")
    found = {r[:2]: r[2:] for r in rows_of(delivery_promise_windows(fact))}
    assert set(found) == {(state, dt.date(2018, month, 1)) for state in ("SP", "RJ", "AC") for month in range(2, 7)}
    for (state, month), (window, n, late_rate, new_rate, promised) in found.items():
        own = [o for o in orders if o[0] == state]
        known = [o[3] for o in own if o[2].date() < month]
        assert window == next(w for w in itertools.count() if 100 * sum(lead > w for lead in known) <= 8 * len(known))
        of_month = [o for o in own if o[1].date().replace(day=1) == month]
        assert n == len(of_month)
        if n:
            assert late_rate == pytest.approx(sum(o[5] for o in of_month) / n)
            assert new_rate == pytest.approx(sum(o[3] > window for o in of_month) / n)
            assert promised == pytest.approx(float(np.mean([float(o[4]) for o in of_month if o[4]])))
        else:
            assert late_rate is new_rate is promised is None


def test_lost_parcels_stay_under_way(spark):
    def order(name, status, bought, arrived, customer="sp"):
        return name, customer, status, str(bought), None, None, arrived and str(arrived), None

    headers = spark.createDataFrame([
        order("two days", "delivered", at(0), at(2, 23)), order("also two", "shipped ", at(1), at(3)), order("five days", "delivered", at(0), at(5)),
        order("lost", "shipped", at(1), None), order("just bought", "created", at(5), None), order("other region", "delivered", at(0), at(1), "am"),
        order("canceled", "canceled ", at(0), at(1)), order("no time", "Delivered", at(0), None), order("reversed", "delivered", at(3), at(2)),
        order("unknown buyer", "delivered", at(0), at(90), "nobody"), order("old", "delivered", at(-400), at(80))], RAW_SCHEMAS["order_headers"])
    customers = spark.createDataFrame([("sp", "p", 1, "x", " sp"), ("am", "q", 1, "x", "AM")], RAW_SCHEMAS["customers"])
    assert rows_of(delivery_survival_curve(stage_orders(headers), customers)) == [
        ("Norte", 1, 1, 1, 0.0), ("Sudeste", 2, 4, 2, 0.5), ("Sudeste", 5, 1, 1, 0.0)]
    assert rows_of(delivery_survival_curve(stage_orders(headers.limit(0)), customers)) == []


SITE_COLUMNS = "buyer_lat double, buyer_lng double, distance_km decimal(18,2)"


def test_sites_are_as_near_as_the_best_choice_of_places(spark):
    rng = random.Random(2)
    places = [(rng.uniform(-30, 0), rng.uniform(-65, -36)) for _ in range(14)]
    rows = [(*place, D(100)) for place in places for _ in range(rng.choice([1, 2, 30]))] + [(None, None, D(5))]
    found = rows_of(warehouse_sites(spark.createDataFrame(rows, SITE_COLUMNS)))
    assert [r[0] for r in found] == [1, 2, 3, 4, 5] and sum(r[3] for r in found) == len(rows) - 1
    assert [r[3] for r in found] == sorted((r[3] for r in found), reverse=True) and {r[5] for r in found} == {100.0}

    away = lambda a, b: 6371 * np.arccos(np.clip(unit_vectors(*np.array(a).T) @ unit_vectors(*np.array(b).T).T, -1, 1))
    between = away([r[:2] for r in rows[:-1]], places)
    best = min(between[:, list(chosen)].min(axis=1).mean() for chosen in itertools.combinations(range(len(places)), 5))
    mean = sum(r[3] * r[4] for r in found) / (len(rows) - 1)
    assert mean == pytest.approx(away([r[:2] for r in rows[:-1]], [r[1:3] for r in found]).min(axis=1).mean(), rel=1e-6)
    assert mean <= 1.02 * best


def test_few_places_are_the_sites(spark):
    rows = [(-23.0, -46.0, None), (-23.0, -46.0, D(10)), (-3.0, -60.0, None)]
    found = rows_of(warehouse_sites(spark.createDataFrame(rows, SITE_COLUMNS)))
    assert found == [(1, -23.0, -46.0, 2, 0.0, 10.0), (2, -3.0, -60.0, 1, 0.0, None)]
    assert rows_of(warehouse_sites(spark.createDataFrame([], SITE_COLUMNS))) == []
    assert math.isclose(unit_vectors(np.array([90.0]), np.array([0.0]))[0, 2], 1)
