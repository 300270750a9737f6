"""Deliveries known at purchase: literal cases and a brute-force count over made-up orders."""

import datetime as dt
import random

from pyspark.sql import functions as F

from orderscope.plans.track_record import delivery_record_at_purchase

SCHEMA = ("order_id string, main_seller_id string, seller_state string, customer_state string, "
          "purchase_ts timestamp_ntz, delivered_ts timestamp_ntz, is_late int")


def at(day, hour=0, second=0):
    return dt.datetime(2018, 1, 1) + dt.timedelta(days=day, hours=hour, seconds=second)


def records(spark, rows):
    return {r.order_id: tuple(r)[1:] for r in delivery_record_at_purchase(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_only_strictly_earlier_deliveries_count(spark):
    rows = [
        ("first", "s", "SP", "RJ", at(0), at(5, 10), 1),
        ("same second", "s", "SP", "RJ", at(5, 10), at(9), 0),
        ("a second later", "s", "SP", "RJ", at(5, 10, 1), at(9), 0),
        ("other route", "s", "SP", "MG", at(20), at(30), 0),
        ("other seller", "t", "SP", "RJ", at(20), at(30), 0),
        ("no seller", None, None, "RJ", at(40), at(41), 0),
        ("arrived before bought", "u", "AC", "AM", at(50), at(49), 1),
    ]
    found = records(spark, rows)
    assert found["first"] == found["same second"] == found["no seller"] == (0, None, 0, None)
    assert found["a second later"] == (1, 1.0, 1, 1.0)
    assert found["other route"] == (3, 1 / 3, 0, None)
    assert found["other seller"] == (0, None, 3, 1 / 3)
    assert found["arrived before bought"] == (0, None, 0, None)


def made_up_orders(count=400):
    rng = random.Random(4)
    rows = []
    for i in range(count):
        bought = at(rng.randrange(40), rng.randrange(24), rng.choice([0, 0, 1]))
        seller = rng.choice(["big"] * 5 + ["a", "b", None])
        rows.append((str(i), seller, seller and "SP", rng.choice(["RJ", "SP", "MG"]), bought,
                     bought + dt.timedelta(hours=rng.randrange(-20, 300)), rng.randrange(2)))
    return rows


def test_same_as_comparing_all_orders(spark):
    rows = made_up_orders()
    found = records(spark, rows)
    for order, seller, state, to, bought, _, _ in rows:
        expected = []
        for same in (lambda r: seller and r[1] == seller, lambda r: state and r[2:4] == (state, to)):
            late = [r[6] for r in rows if r[0] != order and same(r) and r[5] < bought]
            expected += [len(late), sum(late) / len(late) if late else None]
        assert found[order] == tuple(expected)


def test_later_events_change_nothing_before_them(spark):
    rows = made_up_orders(150)
    changed = [r if r[5] < at(20) else (*r[:5], r[5] + dt.timedelta(days=3), 1 - r[6]) for r in rows]
    one, two = records(spark, rows), records(spark, changed)
    early = [r[0] for r in rows if r[4] <= at(20)]
    assert len(early) > 30 and all(one[i] == two[i] for i in early)


def test_a_busy_seller_is_spread_over_tasks(spark):
    rows = spark.createDataFrame([(*r[:1], "big", *r[2:]) for r in made_up_orders()], SCHEMA)
    plan = delivery_record_at_purchase(rows)._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if " Window [" in line]
    # Order-level windows are split by day; those over a key alone see one row a day.
    assert windows and all("_day" in line for line in windows)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
