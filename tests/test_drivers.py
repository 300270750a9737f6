"""Logistic regression of lateness: against a plain NumPy fit on made-up rows."""

import numpy as np
import pytest

from orderscope.plans.drivers import FACTORS, late_delivery_drivers

SCHEMA = ("is_late int, purchase_dow int, promised_days decimal(18,2), distance_km decimal(18,2), weight_g double, "
          "freight decimal(18,2), goods_value decimal(18,2), item_count bigint, seller_count bigint")


def made_up(rows=3000, sellers=True):
    rng = np.random.default_rng(8)
    far, heavy = rng.gamma(2, 300, rows), rng.gamma(1.5, 900, rows)
    values = np.column_stack([rng.integers(0, 7, rows), rng.integers(5, 40, rows), far, heavy, 5 + far / 50 + rng.gamma(2, 5, rows),
                              rng.gamma(2, 60, rows), rng.integers(1, 5, rows), rng.integers(1, 3, rows) if sellers else np.ones(rows)])
    values = np.round(values, 2)
    late = rng.random(rows) < 1 / (1 + np.exp(1.5 + values[:, 1] * 0.08 - far / 500))
    return late.astype(float), values


def frame(spark, late, values):
    from decimal import Decimal
    money = lambda x: Decimal(f"{x:.2f}")
    rows = [(int(y), int(v[0]), money(v[1]), money(v[2]), float(v[3]), money(v[4]), money(v[5]), int(v[6]), int(v[7])) for y, v in zip(late, values)]
    return spark.createDataFrame(rows, SCHEMA)


def plain_fit(late, values):
    factors = np.column_stack([values[:, 1:], np.isin(values[:, 0], (0, 6))])
    x = np.column_stack([np.ones(len(late)), (factors - factors.mean(axis=0)) / factors.std(axis=0, ddof=1)])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        inverse = np.linalg.inv(x.T @ (x * (p * (1 - p))[:, None]))
        w = w + inverse @ x.T @ (late - p)
    error = np.sqrt(np.diag(inverse))
    return np.exp(np.column_stack([w, w - 1.96 * error, w + 1.96 * error]))[1:]


def test_agrees_with_a_plain_fit(spark):
    late, values = made_up()
    found = {r.factor: tuple(r)[1:] for r in late_delivery_drivers(frame(spark, late, values).repartition(7)).collect()}
    expected = dict(zip(FACTORS, plain_fit(late, values)))
    assert set(found) == set(FACTORS)
    for name in FACTORS:
        assert found[name] == pytest.approx(expected[name], rel=1e-6)
    # The planted causes: a long promise protects, distance harms, weight does neither.
    assert found["promised_days"][2] < 1 < found["distance_km"][1]
    assert found["weight_g"][1] < 1 < found["weight_g"][2]


def test_constant_factor_gets_nulls_and_leaves_the_rest(spark):
    late, values = made_up(800, sellers=False)
    found = {r.factor: tuple(r)[1:] for r in late_delivery_drivers(frame(spark, late, values)).collect()}
    assert found.pop("seller_count") == (None, None, None)
    without = late_delivery_drivers(frame(spark, late, np.column_stack([values[:, :7], 1 + np.arange(800) % 2]))).collect()
    assert all(None not in v for v in found.values())
    assert {r.factor for r in without} == set(FACTORS)


def test_rows_with_missing_factors_stay_out(spark):
    late, values = made_up(600)
    whole = frame(spark, late, values)
    odd = whole.limit(50).selectExpr("1 as is_late", "purchase_dow", "promised_days", "cast(null as decimal(18,2)) as distance_km",
                                     "weight_g", "freight", "goods_value", "item_count", "seller_count")
    one, two = (sorted(map(tuple, late_delivery_drivers(f).collect())) for f in (whole, whole.union(odd)))
    assert [r[0] for r in one] == [r[0] for r in two]
    assert [r[1] for r in one] == pytest.approx([r[1] for r in two], rel=1e-9)


def test_no_rows(spark):
    assert [tuple(r)[1:] for r in late_delivery_drivers(spark.createDataFrame([], SCHEMA)).collect()] == [(None,) * 3] * 8
