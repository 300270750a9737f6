"""Forecasts on made-up orders with a planted cause."""

import datetime as dt
import random

from pyspark.sql import Observation
from pyspark.sql import functions as F

from orderscope.plans.forecasts import PURCHASE_CLASSES, PURCHASE_NUMBERS, bad_review_classifier, late_delivery_classifier

COLUMNS = ("order_id string, main_seller_id string, seller_state string, customer_state string, purchase_ts timestamp_ntz, "
           "delivered_ts timestamp_ntz, is_late int, distance_km double, main_category string, payment_type string")


def made_up(spark, rows=1500):
    """Orders to the far state are late four times out of five, others one time out of twenty."""
    rng = random.Random(6)
    out = []
    for i in range(rows):
        bought = dt.datetime(2018, 1, 1) + dt.timedelta(minutes=200 * i)
        to = rng.choice(["AM", "SP", "SP", "RJ"])
        late = int(rng.random() < (0.8 if to == "AM" else 0.05))
        out.append((str(i), f"s{i % 9}", "SP", to, bought, bought + dt.timedelta(days=3 + 9 * late), late, None, "toys", "boleto"))
    fact = spark.createDataFrame(out, COLUMNS)
    numbers = ("promised_days", "weight_g", "freight", "goods_value", "item_count", "seller_count", "installments")
    return fact.withColumns({**{n: F.lit(1.0) for n in numbers}, "purchase_dow": F.dayofweek("purchase_ts")})


def test_finds_a_planted_cause_in_later_orders(spark):
    found = late_delivery_classifier(made_up(spark)).collect()
    assert 250 < len(found) < 350
    assert min(r.purchase_ts for r in found) > dt.datetime(2018, 6, 1)
    right = sum(r.predicted == r.actual for r in found) / len(found)
    assert right > 0.8 > 1 - sum(r.actual for r in found) / len(found)
    late, other = ([r.probability for r in found if r.actual == a] for a in (1, 0))
    assert sum(late) / len(late) > 2 * sum(other) / len(other)


def test_uses_nothing_known_later():
    later = {"delivered_ts", "lead_days", "delay_days", "is_late", "review_score", "is_bad_review"}
    assert not later & {*PURCHASE_NUMBERS, *PURCHASE_CLASSES}


def test_nothing_to_learn_from(spark):
    fact = made_up(spark, 40)
    assert late_delivery_classifier(fact.limit(0)).collect() == []
    assert late_delivery_classifier(fact.withColumn("is_late", F.lit(0))).collect() == []


def test_late_deliveries_after_observed_rows(spark):
    spark.range(3).observe(Observation(), F.count("*").alias("rows")).collect()
    assert len(late_delivery_classifier(made_up(spark, 400)).collect()) > 60


def test_bad_reviews_after_observed_rows(spark):
    spark.range(3).observe(Observation(), F.count("*").alias("rows")).collect()
    reviewed = made_up(spark, 400).withColumns({"is_bad_review": F.col("is_late"), "lead_days": F.lit(3.0), "delay_days": F.lit(0.0)})
    found = bad_review_classifier(reviewed).collect()
    assert len(found) > 60 and all((r.probability > 0.5) == r.actual for r in found)
