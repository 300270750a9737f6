"""Forecasts of late deliveries and bad reviews, judged on later orders than they were fitted on.

Orders are split by time.  The model learns from orders whose outcome was known
at the cut, and is tried on those bought from then on, as it would be in use.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.materialize import materialize
from ..session import shared_folder
from .track_record import delivery_record_at_purchase

# What is known when an order is bought.  Counts that only ever grow and the month are left out:
# later orders would have values that no earlier one had.
PURCHASE_NUMBERS = ("promised_days", "distance_km", "weight_g", "freight", "goods_value", "item_count", "seller_count", "installments",
                    "seller_late_rate", "route_late_rate")
PURCHASE_CLASSES = ("customer_state", "seller_state", "main_category", "payment_type", "purchase_dow")
# What is also known once it has arrived.
DELIVERY_NUMBERS = ("lead_days", "delay_days", "is_late")
# Share of all orders, by purchase time, that lie before the cut.
FITTED_SHARE = 0.8


def late_delivery_classifier(fact: DataFrame) -> DataFrame:
    """Chance of a late delivery for the latest orders, from what was known at purchase.

    ``fact`` must carry ``main_seller_id``.  See :func:`forecast` for the result.
    """
    return forecast(_with_records(fact), "is_late", "delivered_ts", PURCHASE_NUMBERS, PURCHASE_CLASSES)


def bad_review_classifier(fact: DataFrame) -> DataFrame:
    """Chance of a score of 3 or less for the latest reviewed orders, from what was known at delivery.

    ``fact`` must carry ``main_seller_id``.  See :func:`forecast` for the result.
    """
    reviewed = _with_records(fact).where("is_bad_review is not null")
    return forecast(reviewed, "is_bad_review", "delivered_ts", PURCHASE_NUMBERS + DELIVERY_NUMBERS, PURCHASE_CLASSES)


def _with_records(fact: DataFrame) -> DataFrame:
    stored = materialize(fact)
    return stored.join(delivery_record_at_purchase(stored), "order_id")


def forecast(rows: DataFrame, outcome: str, known_at: str, numbers: tuple[str, ...], classes: tuple[str, ...]) -> DataFrame:
    """Fit a logistic regression on earlier orders and apply it to the later ones.

    ``outcome`` is 0 or 1 and known from the time ``known_at`` on.  Missing
    numbers become medians; missing and unseen classes form one of their own.
    Returns ``order_id``, ``purchase_ts``, ``actual``, ``probability`` and
    ``predicted``, which is 1 for the most endangered orders, as many as there
    were cases among the fitted ones.  Without earlier cases of both outcomes
    there is nothing to learn, and no row is returned.
    """
    ready = materialize(rows.select(
        "order_id", "purchase_ts", known_at, F.col(outcome).cast("double").alias("label"), *(F.col(c).cast("double").alias(f"n_{c}") for c in numbers),
        *(F.coalesce(F.col(c).cast("string"), F.lit("missing")).alias(f"c_{c}") for c in classes)))
    second = F.unix_seconds(F.col("purchase_ts").cast("timestamp"))
    cut = ready.agg(F.percentile_approx(second, FITTED_SHARE)).first()[0]
    earlier = ready.where((second < cut) & (F.unix_seconds(F.col(known_at).cast("timestamp")) < cut))
    filled = [c for c in numbers if earlier.where(F.col(f"n_{c}").isNotNull()).limit(1).count()] if cut is not None else []
    share = earlier.agg(F.avg("label")).first()[0] if cut is not None else None
    if not share or share == 1:
        return ready.sparkSession.createDataFrame([], "order_id string, purchase_ts timestamp_ntz, actual int, probability double, predicted int")
    stages = [
        Imputer(strategy="median", inputCols=[f"n_{c}" for c in filled], outputCols=[f"f_{c}" for c in filled]),
        StringIndexer(inputCols=[f"c_{c}" for c in classes], outputCols=[f"i_{c}" for c in classes], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"i_{c}" for c in classes], outputCols=[f"v_{c}" for c in classes]),
        VectorAssembler(inputCols=[f"f_{c}" for c in filled] + [f"v_{c}" for c in classes], outputCol="features"),
        LogisticRegression(regParam=0.001, maxIter=50),
    ]
    model = _detached(Pipeline(stages=stages).fit(earlier), f"{shared_folder(ready.sparkSession)}/models/{uuid.uuid4().hex}")
    chance = vector_to_array("probability")[1]
    alarm = model.transform(earlier).agg(F.percentile_approx(chance, 1 - share)).first()[0]
    return model.transform(ready.where(second >= cut)).select(
        "order_id", "purchase_ts", F.col("label").cast("int").alias("actual"), chance.alias("probability"),
        (chance > alarm).cast("int").alias("predicted"))


def _detached(model: PipelineModel, path: str) -> PipelineModel:
    """``model`` with its last stage, a logistic regression, stored in ``path`` and loaded again.

    A regression just fitted keeps a summary that refers to the session.  It
    cannot be sent to tasks once any rows were observed in that session.
    """
    model.stages[-1].save(path)
    return PipelineModel([*model.stages[:-1], LogisticRegressionModel.load(path)])
