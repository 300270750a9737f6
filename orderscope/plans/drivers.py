"""What drives late deliveries when all factors are weighed together.

Single-factor tests cannot tell a cause from its companions: distant buyers also
pay more freight.  A logistic regression gives each factor its own odds ratio.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .._shipping import ship_by_value
from ..operators.materialize import materialize
from ..operators.staging import complete_cases

ship_by_value(__name__)

FACTORS = ("promised_days", "distance_km", "weight_g", "freight", "goods_value", "item_count", "seller_count", "weekend")
MOST_STEPS = 50


def late_delivery_drivers(fact: DataFrame) -> DataFrame:
    """Odds ratio of lateness per standard deviation of each factor, with its 95 % confidence interval.

    Uses the fact rows in which all factors are known.  A factor that never
    varies explains nothing and gets NULLs.
    """
    weekend = F.col("purchase_dow").isin(0, 6).cast("int").alias("weekend")
    known = complete_cases(fact.select("is_late", weekend, *FACTORS[:-1]), list(FACTORS))
    rows = materialize(known.select("is_late", *(F.col(name).cast("double").alias(name) for name in FACTORS)))
    spread = rows.agg(*(f(name).alias(f"{what}_{name}") for name in FACTORS
                        for what, f in (("mean", F.avg), ("sd", F.stddev_samp), ("low", F.min), ("high", F.max)))).first()
    varied = [name for name in FACTORS if spread[f"low_{name}"] != spread[f"high_{name}"]]
    scaled = [(F.col(name) - spread[f"mean_{name}"]) / spread[f"sd_{name}"] for name in varied]
    weights, errors = fit_logistic(rows, F.col("is_late"), scaled) if varied else ([], [])
    found = {name: (math.exp(w), math.exp(w - 1.96 * e), math.exp(w + 1.96 * e)) for name, w, e in zip(varied, weights[1:], errors[1:])}
    return fact.sparkSession.createDataFrame([(name, *found.get(name, (None, None, None))) for name in FACTORS],
                                             "factor string, odds_ratio double, ci_low double, ci_high double")


def newton_sums(weights: np.ndarray):
    """For ``mapInArrow``: log-likelihood, gradient and information matrix of a batch, in one row.

    The first column is the outcome, the others are the factors.
    """
    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outcome, *factors = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            inputs = np.column_stack([np.ones(len(outcome)), *factors])
            score = inputs @ weights
            # The mirrored form keeps the exponent from overflowing.
            shrunk = np.exp(-np.abs(score))
            chance = np.where(score >= 0, 1, shrunk) / (1 + shrunk)
            likelihood = (outcome * score - np.maximum(score, 0) - np.log1p(shrunk)).sum()
            information = inputs.T @ (inputs * (shrunk / (1 + shrunk) ** 2)[:, None])
            sums = [likelihood, *(inputs.T @ (outcome - chance)), *information.ravel()]
            yield pa.RecordBatch.from_pydict({"sums": pa.array([sums], pa.list_(pa.float64()))})

    return of_partition


def fit_logistic(rows: DataFrame, outcome: Column, factors: list[Column]) -> tuple[np.ndarray, np.ndarray]:
    """Weights of a logistic regression and their standard errors, the intercept first.

    ``outcome`` is 0 or 1.  Newton's method from zero: each step is one pass
    that sums the log-likelihood, its gradient and the information matrix, so
    only those few numbers reach the driver.  A step that lowers the likelihood
    is halved.
    """
    size = 1 + len(factors)
    inputs = rows.select(outcome.cast("double").alias("y"), *(factor.alias(f"x{i}") for i, factor in enumerate(factors)))

    def sums_at(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        sums = inputs.mapInArrow(newton_sums(weights), "sums array<double>").select(F.posexplode("sums"))
        total = np.array([row[1] for row in sorted(sums.groupBy("pos").agg(F.sum("col")).collect())])
        return total[0], total[1:1 + size], total[1 + size:].reshape(size, size)

    weights = np.zeros(size)
    likelihood, gradient, information = sums_at(weights)
    step = np.linalg.pinv(information) @ gradient
    for _ in range(MOST_STEPS):
        if np.abs(step).max() < 1e-9:
            break
        found = sums_at(weights + step)
        if found[0] < likelihood - 1e-9 * abs(likelihood):
            step = step / 2
            continue
        weights, (likelihood, gradient, information) = weights + step, found
        step = np.linalg.pinv(information) @ gradient
    return weights, np.sqrt(np.maximum(np.diag(np.linalg.pinv(information)), 0))
