"""Analysis helpers over the fact: sampling, median imputation and
approximate monitoring figures for very large volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ranks import exact_quantiles
from ..operators.scalars import attach_scalars

SAMPLE_COLUMNS = ("order_id", "customer_state", "main_category", "paid", "freight", "lead_days",
                  "is_late", "review_score")


def sample_rows(df: DataFrame, n: int = 5000, seed: int = 42, key: str = "order_id",
                columns=SAMPLE_COLUMNS) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, repeatable for a seed, each with equal chance.

    Rows are ranked by a seeded 64-bit hash of the key (ties by the key) and
    the first ``n`` kept; Spark runs this as a bounded top-n per task and a
    merge of ``n`` rows per task, never a global sort.
    """
    order = F.xxhash64(F.lit(seed), F.col(key))
    return df.orderBy(order, F.col(key)).limit(n).select(*columns)


def impute_missing_measures(fact: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Distance and weight with gaps filled by medians, as the business rules describe.

    Distance: the fact value, else the median of the fact's known distances.
    Weight: per order, the sum over its items of the product weight, where a
    missing weight (or product) takes the median known product weight; NULL
    for orders without items.  Both medians are exact, distributed, one row.
    """
    d_med = exact_quantiles(fact, "distance_km", [0.5]).select(F.col("q0").alias("_dmed"))
    w_med = exact_quantiles(products, "product_weight_g", [0.5]).select(F.col("q0").alias("_wmed"))
    items = order_items.select("order_id", "product_id").join(
        products.select("product_id", "product_weight_g"), "product_id", "left")
    items = attach_scalars(items, w_med)
    per_order = items.groupBy("order_id").agg(
        F.sum(F.coalesce(F.col("product_weight_g"), F.col("_wmed"))).alias("_w"),
        F.max(F.col("product_weight_g").isNull()).alias("_wfill"))
    f = attach_scalars(fact.select("order_id", "distance_km"), d_med).join(per_order, "order_id", "left")
    return f.select(
        "order_id",
        F.coalesce(F.col("distance_km").cast("double"), F.col("_dmed")).alias("distance_km"),
        F.col("_w").cast("double").alias("weight_g"),
        (F.col("distance_km").isNull() | F.coalesce(F.col("_wfill"), F.lit(False))).alias("imputed"))


LEAD_TIME_PROBS = (0.10, 0.25, 0.50, 0.75, 0.90)


def approx_lead_time_quantiles(fact: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate lead-time percentiles per destination state.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy), merged map-side, so a state holding a third of all orders
    costs the same as any other.
    """
    lead = F.col("lead_days").cast("double")
    g = fact.where(F.col("lead_days").isNotNull()).groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(lead, list(LEAD_TIME_PROBS), accuracy).alias("_q"))
    names = ("p10", "p25", "p50", "p75", "p90")
    return g.select("customer_state", "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)]) \
        .orderBy("customer_state")


def approx_buyers_by_state(customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact customer rows and approximate distinct persons per (normalised) state.

    HyperLogLog++ sketches are merged map-side; relative error about ``rsd``.
    """
    state = F.upper(F.trim("customer_state"))
    return customers.groupBy(state.alias("state")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.approx_count_distinct("customer_unique_id", rsd).alias("buyers")).orderBy("state")


IMPUTE_MISSING_MEASURES_SQL = """
WITH dm AS (SELECT median(CAST(distance_km AS DOUBLE)) AS d FROM fact_orders),
  wm AS (SELECT median(product_weight_g) AS w FROM products),
  per AS (SELECT i.order_id, sum(coalesce(p.product_weight_g, (SELECT w FROM wm))) AS w,
                 bool_or(p.product_weight_g IS NULL) AS filled
          FROM order_items i LEFT JOIN products p ON p.product_id = i.product_id GROUP BY 1)
SELECT f.order_id, coalesce(CAST(f.distance_km AS DOUBLE), (SELECT d FROM dm)) AS distance_km,
       CAST(per.w AS DOUBLE) AS weight_g, (f.distance_km IS NULL OR coalesce(per.filled, false)) AS imputed
FROM fact_orders f LEFT JOIN per ON per.order_id = f.order_id"""
