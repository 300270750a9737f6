"""Named measures: aggregate ``Column``s evaluated under the caller's grouping.

Rates are fractions and nothing is rounded.  Every measure is an algebraic
aggregate (counts and exact sums), so Spark combines it map-side and a
grouped dashboard query shuffles only one partial row per group and task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import lookups
from ..functions.dates import year_quarter_label
from ..functions.exact import mean, rate, rate_of_known, share
from ..functions.labels import delivery_status, higher_is_better_light, lower_is_better_light


def _orders() -> Column:
    return F.count(F.lit(1))


def _revenue_at_risk() -> Column:
    return F.sum(F.when(F.col("is_late") == 1, F.col("paid"))).cast("decimal(18,2)")


MEASURES: dict[str, Callable[[], Column]] = {
    "orders": _orders,
    "late_rate": lambda: rate("is_late"),
    "avg_score": lambda: mean("review_score"),
    "bad_review_rate": lambda: rate_of_known("is_bad_review"),
    "promoter_rate": lambda: share(F.count_if(F.col("review_score") == 5), F.count("review_score")),
    "reviews": lambda: F.count("is_bad_review"),
    "avg_lead_days": lambda: mean("lead_days"),
    "avg_delay_when_late": lambda: mean(F.when(F.col("is_late") == 1, F.col("delay_days"))),
    "avg_promised_days": lambda: mean("promised_days"),
    "avg_ticket": lambda: mean("paid"),
    "avg_freight": lambda: mean("freight"),
    "avg_weight_g": lambda: mean("weight_g"),
    "avg_items": lambda: mean("item_count"),
    "avg_installments": lambda: mean("installments"),
    "avg_distance_km": lambda: mean("distance_km"),
    "revenue": lambda: F.sum("paid").cast("decimal(18,2)"),
    "revenue_at_risk": _revenue_at_risk,
}


def measure(name: str) -> Column:
    """The named measure as an aggregate column aliased to its name."""
    return MEASURES[name]().alias(name)


def measures(fact: DataFrame, names: Sequence[str], by: Sequence[Column | str] = ()) -> DataFrame:
    """Evaluate measures over the fact, grouped by ``by`` (none: one row)."""
    cols = [measure(n) for n in names]
    return fact.groupBy(*by).agg(*cols) if by else fact.agg(*cols)


# ----------------------------------------------------------------------------
# Slicers
# ----------------------------------------------------------------------------

SLICER_FIELDS = ("year_quarter", "customer_state", "seller_state", "main_category",
                 "payment_type", "delivery_status", "customer_type")


def slice_condition(date_from: str | None = None, date_to: str | None = None,
                    values: Mapping[str, Iterable[str]] | None = None) -> Column:
    """Row predicate of a set of slicers: OR within a field, AND across fields.

    Dates bound the purchase date inclusively.  An empty or missing value
    list means no filter on that field; NULL matches no listed value.
    Fields ``year_quarter``, ``delivery_status`` and ``customer_type`` must be
    present as columns (see :func:`with_slicer_columns`).
    """
    cond = F.lit(True)
    d = F.to_date("purchase_ts")
    if date_from:
        cond = cond & (d >= F.lit(date_from).cast("date"))
    if date_to:
        cond = cond & (d <= F.lit(date_to).cast("date"))
    for field, vals in (values or {}).items():
        vals = list(vals or [])
        if field not in SLICER_FIELDS:
            raise ValueError(f"unknown slicer field: {field}")
        if vals:
            cond = cond & F.coalesce(F.col(field).isin(vals), F.lit(False))
    return cond


def with_slicer_columns(fact: DataFrame, customers: DataFrame | None = None,
                        fields: Iterable[str] = SLICER_FIELDS) -> DataFrame:
    """Add the derived slicer columns the requested fields need.

    ``customer_type`` comes from the customer dimension (one row per person),
    joined on ``customer_unique_id`` only when that slicer is used.
    """
    fields = set(fields)
    out = fact
    if "year_quarter" in fields:
        out = out.withColumn("year_quarter", year_quarter_label(F.to_date("purchase_ts")))
    if "delivery_status" in fields:
        out = out.withColumn("delivery_status", delivery_status())
    if "customer_type" in fields:
        if customers is None:
            raise ValueError("the customer_type slicer needs the customer dimension")
        out = out.join(customers.select("customer_unique_id", "customer_type"), "customer_unique_id", "left")
    return out


# ----------------------------------------------------------------------------
# Status lights
# ----------------------------------------------------------------------------

def late_status(c: Column) -> Column:
    return lower_is_better_light(c, *lookups.LATE_RATE_TARGETS)


def bad_review_status(c: Column) -> Column:
    return lower_is_better_light(c, *lookups.BAD_REVIEW_TARGETS)


def score_status(c: Column) -> Column:
    return higher_is_better_light(c, *lookups.SCORE_TARGETS)


def slice_fact(fact: DataFrame, date_from: str | None = None, date_to: str | None = None,
               values: Mapping[str, Iterable[str]] | None = None,
               customers: DataFrame | None = None) -> DataFrame:
    """The fact rows that pass a set of slicers, with the fact's own columns.

    Any dataset function applied to the result shows what a dashboard shows
    under those slicers.  The customer dimension is joined only when the
    ``customer_type`` slicer is used (and built from the fact if not given).
    """
    values = dict(values or {})
    used = [k for k, v in values.items() if v]
    if "customer_type" in used and customers is None:
        from .dimensions import dim_customer
        customers = dim_customer(fact)
    sliced = with_slicer_columns(fact, customers, used).where(slice_condition(date_from, date_to, values))
    return sliced.select(*fact.columns)
