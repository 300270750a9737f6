"""Customers by the month of their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import period_start
from ..functions.exact import share


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: customers who bought, their share of the cohort, and revenue.

    Orders are reduced to one row per person and month, then to one row per
    person, which holds no more months than the calendar has.
    """
    months = fact.groupBy("customer_unique_id", period_start("purchase_ts", "month").alias("month")).agg(F.sum("paid").alias("paid"))
    people = months.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"), F.collect_list(F.struct("month", "paid")).alias("months"))
    since = F.months_between("month", "cohort_month").cast("int")
    cells = (people.select("cohort_month", F.inline("months")).groupBy("cohort_month", since.alias("months_since"))
             .agg(F.count(F.lit(1)).alias("customers"), F.sum("paid").alias("paid")))
    sizes = people.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (cells.join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "cohort_size", "customers", share(F.col("customers"), F.col("cohort_size")).alias("retention"),
                    F.coalesce("paid", F.lit(0)).cast("decimal(18,2)").alias("revenue"))
            .orderBy("cohort_month", "months_since"))
