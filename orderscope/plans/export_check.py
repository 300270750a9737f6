"""Check a raw export before it is loaded, and set aside what breaks a rule.

The refresh stops at the first unreadable time.  This check reads the same
tables tolerantly, reports every rule at once and leaves the failing rows in a
quarantine table, so that the sender can be told what to mend.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import TIME_FORMAT
from ..functions.lookups import PAYMENT_DESCRIPTIONS, STATES

ORDER_TIMES = ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
               "order_delivered_customer_date", "order_estimated_delivery_date")


def read_time(name: str) -> Column:
    """The time in a text column, NULL if there is none or it cannot be read."""
    # The tolerant parser gives a time with zone; the zone-less one then runs only on what can be read.
    return F.when(F.try_to_timestamp(name, F.lit(TIME_FORMAT)).isNotNull(), F.to_timestamp_ntz(name, F.lit(TIME_FORMAT)))


def unreadable(name: str) -> Column:
    """True for text that is neither blank nor a time."""
    return F.col(name).isNotNull() & (F.trim(name) != "") & F.try_to_timestamp(name, F.lit(TIME_FORMAT)).isNull()


def _absent(rows: DataFrame, key: str, known: DataFrame, known_key: str, flag: str) -> DataFrame:
    """Add ``flag``: true where ``key`` is not among the ``known`` ones."""
    keys = known.select(F.col(known_key).alias(f"_{flag}")).distinct()
    joined = rows.join(keys, F.col(key) == F.col(f"_{flag}"), "left")
    return joined.withColumn(flag, F.col(f"_{flag}").isNull()).drop(f"_{flag}")


def broken_rules(raw: Mapping[str, DataFrame]) -> dict[str, tuple[DataFrame, dict[str, Column]]]:
    """Per raw table, its rows with helper columns and the rules, each a condition that failing rows meet."""
    headers, items, payments, reviews = (raw[t] for t in ("order_headers", "order_items", "order_payments", "order_reviews"))
    bought, delivered = read_time("order_purchase_timestamp"), read_time("order_delivered_customer_date")
    any_unreadable = unreadable(ORDER_TIMES[0])
    for name in ORDER_TIMES[1:]:
        any_unreadable = any_unreadable | unreadable(name)
    checks = {
        "order_headers": (_absent(headers, "customer_id", raw["customers"], "customer_id", "_no_customer"), {
            "unreadable time": any_unreadable,
            "delivered before purchase": delivered < bought,
            "padded status": F.col("order_status").startswith(" ") | F.col("order_status").endswith(" "),
            "no customer": F.col("_no_customer")}),
        "order_items": (_absent(_absent(_absent(
            items, "order_id", headers, "order_id", "_no_order"), "product_id", raw["products"], "product_id", "_no_product"),
            "seller_id", raw["sellers"], "seller_id", "_no_seller"), {
            "no order": F.col("_no_order"), "no product": F.col("_no_product"), "no seller": F.col("_no_seller")}),
        "order_payments": (_absent(payments, "order_id", headers, "order_id", "_no_order"), {
            "no order": F.col("_no_order"), "unknown type": ~F.col("payment_type").isin(*PAYMENT_DESCRIPTIONS)}),
        "order_reviews": (_absent(reviews, "order_id", headers, "order_id", "_no_order"), {
            "unreadable time": unreadable("review_creation_date"), "no order": F.col("_no_order")}),
    }
    for name, kind in (("customers", "customer"), ("sellers", "seller")):
        checks[name] = (_absent(raw[name], f"{kind}_zip_code_prefix", raw["geolocation"], "geolocation_zip_code_prefix", "_no_postcode"), {
            "no postcode": F.col("_no_postcode"),
            "unknown state": ~F.upper(F.trim(f"{kind}_state")).isin(*(state[0] for state in STATES))})
    return checks


def quarantine_rows(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Every failing row once per rule that it breaks: ``table_name``, ``rule`` and the ``row`` as JSON."""
    failing = None
    for name, (rows, rules) in broken_rules(raw).items():
        broken = F.array_compact(F.array(*(F.when(condition, F.lit(rule)) for rule, condition in rules.items())))
        whole = F.to_json(F.struct(*raw[name].columns), {"ignoreNullFields": "false"})
        found = rows.select(F.lit(name).alias("table_name"), F.explode(broken).alias("rule"), whole.alias("row"))
        failing = found if failing is None else failing.union(found)
    return failing


def raw_export_check(raw: Mapping[str, DataFrame], quarantine: str) -> DataFrame:
    """Rows checked and rows failing per table and rule; the failing rows go to a new Parquet table at ``quarantine``.

    Rows that repeat count each.  Blank and missing times break no rule.  The raw
    tables are only read, and unreadable times are reported, not fatal.
    """
    failing = quarantine_rows(raw)
    failing.write.mode("errorifexists").parquet(quarantine)
    spark = failing.sparkSession
    rules = {name: list(checks) for name, (_, checks) in broken_rules(raw).items()}
    asked = spark.createDataFrame([(name, rule) for name, checks in rules.items() for rule in checks], "table_name string, rule string")
    sizes = None
    for name in rules:
        size = raw[name].agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_checked"))
        sizes = size if sizes is None else sizes.union(size)
    counts = spark.read.schema(failing.schema).parquet(quarantine).groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("failed_rows"))
    return (asked.join(sizes, "table_name").join(counts, ["table_name", "rule"], "left")
            .select("table_name", "rule", "rows_checked", F.coalesce("failed_rows", F.lit(0)).cast("bigint").alias("failed_rows"))
            .orderBy("table_name", "rule"))
