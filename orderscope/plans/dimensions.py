"""Star-schema dimensions, fact labels and marts.

Dimensions are built from the values the fact actually uses.  Their keys are
low-cardinality (days in the calendar span, 27 states, a few dozen
categories, five payment codes) except the customer dimension, which has one
row per person and is a full grouped aggregation of the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import lookups
from ..functions.dates import (
    month_ordinal,
    quarter_ordinal,
    weekday0,
    year_month_label,
    year_quarter_label,
)
from ..functions.exact import rounded_mean
from ..functions.labels import (
    count_band,
    decode,
    delay_band,
    delay_band_label,
    delivery_status,
    keyword_segment,
    route_label,
)
from .reports import DELAY_BAND_SQL, SELLER_BAND_SQL
from .sqltext import rounded_mean as sql_mean

STATE_NAMES = {code: name for code, name, _, _, _ in lookups.STATES}
STATE_REGIONS = {code: region for code, _, region, _, _ in lookups.STATES}


def state_lookup(spark) -> DataFrame:
    """The 27 states as a small DataFrame: state, state_name, region, lat, lng."""
    return spark.createDataFrame(
        list(lookups.STATES), "state string, state_name string, region string, lat double, lng double")


def dim_date(fact: DataFrame) -> DataFrame:
    """Gap-free calendar from the first to the last purchase date of the fact.

    The two bounds come from one aggregation; the day series is generated
    from that single row, so its size is the calendar span, not the data.
    """
    bounds = fact.agg(F.min(F.to_date("purchase_ts")).alias("lo"), F.max(F.to_date("purchase_ts")).alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    months = F.array(*[F.lit(m) for m in lookups.MONTH_NAMES])
    weekdays = F.array(*[F.lit(d) for d in lookups.WEEKDAY_NAMES])
    d = F.col("date")
    return days.select(
        d,
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        F.weekofyear(d).cast("int").alias("iso_week"),
        F.dayofmonth(d).cast("int").alias("day"),
        weekday0(d).alias("weekday"),
        weekday0(d).isin(0, 6).alias("is_weekend"),
        F.element_at(months, F.month(d)).alias("month_name"),
        F.element_at(weekdays, weekday0(d) + 1).alias("weekday_name"),
        year_month_label(d).alias("year_month"),
        year_quarter_label(d).alias("year_quarter"),
        month_ordinal(d).alias("year_month_ord"),
        quarter_ordinal(d).alias("year_quarter_ord"),
    )


DIM_DATE_SQL = """
WITH days AS (
  SELECT CAST(generate_series AS DATE) AS date FROM (
    SELECT min(CAST(purchase_ts AS DATE)) AS lo, max(CAST(purchase_ts AS DATE)) AS hi FROM fact_orders) b,
  generate_series(b.lo, b.hi, INTERVAL 1 DAY))
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(month(date) AS INTEGER) AS month, CAST(weekofyear(date) AS INTEGER) AS iso_week,
       CAST(day(date) AS INTEGER) AS day, CAST(dayofweek(date) AS INTEGER) AS weekday,
       dayofweek(date) IN (0, 6) AS is_weekend,
       (['January','February','March','April','May','June','July','August','September','October',
         'November','December'])[month(date)] AS month_name,
       (['Sunday','Monday','Tuesday','Wednesday','Thursday','Friday','Saturday'])[dayofweek(date) + 1]
         AS weekday_name,
       strftime(date, '%Y-%m') AS year_month,
       CAST(year(date) AS VARCHAR) || '-T' || CAST(quarter(date) AS VARCHAR) AS year_quarter,
       CAST(year(date) * 100 + month(date) AS INTEGER) AS year_month_ord,
       CAST(year(date) * 10 + quarter(date) AS INTEGER) AS year_quarter_ord
FROM days"""


def observed_states(fact: DataFrame) -> DataFrame:
    """Distinct non-NULL customer or seller states, in one scan of the fact."""
    return (fact.select(F.explode(F.array("customer_state", "seller_state")).alias("state"))
            .where(F.col("state").isNotNull()).distinct())


def dim_geography(fact: DataFrame) -> DataFrame:
    """Observed states with official name, macro-region and a representative point."""
    lookup = F.broadcast(state_lookup(fact.sparkSession))
    return (observed_states(fact).join(lookup, "state", "left")
            .select("state", F.coalesce("state_name", "state").alias("state_name"),
                    F.coalesce("region", F.lit(lookups.UNKNOWN_REGION)).alias("region"), "lat", "lng"))


def dim_category(fact: DataFrame) -> DataFrame:
    """Observed main categories, each classified into a shopping segment."""
    cats = fact.select("main_category").where(F.col("main_category").isNotNull()).distinct()
    return cats.select("main_category", keyword_segment("main_category").alias("segment"))


def dim_payment(fact: DataFrame) -> DataFrame:
    """Observed payment types with a readable description."""
    types = fact.select("payment_type").where(F.col("payment_type").isNotNull()).distinct()
    return types.select("payment_type", decode("payment_type", lookups.PAYMENT_DESCRIPTIONS).alias("description"))


DIM_PAYMENT_SQL = """
SELECT DISTINCT payment_type,
  CASE payment_type WHEN 'credit_card' THEN 'Credit card' WHEN 'boleto' THEN 'Boleto (bank slip)'
    WHEN 'voucher' THEN 'Voucher' WHEN 'debit_card' THEN 'Debit card'
    WHEN 'not_defined' THEN 'Not defined' ELSE payment_type END AS description
FROM fact_orders WHERE payment_type IS NOT NULL"""


def dim_customer(fact: DataFrame) -> DataFrame:
    """One row per person: orders, lateness experience, mean score, total paid, labels."""
    g = fact.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.max("is_late").cast("int").alias("ever_late"),
        rounded_mean("review_score", 2).alias("avg_score"),
        F.sum("paid").cast("decimal(18,2)").alias("total_paid"),
    )
    repeat = (F.col("orders") >= 2).cast("int")
    return g.select(
        "customer_unique_id", "orders", "ever_late", "avg_score", "total_paid",
        repeat.alias("is_repeat"),
        count_band("orders").alias("order_band"),
        F.when(repeat == 1, F.lit("repeat")).otherwise(F.lit("one-off")).alias("customer_type"),
        F.when(F.col("ever_late") == 1, F.lit("had a late order")).otherwise(F.lit("never late"))
        .alias("delay_experience"),
    )


DIM_CUSTOMER_SQL = f"""
SELECT customer_unique_id, count(*) AS orders, CAST(max(is_late) AS INTEGER) AS ever_late,
       {sql_mean('review_score', 2)} AS avg_score, CAST(sum(paid) AS DECIMAL(18,2)) AS total_paid,
       CAST(count(*) >= 2 AS INTEGER) AS is_repeat,
       CASE WHEN count(*) = 1 THEN '1' WHEN count(*) = 2 THEN '2' ELSE '3+' END AS order_band,
       CASE WHEN count(*) >= 2 THEN 'repeat' ELSE 'one-off' END AS customer_type,
       CASE WHEN max(is_late) = 1 THEN 'had a late order' ELSE 'never late' END AS delay_experience
FROM fact_orders GROUP BY customer_unique_id"""


def fact_labels(fact: DataFrame) -> DataFrame:
    """Per fact row, the labels dashboards filter and group on."""
    return fact.select(
        "order_id",
        F.to_date("purchase_ts").alias("purchase_date"),
        delivery_status().alias("delivery_status"),
        delay_band("delay_days").alias("delay_band"),
        delay_band_label(delay_band("delay_days")).alias("delay_band_label"),
        count_band("seller_count").alias("seller_band"),
        F.col("purchase_dow").alias("weekday"),
        route_label("seller_state", "customer_state").alias("route"),
        decode("customer_state", STATE_NAMES).alias("customer_state_name"),
    )


def mart_logistics(fact: DataFrame) -> DataFrame:
    """Every fact row with purchase date, without timestamps and review columns."""
    return fact.select(
        "order_id", "customer_unique_id", "customer_state", "seller_state", "distance_km",
        "main_category", F.to_date("purchase_ts").alias("purchase_date"), "purchase_year",
        "purchase_month", "purchase_dow", "promised_days", "item_count", "seller_count",
        "goods_value", "freight", "weight_g", "paid", "installments", "payment_type",
        "lead_days", "delay_days", "is_late",
    )


MART_LOGISTICS_SQL = """
SELECT order_id, customer_unique_id, customer_state, seller_state, distance_km, main_category,
       CAST(purchase_ts AS DATE) AS purchase_date, purchase_year, purchase_month, purchase_dow,
       promised_days, item_count, seller_count, goods_value, freight, weight_g, paid, installments,
       payment_type, lead_days, delay_days, is_late
FROM fact_orders"""


def mart_satisfaction(fact: DataFrame) -> DataFrame:
    """Reviewed fact rows with review columns, without purchase year and seller count."""
    return fact.where(F.col("review_score").isNotNull()).select(
        "order_id", "customer_unique_id", "customer_state", "seller_state", "distance_km",
        "main_category", F.to_date("purchase_ts").alias("purchase_date"), "purchase_month",
        "purchase_dow", "promised_days", "item_count", "goods_value", "freight", "weight_g",
        "paid", "installments", "payment_type", "lead_days", "delay_days", "is_late",
        "review_score", "is_bad_review",
    )


MART_SATISFACTION_SQL = """
SELECT order_id, customer_unique_id, customer_state, seller_state, distance_km, main_category,
       CAST(purchase_ts AS DATE) AS purchase_date, purchase_month, purchase_dow, promised_days,
       item_count, goods_value, freight, weight_g, paid, installments, payment_type, lead_days,
       delay_days, is_late, review_score, is_bad_review
FROM fact_orders WHERE review_score IS NOT NULL"""


def dimension_summary(fact: DataFrame) -> DataFrame:
    """Build report: rows per dimension, categories per segment, repeat customers."""
    geo, cat, pay, cust = dim_geography(fact), dim_category(fact), dim_payment(fact), dim_customer(fact)

    def count_row(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("double").alias("value")).select(
            F.lit(f"rows:{name}").alias("item"), "value")

    segments = cat.groupBy("segment").agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.concat(F.lit("segment:"), "segment").alias("item"), "value")
    repeat = cust.agg(F.count_if(F.col("is_repeat") == 1).alias("r"), F.count(F.lit(1)).alias("n"))
    repeat_rows = repeat.select(F.inline(F.array(
        F.struct(F.lit("repeat_customers").alias("item"), F.col("r").cast("double").alias("value")),
        F.struct(F.lit("repeat_share").alias("item"),
                 F.try_divide(F.col("r").cast("double"), F.col("n").cast("double")).alias("value")),
    )))
    return (count_row(geo, "dim_geography").unionByName(count_row(cat, "dim_category"))
            .unionByName(count_row(pay, "dim_payment")).unionByName(count_row(cust, "dim_customer"))
            .unionByName(segments).unionByName(repeat_rows))


def _state_values_sql() -> str:
    rows = ", ".join(f"('{c}', '{n}', '{r}', {lat}, {lng})" for c, n, r, lat, lng in lookups.STATES)
    return f"(VALUES {rows}) AS s(state, state_name, region, lat, lng)"


def segment_case_sql(col: str) -> str:
    """SQL CASE reproducing the keyword segment rules on ``col``."""
    whens = " ".join(
        "WHEN " + " OR ".join(f"contains(lower({col}), '{w}')" for w in words) + f" THEN '{seg}'"
        for seg, words in lookups.SEGMENT_RULES)
    return f"CASE {whens} ELSE '{lookups.OTHER_SEGMENT}' END"


DIM_GEOGRAPHY_SQL = f"""
WITH seen AS (SELECT customer_state AS state FROM fact_orders WHERE customer_state IS NOT NULL
           UNION SELECT seller_state FROM fact_orders WHERE seller_state IS NOT NULL)
SELECT seen.state, coalesce(s.state_name, seen.state) AS state_name, coalesce(s.region, 'other') AS region,
       CAST(s.lat AS DOUBLE) AS lat, CAST(s.lng AS DOUBLE) AS lng
FROM seen LEFT JOIN {_state_values_sql()} ON s.state = seen.state"""

DIM_CATEGORY_SQL = f"""
SELECT DISTINCT main_category, {segment_case_sql('main_category')} AS segment
FROM fact_orders WHERE main_category IS NOT NULL"""

FACT_LABELS_SQL = f"""
SELECT f.order_id, CAST(f.purchase_ts AS DATE) AS purchase_date,
       CASE WHEN f.is_late = 1 THEN 'late' ELSE 'on time' END AS delivery_status,
       CAST({DELAY_BAND_SQL} AS INTEGER) AS delay_band,
       (['15+ days early','7 to 15 days early','1 to 7 days early','up to 1 day early or on time',
         'up to 7 days late','7 to 15 days late','over 15 days late or unknown'])[{DELAY_BAND_SQL}]
         AS delay_band_label,
       {SELLER_BAND_SQL} AS seller_band, f.purchase_dow AS weekday,
       f.seller_state || ' → ' || f.customer_state AS route,
       coalesce(s.state_name, f.customer_state) AS customer_state_name
FROM fact_orders f LEFT JOIN {_state_values_sql()} ON s.state = f.customer_state"""

DIMENSION_SUMMARY_SQL = f"""
WITH geo AS (SELECT customer_state AS state FROM fact_orders WHERE customer_state IS NOT NULL
          UNION SELECT seller_state FROM fact_orders WHERE seller_state IS NOT NULL),
  cat AS (SELECT DISTINCT main_category, {segment_case_sql('main_category')} AS segment
          FROM fact_orders WHERE main_category IS NOT NULL),
  pay AS (SELECT DISTINCT payment_type FROM fact_orders WHERE payment_type IS NOT NULL),
  cust AS (SELECT customer_unique_id, count(*) AS n FROM fact_orders GROUP BY 1)
SELECT 'rows:dim_geography' AS item, CAST(count(*) AS DOUBLE) AS value FROM geo
UNION ALL SELECT 'rows:dim_category', count(*) FROM cat
UNION ALL SELECT 'rows:dim_payment', count(*) FROM pay
UNION ALL SELECT 'rows:dim_customer', count(*) FROM cust
UNION ALL SELECT 'segment:' || segment, count(*) FROM cat GROUP BY segment
UNION ALL SELECT 'repeat_customers', count(*) FILTER (WHERE n >= 2) FROM cust
UNION ALL SELECT 'repeat_share', count(*) FILTER (WHERE n >= 2) / NULLIF(count(*), 0) FROM cust"""
