"""Entry points: one function per job, taking ``(spark, folder)``.

``folder`` holds the raw export, one Parquet file per table named after the
table (``order_headers.parquet``, ``order_items.parquet``, ...).  Each job
reads only the tables it needs and returns a DataFrame.  Most are lazy; the rank
tests, box plots, density, forecasts and some others run Spark jobs of their own
before they return, and take only counts and cut points to the driver.

Run one from the command line with ``python -m orderscope.jobs NAME FOLDER``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

import hashlib
import os

from .operators import staging, summaries
from .plans import (analysis, backlog, causes, cohorts, delivery, drivers, export_check, forecasts, hypothesis, profiling, promises,
                    reconciliation, refresh, review_words, sites, track_record)
from .plans import dashboards as dash
from .plans import dimensions as dims
from .plans import reports
from .plans.fact import build_fact_orders, gated_report
from .session import apply_recommended_conf, shared_folder
from .sources.raw import RawTables
from .sources.warehouse import new_run_id
from .streaming import daily_kpis, fact_stream


def raw_tables(spark: SparkSession, folder: str) -> RawTables:
    """Lazy accessor for the raw tables in ``folder``."""
    return RawTables(spark, folder)


def fact(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered-order fact built from the raw tables in ``folder``."""
    return build_fact_orders(raw_tables(spark, folder))


# ---- business reports -------------------------------------------------------

def late_by_customer_state(spark, folder):
    return reports.late_by_customer_state(fact(spark, folder))


def score_by_delivery_status(spark, folder):
    return reports.score_by_delivery_status(fact(spark, folder))


def monthly_trend(spark, folder):
    return reports.monthly_trend(fact(spark, folder))


def worst_categories(spark, folder):
    return reports.worst_categories(fact(spark, folder))


def late_by_seller_state(spark, folder):
    return reports.late_by_seller_state(fact(spark, folder))


def late_order_profile(spark, folder):
    return reports.late_order_profile(fact(spark, folder))


def late_by_weekday(spark, folder):
    return reports.late_by_weekday(fact(spark, folder))


def payment_type_profile(spark, folder):
    return reports.payment_type_profile(fact(spark, folder))


def score_by_delay_band(spark, folder):
    return reports.score_by_delay_band(fact(spark, folder))


def top_routes(spark, folder):
    return reports.top_routes(fact(spark, folder))


def quarterly_trend(spark, folder):
    return reports.quarterly_trend(fact(spark, folder))


def late_by_seller_count(spark, folder):
    return reports.late_by_seller_count(fact(spark, folder))


# ---- dashboard datasets -----------------------------------------------------

def executive_kpis(spark, folder):
    return dash.executive_kpis(fact(spark, folder))


def volume_and_late_by_month(spark, folder):
    return dash.volume_and_late_by_month(fact(spark, folder))


def satisfaction_by_quarter(spark, folder):
    return dash.satisfaction_by_quarter(fact(spark, folder))


def late_by_category(spark, folder):
    return dash.late_by_category(fact(spark, folder))


def score_mix(spark, folder):
    return dash.score_mix(fact(spark, folder))


def logistics_kpis(spark, folder):
    return dash.logistics_kpis(fact(spark, folder))


def band_score(spark, folder):
    return dash.band_score(fact(spark, folder))


def status_profile(spark, folder):
    return dash.status_profile(fact(spark, folder))


def weekday_late_rate(spark, folder):
    return dash.weekday_late_rate(fact(spark, folder))


def freight_vs_lead_by_state(spark, folder):
    return dash.freight_vs_lead_by_state(fact(spark, folder))


def seller_band_late_rate(spark, folder):
    return dash.seller_band_late_rate(fact(spark, folder))


def satisfaction_kpis(spark, folder):
    return dash.satisfaction_kpis(fact(spark, folder))


def status_score(spark, folder):
    return dash.status_score(fact(spark, folder))


def score_counts(spark, folder):
    return dash.score_counts(fact(spark, folder))


def payment_bad_review_rate(spark, folder):
    return dash.payment_bad_review_rate(fact(spark, folder))


def category_score(spark, folder):
    return dash.category_score(fact(spark, folder))


def band_bad_review_rate(spark, folder):
    return dash.band_bad_review_rate(fact(spark, folder))


def region_origin_vs_destination(spark, folder):
    return dash.region_origin_vs_destination(fact(spark, folder))


def region_lead_time(spark, folder):
    return dash.region_lead_time(fact(spark, folder))


def state_scorecard(spark, folder):
    return dash.state_scorecard(fact(spark, folder))


def route_table(spark, folder):
    return dash.route_table(fact(spark, folder))


def customer_state_ranking(spark, folder):
    return dash.customer_state_ranking(fact(spark, folder))


def seller_state_ranking(spark, folder):
    return dash.seller_state_ranking(fact(spark, folder))


def customer_value_kpis(spark, folder):
    return dash.customer_value_kpis(fact(spark, folder))


def customers_by_order_band(spark, folder):
    return dash.customers_by_order_band(fact(spark, folder))


def score_by_delay_experience(spark, folder):
    return dash.score_by_delay_experience(fact(spark, folder))


def risk_by_quarter(spark, folder):
    return dash.risk_by_quarter(fact(spark, folder))


def revenue_by_customer_type(spark, folder):
    return dash.revenue_by_customer_type(fact(spark, folder))


def kpi_trend_vs_prior_quarter(spark, folder):
    return dash.kpi_trend_vs_prior_quarter(fact(spark, folder))


def kpi_status_lights(spark, folder):
    return dash.kpi_status_lights(fact(spark, folder))


def filtered_kpis(spark, folder):
    return dash.filtered_kpis(fact(spark, folder))


def revenue_by_segment(spark, folder):
    return dash.revenue_by_segment(fact(spark, folder))


def top_customers_by_revenue(spark, folder):
    return dash.top_customers_by_revenue(fact(spark, folder))


# ---- dimensions and marts ---------------------------------------------------

def dim_date(spark, folder):
    return dims.dim_date(fact(spark, folder))


def dim_geography(spark, folder):
    return dims.dim_geography(fact(spark, folder))


def dim_category(spark, folder):
    return dims.dim_category(fact(spark, folder))


def dim_payment(spark, folder):
    return dims.dim_payment(fact(spark, folder))


def dim_customer(spark, folder):
    return dims.dim_customer(fact(spark, folder))


def fact_labels(spark, folder):
    return dims.fact_labels(fact(spark, folder))


def mart_logistics(spark, folder):
    return dims.mart_logistics(fact(spark, folder))


def mart_satisfaction(spark, folder):
    return dims.mart_satisfaction(fact(spark, folder))


def dimension_summary(spark, folder):
    return dims.dimension_summary(fact(spark, folder))


# ---- staging and per-order summaries ----------------------------------------

def stage_orders(spark, folder):
    return staging.stage_orders(raw_tables(spark, folder).order_headers)


def stage_customers(spark, folder):
    return staging.stage_customers(raw_tables(spark, folder).customers)


def stage_sellers(spark, folder):
    return staging.stage_sellers(raw_tables(spark, folder).sellers)


def stage_products(spark, folder):
    raw = raw_tables(spark, folder)
    return staging.stage_products(raw.products, raw.category_translation)


def latest_review(spark, folder):
    return staging.latest_review(raw_tables(spark, folder).order_reviews)


def zip_centroids(spark, folder):
    return staging.zip_centroids(raw_tables(spark, folder).geolocation)


def order_item_summary(spark, folder):
    raw = raw_tables(spark, folder)
    return summaries.order_item_summary(raw.order_items, raw.products, raw.category_translation)


def order_payment_summary(spark, folder):
    return summaries.order_payment_summary(raw_tables(spark, folder).order_payments)


def payment_mode_summary(spark, folder):
    return summaries.payment_mode_summary(raw_tables(spark, folder).order_payments)


# ---- profiling ----------------------------------------------------------------

def raw_null_profile(spark, folder):
    return profiling.raw_null_profile(RawTables(spark, folder, keep_extra=True))


def raw_duplicate_profile(spark, folder):
    return profiling.raw_duplicate_profile(RawTables(spark, folder, keep_extra=True))


def delivery_completeness(spark, folder):
    return profiling.delivery_completeness(raw_tables(spark, folder).order_headers)


def order_volume_by_month(spark, folder):
    return profiling.order_volume_by_month(raw_tables(spark, folder).order_headers)


def order_volume_by_year(spark, folder):
    return profiling.order_volume_by_year(raw_tables(spark, folder).order_headers)


def order_status_mix(spark, folder):
    return profiling.order_status_mix(raw_tables(spark, folder).order_headers)


def review_score_mix(spark, folder):
    return profiling.review_score_mix(raw_tables(spark, folder).order_reviews)


def whole_day_lateness(spark, folder):
    return profiling.whole_day_lateness(raw_tables(spark, folder).order_headers)


def late_delay_summary(spark, folder):
    return profiling.late_delay_summary(raw_tables(spark, folder).order_headers)


def score_by_lateness(spark, folder):
    raw = raw_tables(spark, folder)
    return profiling.score_by_lateness(raw.order_headers, raw.order_reviews)


def join_expansion(spark, folder):
    return profiling.join_expansion(raw_tables(spark, folder))


def child_fanout_profile(spark, folder):
    return profiling.child_fanout_profile(raw_tables(spark, folder))


def untranslated_categories(spark, folder):
    raw = raw_tables(spark, folder)
    return profiling.untranslated_categories(raw.products, raw.category_translation)


def delay_histogram(spark, folder):
    return profiling.delay_histogram(raw_tables(spark, folder).order_headers)


def fact_histograms(spark, folder):
    return profiling.fact_histograms(fact(spark, folder))


def score_box_by_lateness(spark, folder):
    raw = raw_tables(spark, folder)
    return profiling.score_box_by_lateness(raw.order_headers, raw.order_reviews)


def freight_box_by_state(spark, folder):
    return profiling.freight_box_by_state(fact(spark, folder))


def freight_density_curve(spark, folder):
    return profiling.freight_density_curve(fact(spark, folder))


# ---- hypothesis tests -----------------------------------------------------------

def normality_tests(spark, folder):
    return hypothesis.normality_tests(fact(spark, folder))


def lateness_score_mann_whitney(spark, folder):
    return hypothesis.lateness_score_mann_whitney(fact(spark, folder))


def freight_state_kruskal(spark, folder):
    return hypothesis.freight_state_kruskal(fact(spark, folder))


def freight_state_pairwise(spark, folder):
    return hypothesis.freight_state_pairwise(fact(spark, folder))


def payment_bad_review_chi_square(spark, folder):
    return hypothesis.payment_bad_review_chi_square(fact(spark, folder))


def bad_review_rate_by_payment(spark, folder):
    return hypothesis.bad_review_rate_by_payment(fact(spark, folder))


def payment_review_crosstab(spark, folder):
    return hypothesis.payment_review_crosstab(fact(spark, folder))


def freight_lead_spearman(spark, folder):
    return hypothesis.freight_lead_spearman(fact(spark, folder))


def hypothesis_summary(spark, folder):
    return hypothesis.hypothesis_summary(fact(spark, folder))


# ---- analysis -------------------------------------------------------------------

def sample_fact_rows(spark, folder):
    """A repeatable 5,000-row sample of the fact, without replacement (seed 42)."""
    return analysis.sample_rows(fact(spark, folder))


def impute_missing_measures(spark, folder):
    raw = raw_tables(spark, folder)
    return analysis.impute_missing_measures(build_fact_orders(raw), raw.order_items, raw.products)


def approx_lead_time_quantiles(spark, folder):
    return analysis.approx_lead_time_quantiles(fact(spark, folder))


def approx_buyers_by_state(spark, folder):
    return analysis.approx_buyers_by_state(raw_tables(spark, folder).customers)


# ---- delivery drill-downs ---------------------------------------------------------

def seller_late_rate(spark, folder):
    fact_with_seller = build_fact_orders(raw_tables(spark, folder), extra_columns=("main_seller_id",))
    return delivery.seller_late_rate(fact_with_seller)


def seller_scorecard(spark, folder):
    fact_with_seller = build_fact_orders(raw_tables(spark, folder), extra_columns=("main_seller_id",))
    return delivery.seller_scorecard(fact_with_seller)


def promise_window_late_rate(spark, folder):
    return delivery.promise_window_late_rate(fact(spark, folder))


def seller_state_lead_time_quartiles(spark, folder):
    return delivery.seller_state_lead_time_quartiles(fact(spark, folder))


def reorder_after_delivery(spark, folder):
    return delivery.reorder_after_delivery(fact(spark, folder))


def seller_state_route_delay(spark, folder):
    return delivery.seller_state_route_delay(fact(spark, folder))


def lead_time_legs(spark, folder):
    raw = raw_tables(spark, folder)
    return delivery.lead_time_legs(build_fact_orders(raw), raw.order_headers)


# ---- loading, publishing and the quality gate ------------------------------------

def warehouse_root(spark: SparkSession) -> str:
    """Warehouse location inside the cluster-shared folder."""
    return f"{shared_folder(spark)}/orderscope-warehouse"


def fact_quality_gate(spark, folder):
    """The gate's report over a freshly built fact; fails when evaluated if any check fails."""
    return gated_report(fact(spark, folder))


def fact_orders(spark, folder):
    """Build, gate and publish the fact; returns the published rows."""
    return refresh.publish_fact_orders(spark, folder, warehouse_root(spark))


def ingest_raw_tables(spark, folder):
    """Load the nine raw tables of ``folder`` into the warehouse's raw layer; rows per table."""
    return refresh.ingest_raw_tables(spark, folder, warehouse_root(spark))


def warehouse_refresh(spark, folder):
    """Full refresh from ``folder`` to the published star schema; rows per published table."""
    return refresh.warehouse_refresh(spark, folder, warehouse_root(spark))


# ---- causes, records and reconciliation --------------------------------------

def late_delivery_drivers(spark, folder):
    return drivers.late_delivery_drivers(fact(spark, folder))


def delivery_record_at_purchase(spark, folder):
    return track_record.delivery_record_at_purchase(build_fact_orders(raw_tables(spark, folder), extra_columns=("main_seller_id",)))


def late_delivery_classifier(spark, folder):
    return forecasts.late_delivery_classifier(build_fact_orders(raw_tables(spark, folder), extra_columns=("main_seller_id",)))


def bad_review_classifier(spark, folder):
    return forecasts.bad_review_classifier(build_fact_orders(raw_tables(spark, folder), extra_columns=("main_seller_id",)))


def raw_export_check(spark, folder):
    """Check the raw export in ``folder``; failing rows go to a new table under the shared folder."""
    quarantine = f"{shared_folder(spark)}/orderscope-quarantine/{new_run_id()}"
    return export_check.raw_export_check(raw_tables(spark, folder), quarantine)


def daily_delivery_backlog(spark, folder):
    return backlog.daily_delivery_backlog(fact(spark, folder))


def bad_review_words(spark, folder):
    reviews = staging.latest_review(raw_tables(spark, folder).order_reviews, ("review_comment_message",))
    return review_words.bad_review_words(fact(spark, folder), reviews)


def customer_cohort_retention(spark, folder):
    return cohorts.customer_cohort_retention(fact(spark, folder))


def fact_reconciliation(spark, folder):
    raw = raw_tables(spark, folder)
    return reconciliation.fact_reconciliation(staging.stage_orders(raw.order_headers), raw.customers, raw.order_payments)


def late_orders_by_cause(spark, folder):
    raw = raw_tables(spark, folder)
    return causes.late_orders_by_cause(build_fact_orders(raw, extra_columns=("carrier_ts",)), raw.order_items)


def carrier_scorecard(spark, folder):
    raw = raw_tables(spark, folder)
    return causes.carrier_scorecard(build_fact_orders(raw, extra_columns=("carrier_ts",)), raw.order_carriers)


def bad_reviews_from_lateness(spark, folder):
    return causes.bad_reviews_from_lateness(fact(spark, folder))


def delivery_promise_windows(spark, folder):
    return promises.delivery_promise_windows(fact(spark, folder))


def delivery_survival_curve(spark, folder):
    raw = raw_tables(spark, folder)
    return promises.delivery_survival_curve(staging.stage_orders(raw.order_headers), raw.customers)


def warehouse_sites(spark, folder):
    return sites.warehouse_sites(build_fact_orders(raw_tables(spark, folder), extra_columns=("buyer_lat", "buyer_lng")))


def filtered_kpi_trend(spark, folder):
    return dash.filtered_kpi_trend(fact(spark, folder))


# ---- streaming --------------------------------------------------------------------

# Bumped whenever the streaming state or its table changes, so an old checkpoint is
# never resumed by incompatible code.
STREAM_STATE_VERSION = 5


def _stream_folder(spark: SparkSession, job: str, folder: str) -> str:
    key = hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:16]
    return f"{shared_folder(spark)}/orderscope-streams/{job}/v{STREAM_STATE_VERSION}-{key}"


def streaming_daily_order_kpis(spark, folder):
    """Consume the order-header files that have arrived, then return the daily table."""
    kept = _stream_folder(spark, "daily_order_kpis", folder)
    daily_kpis.run_daily_order_kpis(spark, folder, kept).awaitTermination()
    return daily_kpis.daily_order_kpis(spark, kept).orderBy("purchase_date")


def streaming_fact_orders(spark, folder):
    """Consume the arrived order, item, payment and review files; return the maintained fact."""
    raw, kept = raw_tables(spark, folder), _stream_folder(spark, "fact_orders", folder)
    fact_stream.run_fact_stream(spark, folder, kept, raw.customers, raw.sellers, raw.products,
                                raw.category_translation, raw.geolocation).awaitTermination()
    return fact_stream.streamed_fact(spark, kept).select(*fact_stream.REPORTED_COLUMNS)


def _describe_jobs() -> None:
    """Give each entry point without its own docstring the one of the plan it runs."""
    sources = (reports, dash, dims, profiling, hypothesis, analysis, delivery, staging, summaries,
               drivers, track_record, forecasts, backlog, review_words, cohorts, reconciliation, causes, promises, sites)
    for name, job in list(globals().items()):
        if not callable(job) or name.startswith("_") or job.__doc__ or getattr(job, "__module__", "") != __name__:
            continue
        for module in sources:
            target = getattr(module, name, None)
            if callable(target) and target.__doc__:
                job.__doc__ = f"{target.__doc__.strip()}\n\nRuns over the raw export in ``folder``."
                break


_describe_jobs()


def main(argv: list[str] | None = None) -> None:
    """``python -m orderscope.jobs NAME FOLDER [OUTPUT]``: run a job, show or save it."""
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) < 2:
        raise SystemExit("usage: python -m orderscope.jobs NAME FOLDER [OUTPUT_PARQUET]")
    name, folder = args[0], args[1]
    job = globals().get(name)
    if job is None or name.startswith("_") or not callable(job):
        raise SystemExit(f"unknown job: {name}")
    spark = apply_recommended_conf(SparkSession.builder.appName(f"orderscope-{name}").getOrCreate())
    df = job(spark, folder)
    if len(args) > 2:
        df.write.mode("errorifexists").parquet(args[2])
    else:
        df.show(50, truncate=False)


if __name__ == "__main__":
    main()
