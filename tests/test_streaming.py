"""Streaming jobs against the batch jobs over the same rows, with restarts."""

import os

from pyspark.sql import functions as F

from orderscope.plans.fact import build_fact_orders
from orderscope.sources.raw import RawTables
from orderscope.streaming import daily_kpis, fact_stream
from orderscope.streaming.changes import append_changes, newest_rows
from tests.compare import assert_same_rows, rows_of_spark

STREAMED = fact_stream.STREAMED_TABLES


def _land(spark, raw, landing, part, fraction_range, seed=1):
    """Write a slice of each streamed table into the landing folder as one new file."""
    lo, hi = fraction_range
    for name in STREAMED:
        df = raw[name].withColumn("_u", F.rand(seed)).where((F.col("_u") >= lo) & (F.col("_u") < hi)).drop("_u")
        tmp = f"{landing}/_staging_{name}_{part}"
        df.coalesce(1).write.parquet(tmp)
        src = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.replace(os.path.join(tmp, src), os.path.join(landing, f"{name}-{part:03d}.parquet"))


def _run_fact(spark, landing, out, raw):
    fact_stream.run_fact_stream(spark, landing, out, raw["customers"], raw["sellers"], raw["products"],
                                raw["category_translation"], raw["geolocation"]).awaitTermination()
    return fact_stream.streamed_fact(spark, out)


def test_fact_stream_equals_batch_after_restart_and_repeats(spark, data_root, tmp_path):
    raw = RawTables(spark, os.path.join(data_root, "odd"))
    landing, out = (str(tmp_path / d) for d in ("landing", "out"))
    os.makedirs(landing)
    _land(spark, raw, landing, 0, (0.0, 0.5))
    _run_fact(spark, landing, out, raw)
    # Second delivery after a stop: the rest of the rows, then a repeat of some reviews.
    _land(spark, raw, landing, 1, (0.5, 1.01))
    repeat = raw["order_reviews"].limit(40)
    repeat.coalesce(1).write.parquet(f"{landing}/_staging_repeat")
    src = [f for f in os.listdir(f"{landing}/_staging_repeat") if f.endswith(".parquet")][0]
    os.replace(f"{landing}/_staging_repeat/{src}", f"{landing}/order_reviews-999.parquet")
    got = _run_fact(spark, landing, out, raw)
    batch_raw = {n: raw[n] for n in ("customers", "sellers", "products", "category_translation", "geolocation")}
    for name in STREAMED:
        files = [os.path.join(landing, f) for f in os.listdir(landing)
                 if f.startswith(name) and f.endswith(".parquet")]
        batch_raw[name] = spark.read.schema(raw[name].schema).parquet(*files)
    expected = build_fact_orders(batch_raw)
    assert_same_rows(rows_of_spark(got.select(*expected.columns)), rows_of_spark(expected))


def test_daily_kpis_stream_matches_batch(spark, data_root, tmp_path):
    raw = RawTables(spark, os.path.join(data_root, "odd"))
    landing, out = (str(tmp_path / d) for d in ("landing", "out"))
    os.makedirs(landing)
    _land(spark, raw, landing, 0, (0.0, 0.3))
    daily_kpis.run_daily_order_kpis(spark, landing, out).awaitTermination()
    _land(spark, raw, landing, 1, (0.3, 1.01))
    daily_kpis.run_daily_order_kpis(spark, landing, out).awaitTermination()
    expected = daily_kpis.daily_order_counts(raw["order_headers"])
    assert_same_rows(rows_of_spark(daily_kpis.daily_order_kpis(spark, out)), rows_of_spark(expected))


def test_fact_stream_on_edge_rows_keeps_the_newest_review(spark, tmp_path):
    """Hand-built rows (made up for the test) arrive in three deliveries."""
    from tests.edge_tables import edge_raw

    raw = edge_raw(spark)
    landing, out = (str(tmp_path / d) for d in ("landing", "out"))
    os.makedirs(landing)

    def land(name, df, part):
        tmp = f"{landing}/_staging_{name}_{part}"
        df.coalesce(1).write.parquet(tmp)
        src = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.replace(os.path.join(tmp, src), os.path.join(landing, f"{name}-{part:03d}.parquet"))

    reviews = raw["order_reviews"]
    newer = reviews.where(F.col("review_id") == "r_second")
    older = reviews.where(F.col("review_id") == "r_first")
    rest = reviews.where(~F.col("review_id").isin("r_first", "r_second"))
    for name in ("order_headers", "order_items", "order_payments"):
        land(name, raw[name], 0)
    land("order_reviews", rest.unionByName(newer), 0)

    def run():
        return {r["order_id"]: r for r in _run_fact(spark, landing, out, raw).collect()}

    first = run()
    assert first["two_reviews"]["review_score"] == 2
    land("order_reviews", older, 1)
    assert run()["two_reviews"]["review_score"] == 2
    newest = older.withColumn("review_id", F.lit("r_third")).withColumn("review_score", F.lit(4).cast("long")) \
        .withColumn("review_creation_date", F.lit("2018-02-01 00:00:00"))
    land("order_reviews", newest, 2)
    # Everything delivered again changes nothing.
    for name in ("order_headers", "order_items", "order_payments"):
        land(name, raw[name], 2)
    final = run()
    assert final["two_reviews"]["review_score"] == 4 and final["two_reviews"]["is_bad_review"] == 0

    batch = dict(raw)
    batch["order_reviews"] = reviews.unionByName(newest)
    expected = build_fact_orders(batch)
    got = spark.createDataFrame(list(final.values()), expected.schema)
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected))
    assert "unknown_customer" not in final and final["no_items"]["item_count"] is None


def test_streams_read_spark_written_table_folders(spark, data_root, tmp_path):
    raw = RawTables(spark, os.path.join(data_root, "odd"))
    landing, out = (str(tmp_path / d) for d in ("landing", "out"))
    raw["order_headers"].repartition(3).write.parquet(f"{landing}/order_headers.parquet")
    daily_kpis.run_daily_order_kpis(spark, landing, out).awaitTermination()
    expected = daily_kpis.daily_order_counts(raw["order_headers"])
    assert_same_rows(rows_of_spark(daily_kpis.daily_order_kpis(spark, out)), rows_of_spark(expected))


def test_newest_row_of_each_key_counts(spark, tmp_path):
    folder, rows = str(tmp_path), lambda *values: spark.createDataFrame(values, "k int, v string, present boolean")
    append_changes(rows((1, "a", True), (2, "b", True), (None, "c", True)), folder, 0)
    append_changes(rows((1, "d", True), (2, None, None)), folder, 1)
    found = lambda: sorted(((r.k or 0), r.v) for r in newest_rows(spark, folder, "k").collect())
    assert found() == [(0, "c"), (1, "d")]
    # The same batch once more, as after a stop, changes nothing; a later one brings a row back.
    append_changes(rows((1, "d", True), (2, None, None)), folder, 1)
    assert found() == [(0, "c"), (1, "d")]
    append_changes(rows((2, "e", True)), folder, 2)
    assert found() == [(0, "c"), (1, "d"), (2, "e")]


def test_a_fresh_stream_starts_a_fresh_table(spark, data_root, tmp_path):
    headers = RawTables(spark, os.path.join(data_root, "odd"))["order_headers"]
    landing = str(tmp_path / "landing")
    headers.repartition(3).write.parquet(f"{landing}/order_headers.parquet")
    # One file at a time, so that the days are replaced several times.
    for folder in (str(tmp_path / "first"), str(tmp_path / "second")):
        query = daily_kpis.run_daily_order_kpis(spark, landing, folder, max_files=1)
        query.awaitTermination()
        assert len(query.recentProgress) >= 3
        assert_same_rows(rows_of_spark(daily_kpis.daily_order_kpis(spark, folder)), rows_of_spark(daily_kpis.daily_order_counts(headers)))


def test_an_empty_landing_folder_gives_an_empty_table(spark, tmp_path):
    os.makedirs(tmp_path / "landing")
    daily_kpis.run_daily_order_kpis(spark, str(tmp_path / "landing"), str(tmp_path / "out")).awaitTermination()
    assert daily_kpis.daily_order_kpis(spark, str(tmp_path / "out")).collect() == []
