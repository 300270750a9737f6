from decimal import Decimal

from pyspark.sql import functions as F

from orderscope.functions.dates import days_between, parse_time, whole_days_between
from orderscope.functions.exact import round_ratio, rounded_mean
from orderscope.functions.geo import haversine_km
from orderscope.functions.labels import (
    bad_review_flag,
    count_band,
    decode,
    delay_band,
    keyword_segment,
    late_flag,
    magnitude,
    route_label,
)
from orderscope.functions import lookups


def test_round_ratio_is_exact_half_away_from_zero(spark):
    rows = [(2300, 160, 2), (-2300, 160, 2), (1, 8, 2), (-1, 8, 2), (5, 10, 0), (-5, 10, 0),
            (1005, 1000, 2), (0, 7, 2), (3, 0, 2), (None, 4, 1)]
    df = spark.createDataFrame(rows, "n long, d long, p int")
    got = [r[0] for r in df.select(
        F.when(F.col("p") == 2, round_ratio(F.col("n"), F.col("d"), 2).cast("string"))
        .when(F.col("p") == 0, round_ratio(F.col("n"), F.col("d"), 0).cast("string"))
        .otherwise(round_ratio(F.col("n"), F.col("d"), 1).cast("string"))).collect()]
    assert got == ["14.38", "-14.38", "0.13", "-0.13", "1", "-1", "1.01", "0.00", None, None]


def test_round_ratio_of_large_numbers(spark):
    df = spark.createDataFrame([(10**15,), (-10**15,)], "n long")
    assert [r[0] for r in df.select(round_ratio(F.col("n"), F.lit(1), 3)).collect()] == [Decimal(10**15), Decimal(-10**15)]


def test_rounded_mean_of_money(spark):
    df = spark.createDataFrame([(Decimal("0.01"),), (Decimal("0.02"),), (None,)], "v decimal(18,2)")
    assert df.agg(rounded_mean("v", 2, scale=2)).first()[0] == Decimal("0.02")


def test_days_between_rounds_exactly(spark):
    base = "2018-01-17 00:00:00"
    rows = [(base, "2018-01-17 00:07:12"), (base, "2018-01-16 23:52:48"), (base, "2018-01-17 10:00:00"),
            (base, "2018-01-17 00:01:00"), ("2018-01-07 00:00:00", "2018-01-17 00:00:00")]
    df = spark.createDataFrame(rows, "a string, b string").select(
        parse_time("a").alias("a"), parse_time("b").alias("b"))
    got = [r[0] for r in df.select(days_between("a", "b")).collect()]
    assert got == [Decimal("0.01"), Decimal("-0.01"), Decimal("0.42"), Decimal("0.00"), Decimal("10.00")]


def test_whole_days_floor(spark):
    df = spark.createDataFrame([("2018-01-17 00:00:00", "2018-01-16 23:00:00"),
                                ("2018-01-17 00:00:00", "2018-01-17 10:00:00"),
                                ("2018-01-17 00:00:00", "2018-01-19 00:00:00")], "e string, d string")
    got = [r[0] for r in df.select(whole_days_between(parse_time("e"), parse_time("d"))).collect()]
    assert got == [-1, 0, 2]


def test_parse_time_blank_is_null_and_garbage_fails(spark):
    df = spark.createDataFrame([("",), ("   ",), (None,)], "t string")
    assert [r[0] for r in df.select(parse_time("t")).collect()] == [None, None, None]
    bad = spark.createDataFrame([("2018-13-01 00:00:00",)], "t string")
    try:
        bad.select(parse_time("t")).collect()
    except Exception as exc:
        assert "CANNOT_PARSE_TIMESTAMP" in str(exc) or "parse" in str(exc).lower()
    else:
        raise AssertionError("an unparseable time must fail the job")


def test_haversine_known_distance_and_missing_point(spark):
    df = spark.createDataFrame([(-23.0, -46.0, -22.0, -46.0), (-23.0, -46.0, None, None)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert got == [Decimal("111.19"), None]


def test_flags(spark):
    df = spark.createDataFrame([("2018-01-17 00:00:01", "2018-01-17 00:00:00", 3),
                                ("2018-01-17 00:00:00", "2018-01-17 00:00:00", 4),
                                ("2018-01-17 00:00:00", None, None)], "d string, e string, s long")
    got = df.select(late_flag(parse_time("d"), parse_time("e")), bad_review_flag("s")).collect()
    assert [tuple(r) for r in got] == [(1, 1), (0, 0), (0, None)]


def test_delay_bands_are_right_closed_and_null_is_last(spark):
    vals = [-15.0, -14.99, -7.0, -1.0, -0.5, 0.0, 0.01, 7.0, 15.0, 15.01, None]
    df = spark.createDataFrame([(v,) for v in vals], "d double")
    assert [r[0] for r in df.select(delay_band("d")).collect()] == [1, 2, 2, 3, 4, 4, 5, 5, 6, 7, 7]


def test_count_band_route_decode(spark):
    df = spark.createDataFrame([(1, "SP", "RJ", "boleto"), (2, None, "RJ", "pix"), (None, "MG", "SP", None)],
                               "n long, o string, d string, p string")
    got = df.select(count_band("n"), route_label("o", "d"),
                    decode("p", lookups.PAYMENT_DESCRIPTIONS)).collect()
    assert [tuple(r) for r in got] == [("1", "SP → RJ", "Boleto (bank slip)"), ("2", None, "pix"),
                                       ("3+", "MG → SP", None)]


def test_keyword_segments_first_rule_wins(spark):
    names = ["home_construction", "car_parts", "unknown", None, "Baby_Layette", "computer_peripherals",
             "construction_material", "dry_food"]
    df = spark.createDataFrame([(n,) for n in names], "c string")
    got = [r[0] for r in df.select(keyword_segment("c")).collect()]
    assert got == ["home", "leisure", "other", "other", "baby", "tech", "tools", "food"]


def test_magnitude_labels(spark):
    df = spark.createDataFrame([(0.1,), (-0.2,), (0.4,), (0.9,), (None,)], "v double")
    got = [r[0] for r in df.select(magnitude("v", lookups.CLIFF_CUTS)).collect()]
    assert got == ["negligible", "small", "medium", "large", None]


def test_round_ratio_matches_decimal_half_up_on_random_inputs(spark):
    from decimal import ROUND_HALF_UP, localcontext

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    cases = []

    @settings(max_examples=300, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(st.integers(-10**15, 10**15), st.integers(1, 10**12), st.integers(0, 3))
    def collect(n, d, p):
        cases.append((n, d, p))

    collect()
    df = spark.createDataFrame(cases, "n long, d long, p int")
    exprs = {p: round_ratio(F.col("n"), F.col("d"), p).cast("string") for p in range(4)}
    out = df.select("n", "d", "p", F.when(F.col("p") == 0, exprs[0]).when(F.col("p") == 1, exprs[1])
                    .when(F.col("p") == 2, exprs[2]).otherwise(exprs[3]).alias("r")).collect()
    with localcontext() as ctx:
        ctx.prec = 60
        for r in out:
            want = (Decimal(r["n"]) / Decimal(r["d"])).quantize(Decimal(1).scaleb(-r["p"]),
                                                                rounding=ROUND_HALF_UP)
            assert Decimal(r["r"]) == want, r
