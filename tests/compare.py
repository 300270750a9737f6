"""Helpers to compare a Spark result with a DuckDB statement over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from orderscope.sources.schemas import RAW_TABLES


def data_dir(sf: str) -> str:
    """Folder of one scale, under the root named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every raw table registered as a view under its name."""
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v == v.to_integral() else str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return ("f", round(v, places))
    if isinstance(v, int):
        return ("d", str(decimal.Decimal(v)))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_rows, duck_rows, places: int = 6, rel: float = 1e-9):
    """Multiset equality; floats compared after rounding to ``places``."""
    a = sorted((tuple(_norm(v, places) for v in r) for r in spark_rows), key=repr)
    b = sorted((tuple(_norm(v, places) for v in r) for r in duck_rows), key=repr)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y), f"column counts differ: {x} vs {y}"
        for u, w in zip(x, y):
            if isinstance(u, tuple) and isinstance(w, tuple) and u[0] == "f" and w[0] == "f":
                assert math.isclose(u[1], w[1], rel_tol=rel, abs_tol=10**-places), f"{x} != {y}"
            elif isinstance(u, tuple) and isinstance(w, tuple) and {u[0], w[0]} == {"d", "f"}:
                assert math.isclose(float(u[1]), float(w[1]), rel_tol=rel, abs_tol=10**-places), f"{x} != {y}"
            else:
                assert u == w, f"{x} != {y}"


def assert_matches_sql(df, sql: str, folder: str, places: int = 6, fact=None):
    """Compare a Spark DataFrame with a DuckDB statement over ``folder`` and, if given, the Arrow table ``fact_orders``."""
    con = duck(folder)
    if fact is not None:
        con.register("fact_orders", fact)
    expected = con.execute(sql).fetchall()
    assert_same_rows(rows_of_spark(df), expected, places)
