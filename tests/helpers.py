"""Comparing Spark results with DuckDB results and with plain Python rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.plans import jobs
from barsmith.plans.store import TableStore
from barsmith.session import scratch_folder

TABLES = ["exchanges", "ticker_universe", "provider_history", "extract_requests", "landed_lines",
          "raw_bars", "staged_prices", "closing_report"]


def store_of(raw: DataFrame) -> TableStore:
    """A new store that holds ``raw`` as its raw table."""
    store = TableStore(raw.sparkSession, scratch_folder(raw.sparkSession, "store"))
    store.publish("raw", raw.withColumn("apply_order", F.lit(None).cast("decimal(38,0)")), jobs.month_of_text())
    return store


def replayed(raw: DataFrame, requests: DataFrame, lines: DataFrame) -> DataFrame:
    """``raw`` after one replay of all landed ``lines``."""
    return jobs.raw_range_replace(store_of(raw), requests, lines)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9 - int(math.floor(math.log10(abs(v)))) if v else 0) if v else 0.0
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(_norm(v))) for v in row)


def same_values(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=1e-12, abs_tol=1e-12)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} != {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_key)
        expected = sorted(expected, key=_key)
    for i, (x, y) in enumerate(zip(actual, expected)):
        assert len(x) == len(y), f"row {i} widths differ: {x} vs {y}"
        for a, b in zip(x, y):
            assert same_values(a, b), f"row {i} differs:\n  spark:  {x}\n  oracle: {y}"
