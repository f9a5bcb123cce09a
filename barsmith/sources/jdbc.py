"""Loading tables into a relational database and reading them back by date slices.

Writes use Spark's JDBC sink with batched inserts, one connection per task.
Reads split a date range into slices, one ``WHERE`` predicate and one task
each, so a large table is read in parallel and each slice's filter runs in
the database.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


def month_slices(start: dt.date, end: dt.date) -> list[tuple[dt.date, dt.date]]:
    """Half-open month slices ``[lo, hi)`` covering ``[start, end]``; empty when reversed."""
    out = []
    lo = start
    while lo <= end:
        nxt = dt.date(lo.year + (lo.month == 12), lo.month % 12 + 1, 1)
        out.append((lo, min(nxt, end + dt.timedelta(days=1))))
        lo = nxt
    return out


def slice_predicates(date_column: str, start: dt.date, end: dt.date) -> list[str]:
    """One predicate per month slice of ``[start, end]`` on ``date_column``."""
    return [f"{date_column} >= DATE '{lo.isoformat()}' AND {date_column} < DATE '{hi.isoformat()}'"
            for lo, hi in month_slices(start, end)]


def write_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                mode: str = "overwrite", batch_size: int = 10000) -> None:
    """Load ``df`` into ``table``; each task inserts its rows in batches."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)


def read_by_date_slices(spark: SparkSession, url: str, table: str, date_column: str,
                        start: dt.date, end: dt.date, properties: dict | None = None) -> DataFrame:
    """Rows of ``table`` with ``date_column`` in ``[start, end]``, read one month per task."""
    return spark.read.jdbc(url, table, predicates=slice_predicates(date_column, start, end),
                           properties=dict(properties or {}))
