"""Staging: parse raw date texts, round prices to cents, select an interval.

Raw bars carry a ``YYYY-MM-DD`` date text and binary-double prices. Staging
turns an inclusive interval of them into ``report_date`` plus four prices in
exact cents, with close moved ahead of high and low. Any non-NULL date text
that is not a real ISO date fails the job instead of being dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.dates import parse_iso_date
from barsmith.functions.prices import round_cents
from barsmith.schemas import RAW_COLUMNS, STAGED_COLUMNS

DateLike = dt.date | str


def _day(value: DateLike) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def in_interval(day: Column, start: DateLike, end: DateLike) -> Column:
    """Inclusive ``start <= day <= end``; NULL days and reversed bounds never match."""
    return F.coalesce(day.between(_day(start), _day(end)), F.lit(False))


def with_report_date(raw: DataFrame) -> DataFrame:
    return raw.withColumn("_day", parse_iso_date("date"))


def interval_filter(raw: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Raw rows whose date text names a day in ``[start, end]``, columns unchanged."""
    return with_report_date(raw).where(in_interval(F.col("_day"), start, end)).select(*RAW_COLUMNS)


def stage_prices(raw: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Staged rows of the raw bars in ``[start, end]``; repeats are kept."""
    picked = with_report_date(raw).where(in_interval(F.col("_day"), start, end))
    return picked.select(
        F.col("_day").alias("report_date"),
        round_cents("open").alias("open_price"),
        round_cents("close").alias("close_price"),
        round_cents("high").alias("high_price"),
        round_cents("low").alias("low_price"),
        F.col("volume"),
        F.col("ticker"))


def drop_overlap(staged: DataFrame, start: DateLike, end: DateLike,
                 date_column: str = "report_date") -> DataFrame:
    """Staged rows outside ``[start, end]`` on ``date_column``, for every ticker."""
    return staged.where(~in_interval(F.col(date_column), start, end))


def staging_append(staged: DataFrame, raw: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Plain append: rerunning an interval stages its days again."""
    return staged.select(*STAGED_COLUMNS).unionByName(stage_prices(raw, start, end))


def stage_interval(staged: DataFrame, raw: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Replace ``[start, end]`` in the staged table with freshly staged raw rows.

    Idempotent: the interval is removed before it is appended again.
    """
    kept = drop_overlap(staged.select(*STAGED_COLUMNS), start, end)
    return kept.unionByName(stage_prices(raw, start, end))


def parse_trade_date(raw: DataFrame) -> DataFrame:
    """Each distinct non-NULL date text with the day it names; invalid text fails the job."""
    texts = raw.select(F.col("date").alias("date_text")).where(F.col("date_text").isNotNull()).distinct()
    return texts.select("date_text", parse_iso_date("date_text").alias("report_date"))


def round_prices(raw: DataFrame) -> DataFrame:
    """The four raw prices rounded to cents as staging rounds them, one row per raw row."""
    return raw.select("ticker", "date",
                      round_cents("open").alias("open_price"),
                      round_cents("high").alias("high_price"),
                      round_cents("low").alias("low_price"),
                      round_cents("close").alias("close_price"))
