"""Longer views of daily prices: weekly and monthly bars, and phases of a trend.

Both group rows of one ticker that were already brought together for the daily rows or the metrics,
so they add no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.metrics import accepted_daily_rows, ticker_dates


def _value_at(extreme, value: str) -> Column:
    """``value`` on the first or last day that has one; ``extreme`` is ``min_by`` or ``max_by``."""
    return extreme(value, F.when(F.col(value).isNotNull(), F.col("report_date")))


def period_bars(staged: DataFrame) -> DataFrame:
    """One bar per ticker and calendar week or month that has a staged day.

    Weeks run from Monday to Sunday, also across a year's end. The open is the first there is, the
    close the last; NULL prices are skipped but their day counts. Repeated rows count once, and tickers
    with two different rows for a date are left out.
    """
    periods = F.array(*(F.struct(F.lit(p).alias("period"), F.to_date(F.date_trunc(p, F.col("report_date").cast("timestamp_ntz")))
                                 .alias("period_start")) for p in ("week", "month")))
    return (accepted_daily_rows(staged).withColumn("_p", F.explode(periods))
            .groupBy("ticker", F.col("_p.period").alias("period"), F.col("_p.period_start").alias("period_start"))
            .agg(_value_at(F.min_by, "open_price").alias("open_price"), _value_at(F.max_by, "close_price").alias("close_price"),
                 F.max("high_price").alias("high_price"), F.min("low_price").alias("low_price"),
                 F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("trading_days")))


def trend_phases(mart: DataFrame) -> DataFrame:
    """The spans in which a ticker's short average stays above or below its long one.

    Rows with equal or missing averages continue the state before them, and those before a ticker's
    first clear state belong to no phase. A ticker's phases alternate and follow each other without a gap in its rows.
    """
    short, long = F.col("close_price__avg_prev20days"), F.col("close_price__avg_prev50days")
    by_date = ticker_dates()
    state = F.when(short > long, "up").when(short < long, "down")
    rows = mart.withColumn("direction", F.last(state, ignorenulls=True).over(by_date.rowsBetween(Window.unboundedPreceding, 0)))
    turned = ~F.col("direction").eqNullSafe(F.lag("direction").over(by_date))
    rows = (rows.where("direction IS NOT NULL").withColumn("_turned", turned.cast("int"))
            .withColumn("phase_no", F.sum("_turned").over(by_date.rowsBetween(Window.unboundedPreceding, 0)).cast("int")))
    return rows.groupBy("ticker", "phase_no").agg(
        F.first("direction").alias("direction"), F.min("report_date").alias("start_date"), F.max("report_date").alias("end_date"),
        F.count(F.lit(1)).alias("trading_days"), F.min_by("close_price", "report_date").alias("start_close"),
        F.max_by("close_price", "report_date").alias("end_close"))
