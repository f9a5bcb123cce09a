"""Closing metrics over staged prices: positions, day-over-day change, trailing means.

Every operator here reads a staged table (``report_date, open_price,
close_price, high_price, low_price, volume, ticker``) and works on one long
DataFrame keyed by ``(ticker, report_date)``.

Plan shape. Staged rows are first collapsed to one row per
``(ticker, report_date)`` by a hash aggregate that combines copies map-side,
so a run staged twice, or any hot key made of repeated rows, shrinks before it
is shuffled. The windows then hash-partition by ticker once; the rejection
flag, the row position, the lag and both trailing frames share that exchange
and one sort. After the collapse a ticker holds at most one row per calendar
day, so a window partition is bounded by the length of the calendar span
(about 250 rows per year of history), not by the size of the data.

"Days" are row positions: calendar gaps do not count, and a row with a NULL
close keeps its position. The averages named for 20 and 51 days cover the
previous 21 and 51 rows and exclude the current row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.schemas import AVERAGE, DELTA, METRIC_COLUMNS

SHORT_WIDTH = 21
LONG_WIDTH = 51

_VALUE_COLUMNS = ["open_price", "close_price", "high_price", "low_price", "volume"]



def ticker_dates():
    """Rows of one ticker in report-date order: the window every metric uses."""
    return Window.partitionBy("ticker").orderBy("report_date")


def _by_date():
    return ticker_dates()


def _whole_ticker():
    return _by_date().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def daily_rows(staged: DataFrame) -> DataFrame:
    """One row per ``(ticker, report_date)`` with its copy count and a conflict flag.

    A date conflicts when its rows are not all equal. For every value column
    the rows agree exactly when the column is NULL everywhere, or non-NULL
    everywhere with equal minimum and maximum; all rows are equal exactly when
    every column agrees. Only fixed-width aggregates are used, so the
    aggregation is a partial and final hash aggregate.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in _VALUE_COLUMNS:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"),
                 F.count(c).alias(f"_n_{c}")]
    grouped = staged.groupBy("ticker", "report_date").agg(*aggs)
    agrees = [(F.col(f"_n_{c}") == 0)
              | ((F.col(f"_n_{c}") == F.col("rows")) & (F.col(f"_min_{c}") == F.col(f"_max_{c}")))
              for c in _VALUE_COLUMNS]
    uniform = agrees[0]
    for a in agrees[1:]:
        uniform = uniform & a
    return grouped.select(
        "ticker", "report_date",
        *[F.col(f"_min_{c}").alias(c) for c in _VALUE_COLUMNS],
        "rows", (~uniform).alias("conflict"))


def staged_duplicate_dates(staged: DataFrame) -> DataFrame:
    """Staged ``(ticker, report_date)`` pairs held by more than one row.

    ``rows`` counts the rows and ``distinct_rows`` the distinct rows over all
    seven columns, NULL equal to NULL. More than one distinct row is a
    conflict, which makes the metrics reject the ticker; one distinct row
    means an interval was staged twice.
    """
    distinct = (staged.groupBy(*staged.columns).agg(F.count(F.lit(1)).alias("copies")))
    return (distinct.groupBy("ticker", "report_date")
            .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("rows") > 1)
            .select("ticker", "report_date", F.col("rows").cast("bigint"),
                    F.col("distinct_rows").cast("bigint")))


def rejected_dates(staged: DataFrame) -> DataFrame:
    """Tickers the metrics reject, with each date on which their rows disagree."""
    return (daily_rows(staged).where("conflict")
            .select("ticker", "report_date", F.col("rows").cast("bigint")))


def accepted_daily_rows(staged: DataFrame) -> DataFrame:
    """Distinct daily rows of the tickers that have no conflicting date.

    The ticker-wide flag is a window over the same partitioning and ordering
    as the metric windows, so it adds no exchange and no sort.
    """
    flagged = daily_rows(staged).withColumn(
        "_rejected", F.max(F.col("conflict").cast("int")).over(_whole_ticker()))
    return flagged.where(F.col("_rejected") == 0).drop("_rejected", "conflict", "rows")


def date_index() -> Column:
    """Position of the row within its ticker, from 1, by report date."""
    return F.row_number().over(_by_date())


def dod_delta(close: str = "close_price") -> Column:
    """Close minus the previous row's close; NULL when either is NULL or at position 1."""
    return (F.col(close) - F.lag(close, 1).over(_by_date())).cast(DELTA)


def trailing_sum_count(width: int, close: str = "close_price") -> tuple[Column, Column]:
    """Sum and count of the previous ``width`` closes, as differences of exact running totals.

    A running total takes one addition for each row, a sliding frame would take ``width``.
    """
    so_far, passed = (_by_date().rowsBetween(Window.unboundedPreceding, -n) for n in (1, width + 1))
    total = F.sum(close).over(so_far) - F.coalesce(F.sum(close).over(passed), F.lit(0))
    return total, F.count(close).over(so_far) - F.count(close).over(passed)


def exact_mean(total: Column, count: Column) -> Column:
    """``total / count`` rounded half up to 18 places; NULL when ``count`` is 0.

    The divisor is cast to ``decimal(15,0)`` so that Spark's decimal division
    yields scale 18 directly, with a single half-up rounding.
    """
    divisor = F.nullif(count, F.lit(0)).cast("decimal(15,0)")
    return (total.cast("decimal(22,2)") / divisor).cast(AVERAGE)


def double_mean(total: Column, count: Column) -> Column:
    return total.cast("double") / F.nullif(count, F.lit(0)).cast("double")


def trailing_mean(width: int, close: str = "close_price", as_double: bool = False) -> Column:
    """Mean of the non-NULL closes over the previous ``width`` rows, current row excluded."""
    if width < 1:
        raise ValueError("width must be a positive number of rows")
    total, count = trailing_sum_count(width, close)
    return double_mean(total, count) if as_double else exact_mean(total, count)


def trading_day_index(staged: DataFrame) -> DataFrame:
    return accepted_daily_rows(staged).select(
        "ticker", "report_date", "close_price", date_index().alias("date_index"))


def close_dod_delta(staged: DataFrame) -> DataFrame:
    return accepted_daily_rows(staged).select(
        "ticker", "report_date", dod_delta().alias("close_price__dod_delta"))


def trailing_close_average(staged: DataFrame, width: int = SHORT_WIDTH,
                           name: str = "avg_prev_close") -> DataFrame:
    return accepted_daily_rows(staged).select(
        "ticker", "report_date", trailing_mean(width).alias(name))


def closing_metrics(staged: DataFrame, short_width: int = SHORT_WIDTH,
                    long_width: int = LONG_WIDTH, as_double: bool = False) -> DataFrame:
    """The mart: close, day-over-day change and the two trailing means per ticker and day.

    Tickers with two different staged rows for one date are left out; list
    them with :func:`rejected_dates`. Exact copies count once. With
    ``as_double`` the means are ``sum / count`` in double precision.
    """
    return accepted_daily_rows(staged).select(
        "ticker", "report_date", "close_price",
        dod_delta().alias("close_price__dod_delta"),
        trailing_mean(short_width, as_double=as_double).alias("close_price__avg_prev20days"),
        trailing_mean(long_width, as_double=as_double).alias("close_price__avg_prev50days"))


def mart(metrics: DataFrame) -> DataFrame:
    """The published mart exposes the metric columns unchanged."""
    return metrics.select(*METRIC_COLUMNS)


def union_tickers(frames: list[DataFrame]) -> DataFrame:
    """Concatenate per-ticker results, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Relational forms: the self-joins the windows replace. They pair rows by
# position with equi-joins on (ticker, position), so a band of width W costs
# W rows per current row and never a per-ticker cross product.

def _indexed(staged: DataFrame) -> DataFrame:
    return accepted_daily_rows(staged).select(
        "ticker", "report_date", "close_price", date_index().alias("date_index"))


def previous_row_join(staged: DataFrame) -> DataFrame:
    """Each row with its ticker's previous trading row; the first row has no partner."""
    cur = _indexed(staged)
    prev = cur.select(F.col("ticker").alias("_pt"), (F.col("date_index") + 1).alias("_pi"),
                      F.col("report_date").alias("prev_report_date"),
                      F.col("close_price").alias("prev_close_price"))
    joined = cur.join(prev, (cur.ticker == prev._pt) & (cur.date_index == prev._pi), "left")
    return joined.select("ticker", "report_date", "date_index", "close_price",
                         "prev_report_date", "prev_close_price")


def band_join(staged: DataFrame, width: int) -> DataFrame:
    """Each row paired with each of its ticker's previous ``width`` rows.

    A row at position 1 gives one row with NULL band columns. The band
    positions are generated per row and matched by an equi-join, so the output
    holds exactly ``1 + sum(min(i - 1, width))`` rows per ticker.
    """
    if width < 1:
        raise ValueError("width must be a positive number of rows")
    cur = _indexed(staged)
    wanted = cur.select(
        "ticker", "report_date", "date_index",
        F.explode_outer(F.when(F.col("date_index") > 1, F.sequence(
            F.greatest(F.lit(1), F.col("date_index") - width), F.col("date_index") - 1)))
        .alias("_band"))
    band = cur.select(F.col("ticker").alias("_bt"), F.col("date_index").alias("band_date_index"),
                      F.col("report_date").alias("band_report_date"),
                      F.col("close_price").alias("band_close_price"))
    joined = wanted.join(band, (wanted.ticker == band._bt) & (wanted._band == band.band_date_index),
                         "left")
    return joined.select("ticker", "report_date", "date_index", "band_date_index",
                         "band_report_date", "band_close_price")


def grouped_band_average(staged: DataFrame, short_width: int = SHORT_WIDTH,
                         long_width: int = LONG_WIDTH) -> DataFrame:
    """Metrics as the three left self-joins plus ``group by`` give them on appended staging.

    Exact repeated rows are kept and each takes its own position. For a row
    the joins form every combination of its previous-row partner, its short
    band and its long band, a missing partner counting as one empty row. So
    within one row each short-band close is repeated once per long-band row
    and the reverse. The joined rows of a group
    ``(ticker, report_date, close_price, close_price__dod_delta)`` therefore
    sum to ``sum(short_sum * long_rows) / sum(short_count * long_rows)`` and
    likewise for the long band, which this computes from window sums without
    materialising the product. Tickers with conflicting dates are left out.
    """
    daily = daily_rows(staged).withColumn("_rejected", F.max("conflict").over(Window.partitionBy("ticker")))
    # After long_width copies of a row, all further ones see the same bands, so one stands for them.
    kept = F.least("rows", F.lit(long_width + 1)).cast("int")
    flagged = daily.where(~F.col("_rejected")).withColumn("_copy", F.explode(F.sequence(F.lit(1), kept)))
    times = F.when(F.col("_copy") > long_width, F.col("rows") - long_width).otherwise(1)
    w = Window.partitionBy("ticker").orderBy("report_date", "_copy")
    pos = F.row_number().over(w)
    s_sum, s_cnt = (F.sum("close_price").over(w.rowsBetween(-short_width, -1)),
                    F.count("close_price").over(w.rowsBetween(-short_width, -1)))
    l_sum, l_cnt = (F.sum("close_price").over(w.rowsBetween(-long_width, -1)),
                    F.count("close_price").over(w.rowsBetween(-long_width, -1)))
    rows = flagged.select(
        "ticker", "report_date", "close_price",
        (F.col("close_price") - F.lag("close_price", 1).over(w)).cast(DELTA)
        .alias("close_price__dod_delta"),
        pos.alias("_i"), times.alias("_times"), s_sum.alias("_ss"), s_cnt.alias("_sc"), l_sum.alias("_ls"),
        l_cnt.alias("_lc"))
    short_rows = F.greatest(F.lit(1), F.least(F.col("_i") - 1, F.lit(short_width)))
    long_rows = F.greatest(F.lit(1), F.least(F.col("_i") - 1, F.lit(long_width)))
    weighted = rows.select(
        "ticker", "report_date", "close_price", "close_price__dod_delta",
        (F.col("_ss") * long_rows * F.col("_times")).alias("_sn"), (F.col("_sc") * long_rows * F.col("_times")).alias("_sd"),
        (F.col("_ls") * short_rows * F.col("_times")).alias("_ln"), (F.col("_lc") * short_rows * F.col("_times")).alias("_ld"))
    grouped = weighted.groupBy("ticker", "report_date", "close_price", "close_price__dod_delta").agg(
        F.sum("_sn").alias("_sn"), F.sum("_sd").alias("_sd"),
        F.sum("_ln").alias("_ln"), F.sum("_ld").alias("_ld"))
    return grouped.select(
        "ticker", "report_date", "close_price", "close_price__dod_delta",
        exact_mean(F.col("_sn"), F.col("_sd")).alias("close_price__avg_prev20days"),
        exact_mean(F.col("_ln"), F.col("_ld")).alias("close_price__avg_prev50days"))
