"""How tickers move beside each other: an index for every exchange, and each ticker's closest peers.

Both start from daily changes, which need one window per ticker after a day's rows were collapsed to one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.dates import parse_iso_date
from barsmith.operators.metrics import ticker_dates


def daily_changes(raw: DataFrame) -> DataFrame:
    """``(ticker, report_date, close, change)`` for each day on which a ticker's raw rows agree on one finite close.

    The change is relative to the ticker's previous close; NULL on its first day or after a close that is not above 0.
    """
    finite = ~F.isnan("close") & (F.abs("close") != F.lit(float("inf")))
    # All rows reach the grouping, so that an invalid date fails the job also where the close is missing.
    closes = (raw.select("ticker", parse_iso_date("date").alias("report_date"), F.when(finite, F.col("close")).alias("close"))
              .where("report_date IS NOT NULL").groupBy("ticker", "report_date")
              .agg(F.min("close").alias("close"), F.max("close").alias("_highest")).where("close = _highest").drop("_highest"))
    before = F.lag("close").over(ticker_dates())
    return closes.withColumn("change", F.when(before > 0, F.col("close") / before - 1))


def exchange_index(raw: DataFrame, universe: DataFrame) -> DataFrame:
    """Per exchange and day: the tickers with a close, how many rose and fell, their mean change and an index from 100.

    All tickers weigh the same. Tickers without a known exchange form a group of their own, with NULL.
    Days are summed up before the running product, so its window holds one row per day.
    """
    change = F.col("change")
    exchanges = universe.groupBy("ticker").agg(F.min("exchange").alias("exchange"))
    days = (daily_changes(raw).join(exchanges, "ticker", "left").groupBy("exchange", "report_date")
            .agg(F.count(F.lit(1)).alias("tickers"), F.count_if(change > 0).alias("advancing"),
                 F.count_if(change < 0).alias("declining"), F.avg(change).alias("mean_change")))
    so_far = Window.partitionBy("exchange").orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    growth = F.product(1 + F.coalesce("mean_change", F.lit(0.0))).over(so_far)
    return days.withColumn("index_level", 100 * growth)


def correlations(left: list[tuple], right: list[tuple], min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson's correlation of each series of ``left`` with each of ``right`` over their shared days, and the number of those.

    A series is ``(days, changes)`` with ascending days. NaN stands for pairs that share fewer than ``min_days`` days or of
    which one does not vary on them.
    """
    calendar = np.unique(np.concatenate([days for days, _ in (*left, *right)]))

    def matrices(series: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        values, held = np.zeros((2, len(series), len(calendar)))
        for i, (days, changes) in enumerate(series):
            at = np.searchsorted(calendar, days)
            values[i, at], held[i, at] = changes - np.median(changes), 1
        return values, held

    x, in_x = matrices(left)
    y, in_y = (x, in_x) if right is left else matrices(right)
    n = in_x @ in_y.T
    sum_x, sum_y = x @ in_y.T, in_x @ y.T
    square_x, square_y = n * (x**2 @ in_y.T), n * (in_x @ (y**2).T)
    spread_x, spread_y = square_x - sum_x**2, square_y - sum_y**2
    enough = n >= max(min_days, 2)
    with np.errstate(divide="ignore", invalid="ignore"):
        r = np.where(enough, (n * (x @ y.T) - sum_x * sum_y) / np.sqrt(spread_x * spread_y), np.nan)
    # Where little is left of the squares, sums are too coarse, and the pair is computed from its own values.
    for i, j in np.argwhere(enough & ((spread_x <= 1e-6 * square_x) | (spread_y <= 1e-6 * square_y))):
        (days_x, own_x), (days_y, own_y) = left[i], right[j]
        u, v = own_x[np.isin(days_x, days_y)], own_y[np.isin(days_y, days_x)]
        r[i, j] = np.corrcoef(u, v)[0, 1] if np.ptp(u) and np.ptp(v) else np.nan
    return np.clip(r, -1, 1), n.astype(np.int64)


def price_peers(raw: DataFrame, k: int = 10, min_days: int = 60, block: int = 512) -> DataFrame:
    """For each ticker the ``k`` others whose daily changes correlate most with its own, over at least ``min_days`` shared days.

    Equal correlations, rounded to 6 places, rank by ticker. All pairs are compared: tickers fall into blocks of about ``block``,
    and a task multiplies the matrices of two blocks and keeps each ticker's best peers, so no table of all pairs arises.
    """
    blocks = -(-raw.select("ticker").distinct().count() // block) or 1
    series = (daily_changes(raw).where("change IS NOT NULL").groupBy("ticker")
              .agg(F.sort_array(F.collect_list(F.struct(F.unix_date("report_date").alias("day"), "change"))).alias("s"),
                   F.min("change").alias("lowest"), F.max("change").alias("highest"))
              .where((F.size("s") >= min_days) & (F.col("lowest") < F.col("highest")))
              .select("ticker", F.col("s.day").alias("days"), F.col("s.change").alias("changes"),
                      F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int").alias("own")))
    copies = (series.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
              .withColumns({"lo": F.least("own", "other"), "hi": F.greatest("own", "other")}).drop("other"))

    def best(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ticker")
        sides = [rows[rows["own"] == rows[end]] for end in ("lo", "hi")]
        names = [side["ticker"].to_numpy() for side in sides]
        series = [list(zip(side["days"], side["changes"])) for side in sides]
        same = rows["lo"].iloc[0] == rows["hi"].iloc[0]
        found = []
        if all(series):
            r, n = correlations(series[0], series[0] if same else series[1], min_days)
            r = np.round(r, 6) + 0.0
            if same:
                np.fill_diagonal(r, np.nan)
            for own, peers, r, n in [(*names, r, n), (*names[::-1], r.T, n.T)][:1 if same else 2]:
                top = np.argsort(-r, axis=1, kind="stable")[:, :k]  # NaN comes last
                i, j = np.repeat(np.arange(len(own)), top.shape[1]), top.ravel()
                found.append(pd.DataFrame({"ticker": own[i], "peer": peers[j], "correlation": r[i, j], "shared_days": n[i, j]}))
        return pd.concat(found).dropna(subset="correlation") if found else pd.DataFrame(columns=["ticker", "peer", "correlation", "shared_days"])

    pairs = copies.groupBy("lo", "hi").applyInPandas(best, "ticker string, peer string, correlation double, shared_days bigint")
    place = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("correlation"), "peer"))
    return pairs.withColumn("rank", place).where(F.col("rank") <= k).select("ticker", "rank", "peer", "correlation", "shared_days")
