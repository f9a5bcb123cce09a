"""The quote provider: planning extraction requests and fetching their bars.

The provider's history is a table of daily bars per ticker with a wall-clock
``trade_date`` in the exchange's own time. A request asks for one ticker's
bars with ``range_start <= day < range_end``. Fetching every request at once
is a range join; it is written as an expansion of each request into its days
followed by an equi-join on ``(ticker, day)``, so a busy ticker with many
requests spreads over its days instead of forming one per-ticker product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.dates import day_text
from barsmith.functions.naming import LOOKBACK_DAYS, batch_id, lookback_start
from barsmith.functions.prices import nan_to_null

PROVIDER_COLUMNS = ["trade_date", "open", "high", "low", "close", "volume", "dividends",
                    "stock_splits", "capital_gains"]
CORPORATE_ACTIONS = ["dividends", "stock_splits"]


def request_days(requests: DataFrame, end_inclusive: bool = False) -> DataFrame:
    """Each request expanded to one row per calendar day of its range.

    With ``end_inclusive`` false the range is ``[range_start, range_end)``,
    as a fetch reads it; reversed or empty ranges give no rows.

    A few hundred bytes of requests become thousands of rows, so the requests are dealt to many
    tasks first. Those of one ticker and year stay together, since their days overlap.
    """
    last = F.col("range_end") if end_inclusive else F.date_sub("range_end", 1)
    tasks = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = requests.where(F.col("range_start") <= last).repartition(tasks, "ticker", F.year("range_start"))
    return ranged.select("*", F.explode(F.sequence(F.col("range_start"), last)).alias("day"))


def quote_history_source(requests: DataFrame, provider: DataFrame) -> DataFrame:
    """Provider rows of each request's ticker and range, tagged with the request id."""
    wanted = request_days(requests.select("request_id", "ticker", "range_start", "range_end"))
    bars = provider.select("ticker", *PROVIDER_COLUMNS).withColumn("day", F.to_date("trade_date"))
    # Spark sizes the requests before they are expanded into days. Shuffling both sides
    # first lets adaptive execution see the real sizes before it broadcasts one.
    keys = ["ticker", "day"]
    joined = wanted.repartition(*keys).join(bars.repartition(*keys), keys)
    return joined.select("request_id", "ticker", *PROVIDER_COLUMNS)


def trade_date_texts(provider: DataFrame) -> DataFrame:
    """Each provider row's ticker and timestamp with the ``YYYY-MM-DD`` text of its day.

    The timestamp is already the exchange's wall clock, so no time zone shift
    applies and a midnight bar keeps its own day.
    """
    return provider.select("ticker", "trade_date", day_text("trade_date").alias("date"))


def drop_corporate_actions(provider: DataFrame) -> DataFrame:
    """Provider history without dividends and splits; no price is adjusted for them."""
    return provider.drop(*CORPORATE_ACTIONS)


def normalize_provider_bars(fetched: DataFrame) -> DataFrame:
    """Fetched rows in raw-bar form: day text, prices, volume as double, ticker last.

    Columns are chosen by name, so corporate actions and any extra provider
    column such as ``capital_gains`` are dropped. NaN prices stay NaN here.
    """
    return fetched.select(
        "request_id", day_text("trade_date").alias("date"),
        "open", "high", "low", "close", F.col("volume").cast("double").alias("volume"),
        "ticker")


def extract_request_plan(universe: DataFrame, as_of: dt.date,
                         days: int = LOOKBACK_DAYS) -> DataFrame:
    """One fetch per active ticker: ``[as_of - days, as_of)`` and its batch id."""
    active = universe.where(F.coalesce(F.col("is_active"), F.lit(False)))
    planned = active.select(
        "ticker", lookback_start(F.lit(as_of), days).alias("range_start"),
        F.lit(as_of).alias("range_end"))
    return planned.withColumn("batch_id", batch_id("ticker", "range_start", "range_end"))


def lookback_window(requests: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """The standard range implied by each request's ``as_of`` and whether it was used."""
    start = lookback_start("as_of", days)
    return requests.select(
        "request_id", start.alias("lookback_start"), F.col("as_of").alias("lookback_end"),
        F.coalesce((F.col("range_start") == start) & (F.col("range_end") == F.col("as_of")),
                   F.lit(False)).alias("is_standard"))


def request_batch_ids(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", batch_id("ticker", "range_start", "range_end").alias("batch_id"))


def missing_bars(universe: DataFrame, provider: DataFrame, raw: DataFrame) -> DataFrame:
    """Provider rows, in raw-bar form, of active tickers' trading days that ``raw`` has no row for.

    ``gap_start`` and ``gap_end`` are the ends of the run of successive trading days that are all
    missing. Gaps are found on distinct days, so repeated provider rows are never gathered.
    """
    keys = ["ticker", "date"]
    bars = (provider.join(universe.where("is_active").select("ticker").distinct(), "ticker", "left_semi")
            .withColumn("date", day_text("trade_date")))
    stored = raw.select(*keys).distinct().withColumn("_stored", F.lit(1))
    by_date = Window.partitionBy("ticker").orderBy("date")
    # Days of one gap have the same number of stored days before them.
    days = (bars.select(*keys).distinct().join(stored, keys, "left")
            .withColumn("_before", F.count("_stored").over(by_date)).where("_stored IS NULL"))
    gap = Window.partitionBy("ticker", "_before")
    gaps = days.select(*keys, F.to_date(F.min("date").over(gap)).alias("gap_start"), F.to_date(F.max("date").over(gap)).alias("gap_end"))
    return bars.join(gaps, keys).select(
        "date", *(nan_to_null(c).alias(c) for c in ("open", "high", "low", "close")),
        F.col("volume").cast("double").alias("volume"), "ticker", "gap_start", "gap_end")
