"""Runnable queries: each reads the market tables from a folder and returns a DataFrame.

Every function takes ``(spark, folder)``, where ``folder`` holds the tables
as ``<name>.parquet``, and runs one operator or job over the whole tables
with its documented default parameters. Jobs that persist tables write them
under a fresh folder inside the session's checkpoint folder and return what
they published.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import markets, metrics, periods, report, revisions, staging
from barsmith.sources import landing, provider
from barsmith.sources.tables import read_table, table_path

DEFAULT_START = dt.date(2024, 1, 1)
DEFAULT_END = dt.date(2024, 6, 30)
REPORT_LO = dt.date(2023, 1, 1)
REPORT_HI = dt.date(2024, 6, 30)
DEFAULT_AS_OF = dt.date(2026, 12, 31)
HISTORY_START = dt.date(2016, 1, 1)
HISTORY_END = dt.date(2026, 12, 31)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# Metrics over staged prices.

def closing_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.closing_metrics(_t(spark, folder, "staged_prices"))


def closing_metrics_double(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.closing_metrics(_t(spark, folder, "staged_prices"), as_double=True)


def trading_day_index(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.trading_day_index(_t(spark, folder, "staged_prices"))


def close_dod_delta(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.close_dod_delta(_t(spark, folder, "staged_prices"))


def close_avg_prev20(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.trailing_close_average(_t(spark, folder, "staged_prices"), metrics.SHORT_WIDTH,
                                          "close_price__avg_prev20days")


def close_avg_prev50(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.trailing_close_average(_t(spark, folder, "staged_prices"), metrics.LONG_WIDTH,
                                          "close_price__avg_prev50days")


def trailing_close_average(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.trailing_close_average(_t(spark, folder, "staged_prices"))


def previous_row_join(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.previous_row_join(_t(spark, folder, "staged_prices"))


def band_join_short(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.band_join(_t(spark, folder, "staged_prices"), metrics.SHORT_WIDTH)


def band_join_long(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.band_join(_t(spark, folder, "staged_prices"), metrics.LONG_WIDTH)


def grouped_band_average(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.grouped_band_average(_t(spark, folder, "staged_prices"))


def rejected_tickers(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.rejected_dates(_t(spark, folder, "staged_prices"))


def staged_duplicate_dates(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.staged_duplicate_dates(_t(spark, folder, "staged_prices"))


def period_bars(spark: SparkSession, folder: str) -> DataFrame:
    return periods.period_bars(_t(spark, folder, "staged_prices"))


def trend_phases(spark: SparkSession, folder: str) -> DataFrame:
    return periods.trend_phases(metrics.closing_metrics(_t(spark, folder, "staged_prices")))


# Publishing.

def report_audit(spark: SparkSession, folder: str) -> DataFrame:
    mart = metrics.closing_metrics(_t(spark, folder, "staged_prices"))
    return report.report_audit(_t(spark, folder, "closing_report"), mart, REPORT_LO, REPORT_HI)


def report_interval_filter(spark: SparkSession, folder: str) -> DataFrame:
    mart = metrics.closing_metrics(_t(spark, folder, "staged_prices"))
    return report.report_interval_filter(mart, REPORT_LO, REPORT_HI)


def report_sort(spark: SparkSession, folder: str) -> DataFrame:
    return report.report_sort(metrics.closing_metrics(_t(spark, folder, "staged_prices")))


def mart_extract(spark: SparkSession, folder: str) -> DataFrame:
    mart = metrics.closing_metrics(_t(spark, folder, "staged_prices"))
    return report.mart_extract(mart, REPORT_LO, REPORT_HI)


def report_range_clear(spark: SparkSession, folder: str) -> DataFrame:
    from barsmith.plans import jobs

    store = _store(spark, folder, "report-range-clear")
    return jobs.report_range_clear(store, REPORT_LO.isoformat(), REPORT_HI.isoformat())


# Staging.

def interval_filter(spark: SparkSession, folder: str) -> DataFrame:
    return staging.interval_filter(_t(spark, folder, "raw_bars"), DEFAULT_START, DEFAULT_END)


def stage_prices(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_prices(_t(spark, folder, "raw_bars"), DEFAULT_START, DEFAULT_END)


def parse_trade_date(spark: SparkSession, folder: str) -> DataFrame:
    return staging.parse_trade_date(_t(spark, folder, "raw_bars"))


def round_prices(spark: SparkSession, folder: str) -> DataFrame:
    return staging.round_prices(_t(spark, folder, "raw_bars"))


def drop_overlap(spark: SparkSession, folder: str) -> DataFrame:
    from barsmith.plans import jobs
    from barsmith.schemas import STAGED_COLUMNS

    store = _store(spark, folder, "drop-overlap")
    return jobs.drop_overlap(store, DEFAULT_START, DEFAULT_END).select(*STAGED_COLUMNS)


# Landing and raw ranges.

def landing_csv_read(spark: SparkSession, folder: str) -> DataFrame:
    return landing.landing_csv_read(_t(spark, folder, "landed_lines"))


def landing_batch_validation(spark: SparkSession, folder: str) -> DataFrame:
    return landing.landing_batch_validation(_t(spark, folder, "landed_lines"),
                                            _t(spark, folder, "extract_requests"))


def raw_range_delete(spark: SparkSession, folder: str) -> DataFrame:
    from barsmith.plans import jobs

    store = _store(spark, folder, "raw-range-delete")
    return jobs.raw_range_delete(store, _t(spark, folder, "extract_requests"))


def batch_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    from barsmith.plans import jobs
    from barsmith.session import scratch_folder

    root = scratch_folder(spark, "batch-snapshot")
    jobs.write_batch_snapshots(_t(spark, folder, "extract_requests"), _t(spark, folder, "landed_lines"), root)
    return jobs.read_batch_snapshots(spark, root)


def bar_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return revisions.bar_revisions(_t(spark, folder, "extract_requests"), _t(spark, folder, "landed_lines"))


def mart_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return revisions.mart_revisions(bar_revisions(spark, folder))


def exchange_index(spark: SparkSession, folder: str) -> DataFrame:
    return markets.exchange_index(_t(spark, folder, "raw_bars"), _t(spark, folder, "ticker_universe"))


def price_peers(spark: SparkSession, folder: str) -> DataFrame:
    return markets.price_peers(_t(spark, folder, "raw_bars"))


def refetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    return revisions.refetch_plan(_t(spark, folder, "extract_requests"), _t(spark, folder, "landed_lines"))


# Provider and requests.

def quote_history_source(spark: SparkSession, folder: str) -> DataFrame:
    return provider.quote_history_source(_t(spark, folder, "extract_requests"),
                                         _t(spark, folder, "provider_history"))


def normalize_provider_bars(spark: SparkSession, folder: str) -> DataFrame:
    return provider.normalize_provider_bars(quote_history_source(spark, folder))


def format_trade_date(spark: SparkSession, folder: str) -> DataFrame:
    return provider.trade_date_texts(_t(spark, folder, "provider_history"))


def landing_rejections(spark: SparkSession, folder: str) -> DataFrame:
    return landing.rejected_files(_t(spark, folder, "landed_lines"))


def drop_corporate_actions(spark: SparkSession, folder: str) -> DataFrame:
    return provider.drop_corporate_actions(_t(spark, folder, "provider_history"))


def extract_request_plan(spark: SparkSession, folder: str) -> DataFrame:
    return provider.extract_request_plan(_t(spark, folder, "ticker_universe"), DEFAULT_AS_OF)


def lookback_window(spark: SparkSession, folder: str) -> DataFrame:
    return provider.lookback_window(_t(spark, folder, "extract_requests"))


def batch_id(spark: SparkSession, folder: str) -> DataFrame:
    return provider.request_batch_ids(_t(spark, folder, "extract_requests"))


def landing_csv_write(spark: SparkSession, folder: str) -> DataFrame:
    from barsmith.plans import jobs
    from barsmith.session import scratch_folder
    from barsmith.sources.batch_files import read_batch_lines

    requests = _t(spark, folder, "extract_requests")
    root = scratch_folder(spark, "landing-files")
    jobs.write_landing_files(landing.landing_files(requests, normalize_provider_bars(spark, folder)), root)
    return read_batch_lines(spark, f"{root}/files")


# Jobs: each runs against a fresh table store seeded with the folder's tables.

def _store(spark: SparkSession, folder: str, label: str):
    from barsmith.plans.jobs import RAW_STORED
    from barsmith.plans.store import TableStore
    from barsmith.session import scratch_folder
    from barsmith.sources.tables import table_path

    store = TableStore(spark, scratch_folder(spark, label))
    store.attach("raw", table_path(folder, "raw_bars"), RAW_STORED)
    store.attach("staged", table_path(folder, "staged_prices"))
    store.attach("report", table_path(folder, "closing_report"))
    return store


def stage_interval(spark: SparkSession, folder: str) -> DataFrame:
    from barsmith.plans import jobs
    from barsmith.schemas import STAGED_COLUMNS

    store = _store(spark, folder, "stage-interval")
    return jobs.stage_interval(store, DEFAULT_START, DEFAULT_END).select(*STAGED_COLUMNS)


def staging_append(spark: SparkSession, folder: str) -> DataFrame:
    from barsmith.plans import jobs
    from barsmith.schemas import STAGED_COLUMNS

    store = _store(spark, folder, "staging-append")
    return jobs.staging_append(store, DEFAULT_START, DEFAULT_END).select(*STAGED_COLUMNS)


def build_mart(spark: SparkSession, folder: str) -> DataFrame:
    from barsmith.plans import jobs

    store = _store(spark, folder, "build-mart")
    return jobs.build_mart(store, DEFAULT_START, DEFAULT_END)


def interval_backfill(spark: SparkSession, folder: str) -> DataFrame:
    from barsmith.plans import jobs

    store = _store(spark, folder, "interval-backfill")
    jobs.split_staged(store)
    jobs.rebuild_mart(store)
    return jobs.interval_backfill(store, DEFAULT_START, DEFAULT_END)


def raw_append(spark: SparkSession, folder: str) -> DataFrame:
    from barsmith.plans import jobs

    store = _store(spark, folder, "raw-append")
    return jobs.raw_append(store, _t(spark, folder, "landed_lines"))


def raw_gap_repair(spark: SparkSession, folder: str) -> DataFrame:
    from barsmith.plans import jobs

    store = _store(spark, folder, "raw-gap-repair")
    return jobs.raw_gap_repair(store, _t(spark, folder, "ticker_universe"), _t(spark, folder, "provider_history"))


def raw_range_replace(spark: SparkSession, folder: str) -> DataFrame:
    from barsmith.plans import jobs

    store = _store(spark, folder, "raw-range-replace")
    return jobs.raw_range_replace(store, _t(spark, folder, "extract_requests"),
                                  _t(spark, folder, "landed_lines"))


def rebuild_from_landing(spark: SparkSession, folder: str) -> DataFrame:
    from barsmith.plans import jobs

    store = _store(spark, folder, "rebuild-from-landing")
    return jobs.rebuild_from_landing(store, _t(spark, folder, "extract_requests"),
                                     _t(spark, folder, "landed_lines"), HISTORY_START, HISTORY_END)


def ingest_quotes(spark: SparkSession, folder: str) -> DataFrame:
    from barsmith.plans import jobs

    store = _store(spark, folder, "ingest-quotes")
    return jobs.ingest_quotes(store, _t(spark, folder, "ticker_universe"),
                              _t(spark, folder, "provider_history"), DEFAULT_AS_OF,
                              landing_root=f"{store.root}/landing")


def report_write(spark: SparkSession, folder: str) -> DataFrame:
    from barsmith.plans import jobs

    store = _store(spark, folder, "report-write")
    jobs.rebuild_mart(store)
    return jobs.report_write(store, REPORT_LO, REPORT_HI, f"{store.root}/report-files")


def report_refresh(spark: SparkSession, folder: str) -> DataFrame:
    from barsmith.plans import jobs

    store = _store(spark, folder, "report-refresh")
    jobs.rebuild_mart(store)
    return jobs.report_refresh(store, REPORT_LO.isoformat(), REPORT_HI.isoformat())


DAILY_RUN_DAY = dt.date(2026, 6, 30)
CATCH_UP_FIRST = dt.date(2026, 6, 22)
CATCH_UP_LAST = dt.date(2026, 6, 30)


def daily_run(spark: SparkSession, folder: str) -> DataFrame:
    from barsmith.plans import jobs

    store = _store(spark, folder, "daily-run")
    return jobs.daily_run(store, _t(spark, folder, "ticker_universe"),
                          _t(spark, folder, "provider_history"), DAILY_RUN_DAY,
                          landing_root=f"{store.root}/landing")


def scheduled_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    from barsmith.plans import jobs

    store = _store(spark, folder, "catch-up")
    return jobs.scheduled_catch_up(store, _t(spark, folder, "ticker_universe"),
                                   _t(spark, folder, "provider_history"), CATCH_UP_FIRST,
                                   CATCH_UP_LAST, landing_root=f"{store.root}/landing")


def _streamed(folder: str, name: str) -> str:
    """The table's path as a pattern that only it matches, so that it may be one file or a folder of them."""
    path = table_path(folder, name)
    return f"{path[:-1]}[{path[-1]}]"


def landing_stream_refresh(spark: SparkSession, folder: str) -> DataFrame:
    from barsmith.streaming.landing_stream import landing_stream_refresh as run_stream

    store = _store(spark, folder, "landing-stream")
    return run_stream(spark, store, _t(spark, folder, "extract_requests"), _streamed(folder, "landed_lines"),
                      f"{store.root}/_stream_checkpoint")


def landing_stream_mart(spark: SparkSession, folder: str) -> DataFrame:
    from barsmith.streaming.landing_stream import landing_stream_mart as run_stream

    store = _store(spark, folder, "landing-stream-mart")
    return run_stream(spark, store, _t(spark, folder, "extract_requests"), _streamed(folder, "landed_lines"),
                      f"{store.root}/_stream_checkpoint", HISTORY_START, HISTORY_END)
