"""DuckDB statements for the jobs, composed from the statements of their steps.

A later step reads an earlier step's output under the name of the table it
replaces: ``with_tables(sql, staged_prices=...)`` runs ``sql`` with
``staged_prices`` bound to another statement's rows.
"""

from __future__ import annotations

import datetime as dt

from barsmith.operators.metrics_sql import CLOSING_METRICS
from barsmith.operators.staging_sql import (STAGED_AFTER_APPEND, STAGED_AFTER_RESTAGE, iso_day_sql, is_nan_sql,
                                            staged_after_restage_sql)
from barsmith.sources.landing_sql import RAW_AFTER_APPEND, RAW_AFTER_RANGE_REPLACE

METRIC_TEXT = """
  ticker, CAST(report_date AS VARCHAR) AS report_date,
  coalesce(CAST(close_price AS VARCHAR), '') AS close_price,
  coalesce(CAST(close_price__dod_delta AS VARCHAR), '') AS close_price__dod_delta,
  coalesce(CAST(close_price__avg_prev20days AS VARCHAR), '') AS close_price__avg_prev20days,
  coalesce(CAST(close_price__avg_prev50days AS VARCHAR), '') AS close_price__avg_prev50days"""

_TEXT_ORDER = ("ORDER BY ticker, report_date, close_price, close_price__dod_delta, "
               "close_price__avg_prev20days, close_price__avg_prev50days")


def with_tables(sql: str, **tables: str) -> str:
    """``sql`` run with each named table bound to the rows of another statement."""
    bound = ",\n".join(f"{name} AS ({body})" for name, body in tables.items())
    return f"WITH {bound}\nSELECT * FROM ({sql})"


def raw_after_ingest_sql(as_of: dt.date) -> str:
    start = as_of - dt.timedelta(days=500)
    last = as_of - dt.timedelta(days=1)
    return f"""
WITH plan AS (SELECT ticker FROM ticker_universe WHERE is_active)
SELECT date, open, high, low, close, volume, ticker FROM raw_bars r
WHERE NOT (coalesce(r.ticker IN (SELECT ticker FROM plan), false)
           AND coalesce({iso_day_sql('r.date')} BETWEEN DATE '{start}' AND DATE '{last}', false))
UNION ALL
SELECT strftime(trade_date, '%Y-%m-%d') AS date,
       CASE WHEN {is_nan_sql('open')} THEN NULL ELSE open END AS open,
       CASE WHEN {is_nan_sql('high')} THEN NULL ELSE high END AS high,
       CASE WHEN {is_nan_sql('low')} THEN NULL ELSE low END AS low,
       CASE WHEN {is_nan_sql('close')} THEN NULL ELSE close END AS close,
       CAST(volume AS DOUBLE) AS volume, ticker
FROM provider_history
WHERE ticker IN (SELECT ticker FROM plan)
  AND CAST(trade_date AS DATE) >= DATE '{start}' AND CAST(trade_date AS DATE) < DATE '{as_of}'"""


def report_write_sql(lo: str = "2023-01-01", hi: str = "2024-06-30") -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY ticker, report_date) AS INTEGER) AS row_no, {METRIC_TEXT}
FROM ({CLOSING_METRICS}) WHERE report_date BETWEEN DATE '{lo}' AND DATE '{hi}'"""


def report_refresh_sql(lo: str = "2023-01-01", hi: str = "2024-06-30") -> str:
    return f"""
WITH rows AS (
  SELECT ticker, report_date, close_price, close_price__dod_delta, close_price__avg_prev20days,
         close_price__avg_prev50days
  FROM closing_report WHERE NOT coalesce(report_date BETWEEN '{lo}' AND '{hi}', false)
  UNION ALL
  SELECT {METRIC_TEXT}
  FROM ({CLOSING_METRICS}) WHERE report_date BETWEEN DATE '{lo}' AND DATE '{hi}'
)
SELECT CAST(row_number() OVER ({_TEXT_ORDER}) AS INTEGER) AS row_no, * FROM rows"""


def daily_run_sql(day: dt.date) -> str:
    nxt = day + dt.timedelta(days=1)
    raw = raw_after_ingest_sql(nxt)
    staged = with_tables(staged_after_restage_sql(str(day), str(nxt)), raw_bars=raw)
    return with_tables(report_refresh_sql(str(day), str(nxt)), staged_prices=staged)


STAGED_AFTER_INTERVAL_RUN = STAGED_AFTER_RESTAGE
STAGED_AFTER_APPEND_RUN = STAGED_AFTER_APPEND
MART_AFTER_BUILD = with_tables(CLOSING_METRICS, staged_prices=STAGED_AFTER_RESTAGE)
RAW_AFTER_APPEND_RUN = RAW_AFTER_APPEND
RAW_AFTER_REPLAY = RAW_AFTER_RANGE_REPLACE
MART_AFTER_REBUILD_FROM_LANDING = with_tables(
    CLOSING_METRICS,
    staged_prices=with_tables(staged_after_restage_sql("2016-01-01", "2026-12-31"),
                              raw_bars=RAW_AFTER_RANGE_REPLACE))
RAW_AFTER_INGEST = raw_after_ingest_sql(dt.date(2026, 12, 31))
REPORT_WRITTEN = report_write_sql()
REPORT_REFRESHED = report_refresh_sql()
REPORT_AFTER_DAILY_RUN = daily_run_sql(dt.date(2026, 6, 30))
