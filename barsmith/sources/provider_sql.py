"""DuckDB statements for fetching provider bars and planning extraction requests."""

from __future__ import annotations

from barsmith.operators.staging_sql import is_nan_sql

_BATCH_ID = ("replace({t} || '__' || CAST({s} AS VARCHAR) || '_' || CAST({e} AS VARCHAR), '-', '')")

FETCHED_BARS = """
SELECT q.request_id, q.ticker, p.trade_date, p.open, p.high, p.low, p.close, p.volume,
       p.dividends, p.stock_splits, p.capital_gains
FROM extract_requests q JOIN provider_history p
  ON p.ticker = q.ticker AND CAST(p.trade_date AS DATE) >= q.range_start
 AND CAST(p.trade_date AS DATE) < q.range_end"""

NORMALIZED_BARS = f"""
SELECT request_id, strftime(trade_date, '%Y-%m-%d') AS date, open, high, low, close,
       CAST(volume AS DOUBLE) AS volume, ticker
FROM ({FETCHED_BARS})"""

PROVIDER_WITHOUT_ACTIONS = """
SELECT ticker, trade_date, open, high, low, close, volume, capital_gains FROM provider_history"""

EXTRACT_PLAN = f"""
SELECT ticker, CAST(DATE '2026-12-31' - INTERVAL 500 DAY AS DATE) AS range_start,
       DATE '2026-12-31' AS range_end,
       {_BATCH_ID.format(t='ticker', s="CAST(DATE '2026-12-31' - INTERVAL 500 DAY AS DATE)",
                         e="DATE '2026-12-31'")} AS batch_id
FROM ticker_universe WHERE is_active"""

LOOKBACK_RANGES = """
SELECT request_id, CAST(as_of - INTERVAL 500 DAY AS DATE) AS lookback_start, as_of AS lookback_end,
       coalesce(range_start = CAST(as_of - INTERVAL 500 DAY AS DATE) AND range_end = as_of, false)
         AS is_standard
FROM extract_requests"""

REQUEST_BATCH_IDS = f"""
SELECT request_id, {_BATCH_ID.format(t='ticker', s='range_start', e='range_end')} AS batch_id
FROM extract_requests"""

TRADE_DATE_TEXTS = """
SELECT ticker, trade_date, strftime(trade_date, '%Y-%m-%d') AS date FROM provider_history"""

MISSING_BARS = f"""
WITH bars AS (
  SELECT strftime(trade_date, '%Y-%m-%d') AS date, p.* FROM provider_history p
  WHERE ticker IN (SELECT ticker FROM ticker_universe WHERE is_active)
), days AS (
  SELECT ticker, date, EXISTS (SELECT 1 FROM raw_bars r WHERE r.ticker = b.ticker AND r.date = b.date) AS stored
  FROM (SELECT DISTINCT ticker, date FROM bars) b
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) - row_number() OVER (PARTITION BY ticker, stored ORDER BY date) AS run
  FROM days
), gaps AS (
  SELECT ticker, run, CAST(min(date) AS DATE) AS gap_start, CAST(max(date) AS DATE) AS gap_end
  FROM numbered WHERE NOT stored GROUP BY ticker, run
)
SELECT b.date, {', '.join(f'CASE WHEN NOT {is_nan_sql(c)} THEN {c} END AS {c}' for c in ('open', 'high', 'low', 'close'))},
       CAST(volume AS DOUBLE) AS volume, b.ticker, gap_start, gap_end
FROM bars b JOIN numbered n ON n.ticker = b.ticker AND n.date = b.date AND NOT n.stored
JOIN gaps g ON g.ticker = n.ticker AND g.run = n.run"""
