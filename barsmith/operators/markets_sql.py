"""DuckDB statements for exchange indices and price peers."""

from barsmith.operators.staging_sql import is_nan_sql, iso_day_sql

_CHANGES = f"""
WITH closes AS (
  SELECT ticker, {iso_day_sql('date')} AS report_date, min(close) AS close
  FROM raw_bars WHERE date IS NOT NULL AND close IS NOT NULL AND NOT {is_nan_sql('close')} AND NOT isinf(close)
  GROUP BY ALL HAVING count(DISTINCT close) = 1
), changes AS (
  SELECT *, CASE WHEN lag(close) OVER w > 0 THEN close / lag(close) OVER w - 1 END AS change
  FROM closes WINDOW w AS (PARTITION BY ticker ORDER BY report_date)
)"""

EXCHANGE_INDEX = _CHANGES + """, days AS (
  SELECT u.exchange, report_date, count(*) AS tickers, count(*) FILTER (WHERE change > 0) AS advancing,
         count(*) FILTER (WHERE change < 0) AS declining, avg(change) AS mean_change
  FROM changes c LEFT JOIN (SELECT DISTINCT ticker, exchange FROM ticker_universe) u ON u.ticker = c.ticker
  GROUP BY ALL
)
SELECT *, 100 * product(1 + coalesce(mean_change, 0)) OVER (PARTITION BY exchange ORDER BY report_date) AS index_level
FROM days"""

PRICE_PEERS = _CHANGES + """, pairs AS (
  SELECT a.ticker, b.ticker AS peer, round(corr(a.change, b.change), 6) AS correlation, count(*) AS shared_days
  FROM changes a JOIN changes b ON a.report_date = b.report_date AND a.ticker <> b.ticker
  WHERE a.change IS NOT NULL AND b.change IS NOT NULL GROUP BY ALL
  HAVING count(*) >= 60 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change)
)
SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer) AS INTEGER) AS rank,
       peer, correlation, shared_days
FROM pairs QUALIFY rank <= 10"""
