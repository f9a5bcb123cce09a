"""DuckDB statements for weekly and monthly bars and for trend phases."""

from barsmith.operators.metrics_sql import ACCEPTED_DAILY_ROWS, CLOSING_METRICS

PERIOD_BARS = ACCEPTED_DAILY_ROWS + """, p AS (
  SELECT *, 'week' AS period, CAST(date_trunc('week', report_date) AS DATE) AS period_start FROM ok
  UNION ALL SELECT *, 'month', CAST(date_trunc('month', report_date) AS DATE) FROM ok
)
SELECT ticker, period, period_start,
       first(open_price ORDER BY report_date) FILTER (WHERE open_price IS NOT NULL) AS open_price,
       last(close_price ORDER BY report_date) FILTER (WHERE close_price IS NOT NULL) AS close_price,
       max(high_price) AS high_price, min(low_price) AS low_price, sum(volume) AS volume, count(*) AS trading_days
FROM p GROUP BY ticker, period, period_start"""

TREND_PHASES = f"""
WITH s AS (
  SELECT ticker, report_date, close_price, CASE
    WHEN close_price__avg_prev20days > close_price__avg_prev50days THEN 'up'
    WHEN close_price__avg_prev20days < close_price__avg_prev50days THEN 'down' END AS own
  FROM ({CLOSING_METRICS})
), clear AS (  -- rows with a state of their own that differs from the clear state before
  SELECT ticker, report_date, own, row_number() OVER (PARTITION BY ticker ORDER BY report_date) AS phase_no
  FROM (SELECT *, lag(own) OVER (PARTITION BY ticker ORDER BY report_date) AS before FROM s WHERE own IS NOT NULL)
  WHERE own IS DISTINCT FROM before
)
SELECT s.ticker, CAST(c.phase_no AS INTEGER) AS phase_no, c.own AS direction, min(s.report_date) AS start_date,
       max(s.report_date) AS end_date, count(*) AS trading_days,
       arg_min_null(s.close_price, s.report_date) AS start_close, arg_max_null(s.close_price, s.report_date) AS end_close
FROM s ASOF JOIN clear c ON s.ticker = c.ticker AND s.report_date >= c.report_date
GROUP BY s.ticker, c.phase_no, c.own"""
