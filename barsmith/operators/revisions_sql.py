"""DuckDB statements for versions of bars and for the extractions to repeat."""

from barsmith.operators.metrics_sql import exact_mean_sql
from barsmith.operators.staging_sql import cents_sql
from barsmith.sources.landing_sql import VALIDATED_LINES

# Each good request and day of its range, with the bar it states, if any.
_STATED = VALIDATED_LINES + """, good AS (
  SELECT q.* FROM extract_requests q JOIN verdict v USING (request_id) WHERE v.first_bad_line IS NULL
), days AS (
  SELECT request_id, ticker, requested_at, CAST(unnest(generate_series(range_start, range_end - 1, INTERVAL 1 DAY)) AS DATE) AS day
  FROM good WHERE range_start < range_end
), bars AS (
  SELECT request_id, ticker, CAST(date AS DATE) AS day, open, high, low, close, volume,
         row_number() OVER (PARTITION BY request_id, ticker, date ORDER BY line_no DESC) AS recency
  FROM loaded WHERE date IS NOT NULL
), stated AS (
  SELECT d.*, b.request_id IS NOT NULL AS held, struct_pack(o := b.open, h := b.high, l := b.low, c := b.close, v := b.volume) AS bar
  FROM days d LEFT JOIN bars b ON b.request_id = d.request_id AND b.ticker = d.ticker AND b.day = d.day AND b.recency = 1
)"""

BAR_REVISIONS = _STATED + """, turns AS (
  SELECT *, lead(requested_at) OVER w AS known_until FROM (
    SELECT *, coalesce(lag(held) OVER w, false) AS held_before, lag(bar) OVER w AS bar_before FROM stated
    WINDOW w AS (PARTITION BY ticker, day ORDER BY requested_at, request_id))
  WHERE held <> held_before OR (held AND bar IS DISTINCT FROM bar_before)
  WINDOW w AS (PARTITION BY ticker, day ORDER BY requested_at, request_id)
)
SELECT ticker, day AS report_date,
       CAST(row_number() OVER (PARTITION BY ticker, day ORDER BY requested_at, request_id) AS INTEGER) AS version,
       requested_at AS known_from, known_until, bar.o AS open, bar.h AS high, bar.l AS low, bar.c AS close, bar.v AS volume
FROM turns WHERE held"""

# The metrics of all standing bars at every instant, then runs of instants with equal values.
MART_REVISIONS = f"""
WITH v AS ({BAR_REVISIONS}), standing AS (
  SELECT ticker, report_date, known_from, known_until, {cents_sql('close')} AS close_price
  FROM v WHERE known_until IS NULL OR known_until > known_from
), instants AS (
  SELECT ticker, since, lead(since) OVER (PARTITION BY ticker ORDER BY since) AS till FROM (
    SELECT ticker, known_from AS since FROM standing UNION SELECT ticker, known_until FROM standing WHERE known_until IS NOT NULL)
), moments AS (
  SELECT s.ticker, since, till, report_date, close_price, close_price - lag(close_price) OVER w AS delta,
         CAST(100 * sum(close_price) OVER short AS HUGEINT) AS cents21, count(close_price) OVER short AS n21,
         CAST(100 * sum(close_price) OVER long AS HUGEINT) AS cents51, count(close_price) OVER long AS n51
  FROM standing s JOIN instants i ON i.ticker = s.ticker AND since >= known_from AND (known_until IS NULL OR since < known_until)
  WINDOW w AS (PARTITION BY s.ticker, since ORDER BY report_date),
         short AS (PARTITION BY s.ticker, since ORDER BY report_date ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING),
         long AS (PARTITION BY s.ticker, since ORDER BY report_date ROWS BETWEEN 51 PRECEDING AND 1 PRECEDING)
), known AS (
  SELECT ticker, report_date, since, till, struct_pack(c := close_price, d := CAST(delta AS DECIMAL(19,2)),
         s := {exact_mean_sql('cents21', 'n21')}, l := {exact_mean_sql('cents51', 'n51')}) AS m
  FROM moments
), begun AS (
  SELECT *, CASE WHEN lag(till) OVER w = since AND lag(m) OVER w IS NOT DISTINCT FROM m THEN 0 ELSE 1 END AS begins
  FROM known WINDOW w AS (PARTITION BY ticker, report_date ORDER BY since)
), runs AS (
  SELECT *, sum(begins) OVER (PARTITION BY ticker, report_date ORDER BY since) AS run FROM begun
)
SELECT ticker, report_date, min(since) AS known_from, last(till ORDER BY since) AS known_until, first(m).c AS close_price,
       first(m).d AS close_price__dod_delta, first(m).s AS close_price__avg_prev20days, first(m).l AS close_price__avg_prev50days
FROM runs GROUP BY ticker, report_date, run"""

REFETCH_PLAN = VALIDATED_LINES + """, judged AS (
  SELECT q.*, v.request_id IS NOT NULL AND v.first_bad_line IS NULL AS loads
  FROM extract_requests q LEFT JOIN verdict v USING (request_id)
), days AS (
  SELECT request_id, ticker, requested_at, loads,
         CAST(unnest(generate_series(range_start, range_end - 1, INTERVAL 1 DAY)) AS DATE) AS day
  FROM judged WHERE range_start < range_end
), due AS (
  SELECT * FROM days f WHERE NOT loads AND NOT EXISTS (
    SELECT 1 FROM days g WHERE g.loads AND g.ticker = f.ticker AND g.day = f.day
    AND (g.requested_at > f.requested_at OR (g.requested_at = f.requested_at AND g.request_id > f.request_id)))
), runs AS (
  SELECT *, day - CAST(dense_rank() OVER (PARTITION BY ticker ORDER BY day) AS INTEGER) AS run FROM due
)
SELECT ticker, min(day) AS range_start, max(day) + 1 AS range_end, count(DISTINCT request_id) AS failed_requests,
       replace(ticker || '__' || min(day) || '_' || (max(day) + 1), '-', '') AS batch_id
FROM runs GROUP BY ticker, run"""
