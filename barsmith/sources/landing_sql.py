"""DuckDB statements for landed files: checking lines, loading files, replacing raw ranges."""

from __future__ import annotations

from barsmith.operators.staging_sql import iso_day_sql

_NUMBER = r"'[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'"


def _number_ok(i: int) -> str:
    return f"(f[{i}] = '' OR regexp_full_match(f[{i}], {_NUMBER}))"


VALIDATED_LINES = f"""
WITH l AS (SELECT DISTINCT request_id, line_no, line FROM landed_lines),
f AS (SELECT request_id, line_no, line, string_split(line, ',') AS f FROM l),
v AS (
  SELECT *, CASE WHEN line_no > 0 THEN coalesce(len(f) = 7
         AND (f[1] = '' OR {iso_day_sql('f[1]')} IS NOT NULL)
         AND {_number_ok(2)} AND {_number_ok(3)} AND {_number_ok(4)} AND {_number_ok(5)}
         AND {_number_ok(6)}, false) END AS valid
  FROM f
),
verdict AS (
  SELECT request_id, min(CASE WHEN line_no > 0 AND NOT valid THEN line_no END) AS first_bad_line,
         count(*) FILTER (WHERE line_no > 0) AS data_lines
  FROM v GROUP BY request_id
),
loaded AS (
  SELECT v.request_id, v.line_no, nullif(f[1], '') AS date,
         CAST(nullif(f[2], '') AS DOUBLE) AS open, CAST(nullif(f[3], '') AS DOUBLE) AS high,
         CAST(nullif(f[4], '') AS DOUBLE) AS low, CAST(nullif(f[5], '') AS DOUBLE) AS close,
         CAST(nullif(f[6], '') AS DOUBLE) AS volume, nullif(f[7], '') AS ticker
  FROM v JOIN verdict USING (request_id)
  WHERE verdict.first_bad_line IS NULL AND v.line_no > 0
)"""

LOADED_FILE_ROWS = VALIDATED_LINES + "\nSELECT * FROM loaded"

FILE_VALIDATION = VALIDATED_LINES + """
SELECT request_id, CAST(data_lines AS BIGINT) AS data_lines, first_bad_line IS NULL AS loads,
       CAST(first_bad_line AS INTEGER) AS first_bad_line,
       request_id IN (SELECT request_id FROM extract_requests) AS has_request
FROM verdict"""

RAW_AFTER_APPEND = VALIDATED_LINES + """
SELECT date, open, high, low, close, volume, ticker FROM raw_bars
UNION ALL SELECT date, open, high, low, close, volume, ticker FROM loaded"""

RAW_AFTER_RANGE_DELETE = f"""
SELECT r.* FROM raw_bars r
WHERE NOT EXISTS (
  SELECT 1 FROM extract_requests q
  WHERE q.ticker = r.ticker AND {iso_day_sql('r.date')} BETWEEN q.range_start AND q.range_end)"""

# Applied requests are those whose file loads; a row survives unless a request
# of its ticker applied after the row's own request covers its day.
RAW_AFTER_RANGE_REPLACE = VALIDATED_LINES + f""",
applied AS (
  SELECT q.* FROM extract_requests q JOIN verdict v USING (request_id)
  WHERE v.first_bad_line IS NULL
),
candidates AS (
  SELECT date, open, high, low, close, volume, ticker,
         CAST(NULL AS TIMESTAMPTZ) AS at, CAST(NULL AS BIGINT) AS rid FROM raw_bars
  UNION ALL
  SELECT l.date, l.open, l.high, l.low, l.close, l.volume, l.ticker, a.requested_at, a.request_id
  FROM loaded l JOIN applied a USING (request_id)
)
SELECT date, open, high, low, close, volume, ticker FROM candidates x
WHERE NOT EXISTS (
  SELECT 1 FROM applied a
  WHERE a.ticker = x.ticker
    AND {iso_day_sql('x.date')} >= a.range_start AND {iso_day_sql('x.date')} < a.range_end
    AND (x.at IS NULL OR a.requested_at > x.at OR (a.requested_at = x.at AND a.request_id > x.rid)))"""

_BATCH_ID = ("replace(q.ticker || '__' || CAST(q.range_start AS VARCHAR) || '_' "
             "|| CAST(q.range_end AS VARCHAR), '-', '')")

BATCH_SNAPSHOTS = VALIDATED_LINES + f""",
named AS (
  SELECT q.request_id, {_BATCH_ID} AS batch_id,
         row_number() OVER (PARTITION BY {_BATCH_ID}
                            ORDER BY q.requested_at DESC, q.request_id DESC) AS recency
  FROM extract_requests q JOIN verdict v USING (request_id)
)
SELECT n.batch_id, l.date, l.open, l.high, l.low, l.close, l.volume, l.ticker
FROM named n JOIN loaded l USING (request_id) WHERE n.recency = 1"""

REJECTED_FILES = VALIDATED_LINES + """
SELECT v.request_id, v.line_no AS first_bad_line, v.line AS bad_line
FROM v JOIN verdict USING (request_id) WHERE v.line_no = verdict.first_bad_line"""
