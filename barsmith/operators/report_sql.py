"""DuckDB statements for the publishing queries over the closing-metrics mart."""

from __future__ import annotations

from barsmith.operators.metrics_sql import CLOSING_METRICS
from barsmith.schemas import METRIC_COLUMNS

_MART = f"({CLOSING_METRICS}) AS mart"
_RANGE = "report_date BETWEEN DATE '2023-01-01' AND DATE '2024-06-30'"
_ORDER = "ORDER BY ticker ASC NULLS LAST, report_date ASC NULLS LAST"

MART_IN_REPORT_RANGE = f"SELECT * FROM {_MART} WHERE {_RANGE}"

MART_SORTED = f"""
SELECT CAST(row_number() OVER ({_ORDER}) AS INTEGER) AS row_no, * FROM {_MART}"""

MART_EXTRACT = f"""
SELECT CAST(row_number() OVER ({_ORDER}) AS INTEGER) AS row_no, * FROM {_MART} WHERE {_RANGE}"""

REPORT_RANGE_CLEARED = """
SELECT * FROM closing_report
WHERE NOT coalesce(report_date BETWEEN '2023-01-01' AND '2024-06-30', false)"""


_TEXT = ", ".join(f"coalesce(CAST({c} AS VARCHAR), '') AS {c}" for c in METRIC_COLUMNS)
_DIFFERING = ", ".join(f"CASE WHEN bool_or(r.{c} <> m.{c}) THEN '{c}' END" for c in METRIC_COLUMNS[2:])

REPORT_AUDIT = f"""
WITH m AS (SELECT {_TEXT} FROM {_MART}), r AS (SELECT {_TEXT} FROM closing_report),
found AS (
  SELECT r.ticker, r.report_date, count(*) AS report_rows, bool_or(m.ticker IS NOT NULL) AS backed,
         concat_ws(',', {_DIFFERING}) AS cells
  FROM r LEFT JOIN m ON m.ticker = r.ticker AND m.report_date = r.report_date GROUP BY r.ticker, r.report_date
)
SELECT ticker, report_date, CASE WHEN NOT backed THEN 'unbacked' WHEN cells <> '' THEN 'outdated' ELSE 'repeated' END AS status,
       report_rows, CASE WHEN backed THEN cells ELSE '' END AS outdated_cells
FROM found WHERE NOT backed OR cells <> '' OR report_rows > 1
UNION ALL
SELECT ticker, report_date, 'missing', 0, '' FROM m
WHERE report_date BETWEEN '2023-01-01' AND '2024-06-30'
  AND NOT EXISTS (SELECT 1 FROM r WHERE r.ticker = m.ticker AND r.report_date = m.report_date)"""
