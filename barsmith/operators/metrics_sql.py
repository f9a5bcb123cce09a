"""DuckDB statements for the closing metrics and their relational forms.

They read ``staged_prices`` and spell the rules out directly: distinct rows,
tickers with two different rows for a date left out, positions by
``row_number()``, and exact means rounded half up to 18 places. DuckDB
divides decimals in double precision, so the exact mean is formed from the
integer sum of cents: ``round(cents * 10^16 / n)`` is the mean times 10^18.
"""

from __future__ import annotations


def exact_mean_sql(cents: str, n: str) -> str:
    """Text of ``cents / (100 * n)`` as DECIMAL(38,18), rounded half away from zero."""
    scaled = f"((2 * abs({cents}) * CAST(10000000000000000 AS HUGEINT) + {n}) // (2 * {n}))"
    unit = "CAST(1000000000000000000 AS HUGEINT)"
    return (f"CASE WHEN {n} > 0 THEN CAST((CASE WHEN {cents} < 0 THEN '-' ELSE '' END) || "
            f"CAST({scaled} // {unit} AS VARCHAR) || '.' || "
            f"lpad(CAST({scaled} % {unit} AS VARCHAR), 18, '0') AS DECIMAL(38,18)) END")


def _frame(width: int) -> str:
    return (f"(PARTITION BY ticker ORDER BY report_date "
            f"ROWS BETWEEN {width} PRECEDING AND 1 PRECEDING)")


ACCEPTED_DAILY_ROWS = """
WITH dist AS (
  SELECT DISTINCT report_date, open_price, close_price, high_price, low_price, volume, ticker
  FROM staged_prices
), rejected AS (
  SELECT DISTINCT ticker FROM dist GROUP BY ticker, report_date HAVING count(*) > 1
), ok AS (
  SELECT * FROM dist WHERE ticker NOT IN (SELECT ticker FROM rejected)
)"""

WINDOWED_CLOSES = ACCEPTED_DAILY_ROWS + f""", w AS (
  SELECT ticker, report_date, close_price,
         CAST(row_number() OVER (PARTITION BY ticker ORDER BY report_date) AS INTEGER) AS date_index,
         CAST(close_price - lag(close_price) OVER (PARTITION BY ticker ORDER BY report_date)
              AS DECIMAL(19,2)) AS close_price__dod_delta,
         CAST(sum(close_price) OVER {_frame(21)} * 100 AS HUGEINT) AS cents21,
         count(close_price) OVER {_frame(21)} AS n21,
         CAST(sum(close_price) OVER {_frame(51)} * 100 AS HUGEINT) AS cents51,
         count(close_price) OVER {_frame(51)} AS n51,
         CAST(sum(close_price) OVER {_frame(21)} AS DOUBLE) AS total21,
         CAST(sum(close_price) OVER {_frame(51)} AS DOUBLE) AS total51
  FROM ok
)"""

CLOSING_METRICS = WINDOWED_CLOSES + f"""
SELECT ticker, report_date, close_price, close_price__dod_delta,
       {exact_mean_sql('cents21', 'n21')} AS close_price__avg_prev20days,
       {exact_mean_sql('cents51', 'n51')} AS close_price__avg_prev50days
FROM w"""

CLOSING_METRICS_DOUBLE = WINDOWED_CLOSES + """
SELECT ticker, report_date, close_price, close_price__dod_delta,
       CASE WHEN n21 > 0 THEN total21 / n21 END AS close_price__avg_prev20days,
       CASE WHEN n51 > 0 THEN total51 / n51 END AS close_price__avg_prev50days
FROM w"""

TRADING_DAY_INDEX = WINDOWED_CLOSES + """
SELECT ticker, report_date, close_price, date_index FROM w"""

CLOSE_DOD_DELTA = WINDOWED_CLOSES + """
SELECT ticker, report_date, close_price__dod_delta FROM w"""

CLOSE_AVG_PREV20 = WINDOWED_CLOSES + f"""
SELECT ticker, report_date, {exact_mean_sql('cents21', 'n21')} AS close_price__avg_prev20days FROM w"""

CLOSE_AVG_PREV50 = WINDOWED_CLOSES + f"""
SELECT ticker, report_date, {exact_mean_sql('cents51', 'n51')} AS close_price__avg_prev50days FROM w"""

TRAILING_CLOSE_AVERAGE_21 = WINDOWED_CLOSES + f"""
SELECT ticker, report_date, {exact_mean_sql('cents21', 'n21')} AS avg_prev_close FROM w"""

PREVIOUS_ROW_JOIN = WINDOWED_CLOSES + """
SELECT c.ticker, c.report_date, c.date_index, c.close_price,
       p.report_date AS prev_report_date, p.close_price AS prev_close_price
FROM w c LEFT JOIN w p ON p.ticker = c.ticker AND p.date_index = c.date_index - 1"""


def band_join_sql(width: int) -> str:
    return WINDOWED_CLOSES + f"""
SELECT c.ticker, c.report_date, c.date_index, b.date_index AS band_date_index,
       b.report_date AS band_report_date, b.close_price AS band_close_price
FROM w c LEFT JOIN w b
  ON b.ticker = c.ticker AND b.date_index BETWEEN c.date_index - {width} AND c.date_index - 1"""


BAND_JOIN_SHORT = band_join_sql(21)
BAND_JOIN_LONG = band_join_sql(51)


STAGED_DUPLICATE_DATES = """
WITH g AS (
  SELECT ticker, report_date, count(*) AS rows FROM staged_prices
  GROUP BY ticker, report_date HAVING count(*) > 1
), d AS (
  SELECT ticker, report_date, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM staged_prices) GROUP BY ticker, report_date
)
SELECT g.ticker, g.report_date, CAST(g.rows AS BIGINT) AS rows,
       CAST(d.distinct_rows AS BIGINT) AS distinct_rows
FROM g JOIN d ON d.ticker = g.ticker AND d.report_date = g.report_date"""

REJECTED_DATES = """
WITH dist AS (SELECT DISTINCT * FROM staged_prices)
SELECT ticker, report_date, CAST((SELECT count(*) FROM staged_prices s
                                  WHERE s.ticker = d.ticker AND s.report_date = d.report_date) AS BIGINT) AS rows
FROM (SELECT ticker, report_date FROM dist GROUP BY ticker, report_date HAVING count(*) > 1) d"""
