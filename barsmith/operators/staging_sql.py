"""DuckDB statements for the staging queries over ``raw_bars`` and ``staged_prices``.

The interval is the default 2024-01-01 to 2024-06-30. Prices round through
15 significant digits: ``printf('%.14e')`` gives the digits, which are then
rounded to cents half away from zero.
"""

from __future__ import annotations

ISO_DAY = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
           "THEN TRY_CAST({c} AS DATE) END")


def iso_day_sql(c: str) -> str:
    return ISO_DAY.format(c=c)


def is_nan_sql(x: str) -> str:
    """NaN test by text form; DuckDB's isnan() misses NaN read from these Parquet files."""
    return f"(CAST({x} AS VARCHAR) IN ('nan', '-nan'))"


def cents_sql(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL OR {is_nan_sql(x)} OR isinf({x}) THEN NULL ELSE "
            f"CAST(round(CAST(printf('%.14e', {x}) AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) END")


def _in_interval(start: str, end: str) -> str:
    return f"{iso_day_sql('date')} BETWEEN DATE '{start}' AND DATE '{end}'"


def raw_in_interval_sql(start: str = "2024-01-01", end: str = "2024-06-30") -> str:
    return f"SELECT * FROM raw_bars WHERE {_in_interval(start, end)}"


def staged_interval_sql(start: str = "2024-01-01", end: str = "2024-06-30") -> str:
    return f"""
SELECT {iso_day_sql('date')} AS report_date, {cents_sql('open')} AS open_price,
       {cents_sql('close')} AS close_price, {cents_sql('high')} AS high_price,
       {cents_sql('low')} AS low_price, volume, ticker
FROM raw_bars WHERE {_in_interval(start, end)}"""


def staged_outside_interval_sql(start: str = "2024-01-01", end: str = "2024-06-30") -> str:
    return f"""
SELECT report_date, open_price, close_price, high_price, low_price, volume, ticker FROM staged_prices
WHERE NOT coalesce(report_date BETWEEN DATE '{start}' AND DATE '{end}', false)"""


def staged_after_restage_sql(start: str = "2024-01-01", end: str = "2024-06-30") -> str:
    return f"({staged_outside_interval_sql(start, end)})\nUNION ALL ({staged_interval_sql(start, end)})"


RAW_IN_INTERVAL = raw_in_interval_sql()

STAGED_INTERVAL = staged_interval_sql()

RAW_PRICES_IN_CENTS = f"""
SELECT ticker, date, {cents_sql('open')} AS open_price, {cents_sql('high')} AS high_price,
       {cents_sql('low')} AS low_price, {cents_sql('close')} AS close_price
FROM raw_bars"""

DATE_TEXTS = f"""
SELECT DISTINCT date AS date_text, {iso_day_sql('date')} AS report_date
FROM raw_bars WHERE date IS NOT NULL"""

STAGED_OUTSIDE_INTERVAL = staged_outside_interval_sql()

STAGED_AFTER_APPEND = f"""
SELECT report_date, open_price, close_price, high_price, low_price, volume, ticker FROM staged_prices
UNION ALL ({STAGED_INTERVAL})"""

STAGED_AFTER_RESTAGE = staged_after_restage_sql()
