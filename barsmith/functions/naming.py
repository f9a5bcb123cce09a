"""Extraction ranges and batch names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOOKBACK_DAYS = 500


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lookback_start(as_of, days: int = LOOKBACK_DAYS) -> Column:
    """First day of the standard fetch range ending at ``as_of`` (calendar days)."""
    return F.date_sub(_col(as_of), days)


def batch_id(ticker, range_start, range_end) -> Column:
    """``TICKER__YYYYMMDD_YYYYMMDD`` with every hyphen removed, the ticker's included."""
    text = F.concat(_col(ticker), F.lit("__"), _col(range_start).cast("string"),
                    F.lit("_"), _col(range_end).cast("string"))
    return F.translate(text, "-", "")
