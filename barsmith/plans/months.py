"""Month labels, by which the stored tables are partitioned."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_DATE = "none"


def month_of_text(date_text: str = "date") -> Column:
    """Partition of a raw row: the ``YYYY-MM`` prefix of its date text, or ``none``."""
    return F.coalesce(F.substring(F.col(date_text), 1, 7), F.lit(NO_DATE))


def month_of_day(day: str = "report_date") -> Column:
    return F.coalesce(F.substring(F.col(day).cast("string"), 1, 7), F.lit(NO_DATE))


def months_between(start: dt.date, end: dt.date) -> list[str]:
    """``YYYY-MM`` of every month that meets ``[start, end]``; empty when reversed."""
    out = []
    y, m = start.year, start.month
    while (y, m) <= (end.year, end.month):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out
