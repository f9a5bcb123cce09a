"""Date parsing and formatting without dependence on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four digits, hyphen, two digits, hyphen, two digits; nothing around it.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_day(text) -> Column:
    """The day a ``YYYY-MM-DD`` text names, or NULL when it names none.

    ``2024-02-30``, ``2024``, ``2024-2-3`` and padded text all give NULL.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def parse_iso_date(text, label: str = "date") -> Column:
    """Strict parse: NULL stays NULL, any text that is not a real ISO date fails the job."""
    t = _col(text)
    day = iso_day(t)
    return (F.when(t.isNull(), F.lit(None).cast("date"))
            .when(day.isNotNull(), day)
            .otherwise(F.raise_error(F.concat(F.lit(f"invalid {label} text: '"), t, F.lit("'")))))


def day_text(day_or_timestamp) -> Column:
    """``YYYY-MM-DD`` text of a date, or of the calendar day of a wall-clock timestamp."""
    return F.to_date(_col(day_or_timestamp)).cast("string")
