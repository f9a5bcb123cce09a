"""Text forms used by landed CSV files and the published report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text(value) -> Column:
    """Plain text of a decimal with all its scale digits; NULL becomes the empty string."""
    return F.coalesce(_col(value).cast("string"), F.lit(""))


_SCI = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"


def double_text(value) -> Column:
    """Shortest decimal text that reads back as the same double, never in exponent form.

    Whole values keep ``.0``; NaN and NULL become the empty string.
    """
    x = _col(value)
    s = x.cast("string")
    sign = F.regexp_extract(s, _SCI, 1)
    digits = F.concat(F.regexp_extract(s, _SCI, 2),
                      F.regexp_replace(F.regexp_extract(s, _SCI, 3), "0+$", ""))
    exp = F.regexp_extract(s, _SCI, 4).cast("int")
    n = F.length(digits)
    positive_exp = (F.when(n <= exp + 1, F.concat(F.rpad(digits, exp + 1, "0"), F.lit(".0")))
                    .otherwise(F.concat(digits.substr(F.lit(1), exp + 1), F.lit("."),
                                        digits.substr(exp + 2, n))))
    negative_exp = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    plain = F.concat(sign, F.when(exp >= 0, positive_exp).otherwise(negative_exp))
    return (F.when(x.isNull() | F.isnan(x), F.lit(""))
            .when(s.contains("E"), plain)
            .otherwise(s))
