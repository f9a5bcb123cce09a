"""Price rounding as staging does it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barsmith.functions.text import double_text
from barsmith.schemas import PRICE


def round_cents(price) -> Column:
    """Round a binary double to cents the way a 15-digit decimal conversion does.

    The double is first written with 15 significant digits, read back as an
    exact decimal and rounded to two places with ties away from zero. A plain
    cast would round the full binary expansion instead, so 761.8449999999999
    would become 761.84 rather than 761.85. NULL, NaN and infinities give NULL.
    """
    x = F.col(price) if isinstance(price, str) else price
    finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return F.when(finite, _fifteen_digits(x).cast(PRICE))


def _fifteen_digits(x: Column) -> Column:
    """Text of ``x`` with 15 significant digits, the nearest to its exact binary value.

    Formatting starts from the shortest decimal form. Where that has 16 digits and ends in 5,
    it only looks like a tie, and the binary value may lie below it; then the 5 is dropped.
    """
    plain = double_text(x)
    shortest = F.replace(plain, F.lit("-"), F.lit(""))
    digits = F.regexp_replace(F.replace(shortest, F.lit("."), F.lit("")), "^0+", "")
    looks_tied = F.abs(x).between(1e-3, 1e15) & (F.length(digits) == 16) & digits.endswith("5")
    # Compare x * 2^p * 10^q with digits * 2^p, both whole numbers.
    p = F.pow(F.lit(2.0), 53 - F.floor(F.log2(F.abs(x))))
    q = F.pow(F.lit(10.0), F.length(F.substring_index(shortest, ".", -1)))
    whole = lambda c: c.cast("bigint").cast("decimal(19,0)")
    below = whole(F.abs(x) * p) * whole(q) < digits.cast("decimal(19,0)") * whole(p)
    return F.when(looks_tied & below, F.substring(plain, F.lit(1), F.length(plain) - 1)).otherwise(F.format_string("%.14e", x))


def nan_to_null(price) -> Column:
    x = F.col(price) if isinstance(price, str) else price
    return F.when(~F.isnan(x), x)
