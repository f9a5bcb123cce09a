"""Landed extraction files: one CSV text per request, stored as numbered lines.

A file is the lines of one ``request_id``; line 0 is the header and is
skipped whatever it says. A data line splits at every comma, without quoting,
and is valid when it has exactly seven fields: an empty field or a real
``YYYY-MM-DD`` date, five empty fields or decimal numbers, and any ticker
text. A file loads only when every data line is valid, so one bad line
rejects the whole file and never stops the others.

Plan shape. Repeated lines (a file landed twice) collapse first in a hash
aggregate on ``(request_id, line_no)`` that combines copies map-side; the
file's first bad line is then found with a window partitioned by
``request_id``. After the collapse a window partition holds one file, whose
size is bounded by its request's date range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.dates import iso_day
from barsmith.functions.naming import batch_id
from barsmith.functions.text import double_text

LANDING_HEADER = "Date,Open,High,Low,Close,Volume,ticker"
LANDED_FIELDS = 7

# Optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

_NUMERIC_FIELDS = ["open", "high", "low", "close", "volume"]


def _empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def validated_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines of every file with their fields, a validity flag and the file's verdict.

    Adds ``valid`` per line, and per file ``first_bad_line`` (NULL when the
    file loads) and ``loads``.
    """
    # Copies collapse in a hash aggregate that combines map-side, so a file
    # landed many times shrinks before the per-file window shuffles it.
    distinct = lines.select("request_id", "line_no", "line").distinct()
    fields = F.split(F.col("line"), ",", -1)
    data = distinct.select("request_id", "line_no", "line", fields.alias("_f"))
    field = [F.col("_f").getItem(i) for i in range(LANDED_FIELDS)]
    date_ok = (field[0] == "") | iso_day(field[0]).isNotNull()
    numbers_ok = [(f == "") | f.rlike(NUMBER_PATTERN) for f in field[1:6]]
    valid = (F.size("_f") == LANDED_FIELDS) & date_ok
    for ok in numbers_ok:
        valid = valid & ok
    is_data = F.col("line_no") > 0
    checked = data.withColumn("valid", F.when(is_data, F.coalesce(valid, F.lit(False))))
    bad_line = F.when(is_data & ~F.col("valid"), F.col("line_no"))
    checked = checked.withColumn("first_bad_line", F.min(bad_line).over(Window.partitionBy("request_id")))
    return checked.withColumn("loads", F.col("first_bad_line").isNull())


def _typed(checked: DataFrame) -> DataFrame:
    f = [F.col("_f").getItem(i) for i in range(LANDED_FIELDS)]
    return checked.select(
        "request_id", "line_no",
        _empty_to_null(f[0]).alias("date"),
        *[_empty_to_null(f[i + 1]).cast("double").alias(name)
          for i, name in enumerate(_NUMERIC_FIELDS)],
        _empty_to_null(f[6]).alias("ticker"))


def landing_csv_read(lines: DataFrame) -> DataFrame:
    """Typed raw bars of every file that loads, one row per distinct data line."""
    checked = validated_lines(lines)
    return _typed(checked.where(F.col("loads") & (F.col("line_no") > 0)))


def loaded_lines(lines: DataFrame) -> DataFrame:
    """As :func:`landing_csv_read`, with a row without values for each header, so that files without data show too."""
    checked = validated_lines(lines).where("loads")
    blank = F.array(*[F.lit("")] * LANDED_FIELDS)
    return _typed(checked.withColumn("_f", F.when(F.col("line_no") > 0, F.col("_f")).otherwise(blank)))


def rejected_files(lines: DataFrame) -> DataFrame:
    """Files that do not load, each with its first bad line number and text."""
    checked = validated_lines(lines)
    return (checked.where(F.col("line_no") == F.col("first_bad_line"))
            .select("request_id", F.col("line_no").alias("first_bad_line"),
                    F.col("line").alias("bad_line")))


def file_verdicts(lines: DataFrame) -> DataFrame:
    """One row per landed file: its data-line count, whether it loads and its first bad line."""
    checked = validated_lines(lines)
    return checked.groupBy("request_id").agg(
        F.count(F.when(F.col("line_no") > 0, True)).alias("data_lines"),
        F.min("first_bad_line").alias("first_bad_line"))


def landing_batch_validation(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Validation report: per landed file, data lines, whether it loads, first bad line,
    and whether a request with that id exists."""
    verdicts = file_verdicts(lines)
    known = requests.select("request_id", F.lit(True).alias("_known")).distinct()
    out = verdicts.join(known, "request_id", "left")
    return out.select(
        "request_id", F.col("data_lines").cast("bigint"),
        F.col("first_bad_line").isNull().alias("loads"),
        F.col("first_bad_line").cast("int"),
        F.coalesce("_known", F.lit(False)).alias("has_request"))


def csv_line(normalized: DataFrame) -> Column:
    """One landed data line: date, prices, integer volume and ticker joined by commas.

    Prices are the shortest decimal text that reads back as the same double,
    never in exponent form; NaN is an empty field.
    """
    vol = F.col("volume")
    volume_text = F.when(vol.isNull() | F.isnan(vol), F.lit("")).otherwise(
        vol.cast("bigint").cast("string"))
    parts = [F.coalesce(F.col("date"), F.lit(""))]
    parts += [double_text(c) for c in ("open", "high", "low", "close")]
    parts += [volume_text, F.coalesce(F.col("ticker"), F.lit(""))]
    return F.concat_ws(",", *parts)


def landing_files(requests: DataFrame, normalized: DataFrame) -> DataFrame:
    """Landed CSV text per batch id: header at line 0, then data lines by date and text.

    ``normalized`` holds provider rows in raw-bar form with their
    ``request_id``. Requests that share a batch id write the same file name;
    the one applied last, by ``requested_at`` then ``request_id``, remains.
    """
    named = requests.select("request_id", batch_id("ticker", "range_start", "range_end").alias("batch_id"),
                            apply_order("requested_at", "request_id").alias("_order"))
    winners = named.groupBy("batch_id").agg(F.max_by("request_id", "_order").alias("request_id"))
    rows = normalized.join(winners, "request_id")
    data = rows.select("batch_id", F.col("date").alias("_date"), csv_line(rows).alias("line"))
    numbered = data.select(
        "batch_id",
        F.row_number().over(Window.partitionBy("batch_id").orderBy("_date", "line")).alias("line_no"),
        "line")
    header = winners.select("batch_id", F.lit(0).alias("line_no"), F.lit(LANDING_HEADER).alias("line"))
    return header.unionByName(numbered)


def apply_order(requested_at: str, request_id: str) -> Column:
    """A single sortable key for the apply order ``(requested_at, request_id)``.

    The microsecond instant fills the high digits and the request id, shifted
    to be non-negative, the low twenty digits of a ``decimal(38,0)``. One
    fixed-width key keeps ``max`` in a hash aggregate instead of a sort-based
    aggregate over a struct.
    """
    micros = F.unix_micros(F.col(requested_at)).cast("decimal(38,0)")
    shifted_id = F.col(request_id).cast("decimal(20,0)") + F.lit(str(2 ** 63)).cast("decimal(20,0)")
    return (micros * F.lit(str(10 ** 20)).cast("decimal(21,0)") + shifted_id).cast("decimal(38,0)")
