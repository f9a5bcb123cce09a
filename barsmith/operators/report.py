"""Publishing: date-range extracts of the mart and the text report.

The report is a grid of text cells with the mart's six column names. Dates
are compared as displayed text, so only ISO dates order correctly; the
library always writes ISO dates and keeps any other text it finds as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.text import decimal_text
from barsmith.operators.ordering import number_rows
from barsmith.operators.staging import DateLike, in_interval
from barsmith.schemas import METRIC_COLUMNS



def mart_order():
    """Ascending by ticker (byte-wise text), then report date, NULLs last."""
    return [F.asc_nulls_last("ticker"), F.asc_nulls_last("report_date")]


def report_interval_filter(mart: DataFrame, lo: DateLike, hi: DateLike) -> DataFrame:
    """Mart rows with ``lo <= report_date <= hi``; metrics keep their earlier history."""
    return mart.where(in_interval(F.col("report_date"), lo, hi)).select(*METRIC_COLUMNS)


def report_sort(mart: DataFrame) -> DataFrame:
    """Every mart row with its position by ticker, then report date, NULLs last."""
    return number_rows(mart.select(*METRIC_COLUMNS), mart_order())


def mart_extract(mart: DataFrame, lo: DateLike, hi: DateLike) -> DataFrame:
    """The publish query: a date range of the mart, numbered in ticker and date order."""
    return number_rows(report_interval_filter(mart, lo, hi), mart_order())


def as_report_text(extract: DataFrame) -> DataFrame:
    """Every metric as text: ISO dates, all scale digits, NULL as the empty string."""
    keep = ["row_no"] if "row_no" in extract.columns else []
    return extract.select(
        *keep,
        F.coalesce(F.col("ticker"), F.lit("")).alias("ticker"),
        F.coalesce(F.col("report_date").cast("string"), F.lit("")).alias("report_date"),
        *[decimal_text(c).alias(c) for c in METRIC_COLUMNS[2:]])


def report_range_clear(report: DataFrame, lo: str, hi: str) -> DataFrame:
    """Report rows whose date text is not between ``lo`` and ``hi``, compared byte-wise."""
    in_range = F.coalesce(F.col("report_date").between(F.lit(lo), F.lit(hi)), F.lit(False))
    return report.where(~in_range).select(*METRIC_COLUMNS)


def refreshed_report_rows(report: DataFrame, mart: DataFrame, lo: str, hi: str) -> DataFrame:
    """Kept rows outside ``[lo, hi]`` plus the mart's rows inside it, all as text, unnumbered."""
    kept = report_range_clear(report, lo, hi)
    fresh = as_report_text(report_interval_filter(mart, lo, hi))
    return kept.unionByName(fresh)


def report_audit(report: DataFrame, mart: DataFrame, lo: DateLike, hi: DateLike) -> DataFrame:
    """Ticker days on which the published report and the mart disagree.

    ``status`` is the first that applies: ``unbacked`` (only the report has the day), ``missing`` (only the mart has
    it, within ``lo`` to ``hi``), ``outdated`` (some report row differs from the mart; ``outdated_cells`` names
    the columns) or ``repeated``. Cells compare as text. A day's report rows shrink to the smallest
    and largest text of each cell before they meet the mart, so many repeats of one row cost nothing.
    """
    key, cells = METRIC_COLUMNS[:2], METRIC_COLUMNS[2:]
    published = report.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in METRIC_COLUMNS)).groupBy(*key).agg(
        F.count(F.lit(1)).alias("report_rows"),
        *(f(c).alias(f"_{f.__name__}_{c}") for c in cells for f in (F.min, F.max)))
    current = as_report_text(mart).withColumn("_due", in_interval(F.col("report_date").cast("date"), lo, hi))
    both = published.join(current, key, "full")
    differs = [(F.col(f"_min_{c}") != F.col(c)) | (F.col(f"_max_{c}") != F.col(c)) for c in cells]
    outdated = F.concat_ws(",", *(F.when(d, F.lit(c)) for c, d in zip(cells, differs)))
    status = (F.when(F.col("_due").isNull(), "unbacked").when(F.col("report_rows").isNull(), F.when(F.col("_due"), "missing"))
              .when(outdated != "", "outdated").when(F.col("report_rows") > 1, "repeated"))
    return both.withColumn("status", status).where("status IS NOT NULL").select(
        *key, "status", F.coalesce("report_rows", F.lit(0)).alias("report_rows"),
        F.when(F.col("status") == "outdated", outdated).otherwise("").alias("outdated_cells"))
