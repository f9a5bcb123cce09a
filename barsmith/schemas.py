"""Schemas of the tables the library reads and writes, in column order."""

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 2)
DELTA = T.DecimalType(19, 2)
AVERAGE = T.DecimalType(38, 18)

RAW_COLUMNS = ["date", "open", "high", "low", "close", "volume", "ticker"]
RAW = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("ticker", T.StringType()),
])

# Staging puts close ahead of high and low.
STAGED_COLUMNS = ["report_date", "open_price", "close_price", "high_price",
                  "low_price", "volume", "ticker"]
STAGED = T.StructType([
    T.StructField("report_date", T.DateType()),
    T.StructField("open_price", PRICE),
    T.StructField("close_price", PRICE),
    T.StructField("high_price", PRICE),
    T.StructField("low_price", PRICE),
    T.StructField("volume", T.DoubleType()),
    T.StructField("ticker", T.StringType()),
])

METRIC_COLUMNS = ["ticker", "report_date", "close_price", "close_price__dod_delta",
                  "close_price__avg_prev20days", "close_price__avg_prev50days"]

# The published report: every cell is text, the date is the second column.
REPORT = T.StructType([T.StructField(c, T.StringType()) for c in METRIC_COLUMNS])

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("range_start", T.DateType()),
    T.StructField("range_end", T.DateType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("run_kind", T.StringType()),
])

LANDED_LINES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])
