"""barsmith: daily market-bar analytics on Spark.

Ingest open/high/low/close/volume bars for any number of tickers, replace
date ranges in the raw store, stage prices as exact cents, compute
day-over-day changes and trailing averages over trading rows, and publish
sorted date-range reports. Every step is a DataFrame transformation; the
jobs in :mod:`barsmith.plans` persist results with atomic table swaps.
"""

__version__ = "0.1.0"
