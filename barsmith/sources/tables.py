"""Reading the market tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table, ``<folder>/<name>.parquet``.

    Columns are selected later by name, so the scan only reads what the
    query projects and Parquet filter pushdown applies.
    """
    return spark.read.parquet(table_path(folder, name))
