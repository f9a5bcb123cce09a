"""Numbering rows in a total order without funnelling them through one task.

A global ``row_number()`` window has no partition key, so Spark would move
every row into a single task. Instead the rows are range-partitioned and
sorted, materialised once so every later read sees the same placement, and
numbered as the count of rows in earlier partitions plus the position within
the partition. Only one count per partition, a table bounded by the number of
partitions, is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.session import cut_lineage

# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def number_rows(df: DataFrame, order: list[Column], name: str = "row_no") -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... following ``order``; the order must be total."""
    # A per-row tiebreaker lets the range partitioner split runs of equal keys,
    # such as many identical rows, across partitions.
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    tagged = cut_lineage(tied.orderBy(*order, "_tie").drop("_tie").select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid")))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_part", F.coalesce(before, F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), _PARTITION_SHIFT)
    numbered = tagged.join(F.broadcast(offsets), "_part")
    cols = [c for c in df.columns]
    return numbered.select((F.col("_offset") + local + 1).cast("int").alias(name), *cols)
