"""Small helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.session import scratch_folder

# The white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE = r"[\x20\x09-\x0D]+"


_watching: list[list[str]] = []  # the open blocks of written_tables


def materialise(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back.

    Later steps read the files instead of computing ``df`` again, also after
    an executor is lost, and Spark plans them with the table's real size.
    """
    path = scratch_folder(df.sparkSession, label)
    df.write.parquet(path)
    for paths in _watching:
        paths.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def written_tables() -> Iterator[list[str]]:
    """The paths of the tables that :func:`materialise` writes inside the block."""
    paths: list[str] = []
    _watching.append(paths)
    try:
        yield paths
    finally:
        _watching.pop()


def remove_tables(paths: list[str], needed: DataFrame) -> list[str]:
    """Removes tables that :func:`materialise` wrote, and returns those that stay because ``needed`` reads them."""
    spark, read = needed.sparkSession, needed.inputFiles()
    kept = [path for path in paths if any(f"/{path.rpartition('/')[2]}/" in file for file in read)]
    for path in paths:
        if path not in kept:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return kept


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it.

    Spark copies an expression into every place that refers to it, which would
    compute it anew for each element inside a higher-order function.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column, separator: str = ASCII_SPACE) -> Column:
    """The non-empty pieces of ``text`` between matches of ``separator``; NULL text has none."""
    pieces = F.split(F.coalesce(text, F.lit("")), separator)
    return F.filter(pieces, lambda w: w != "")


def window_hashes(words: Column, width: int) -> Column:
    """Hashes of all runs of ``width`` consecutive words, in order; none if there are fewer words.

    Neighbouring hashes are combined until they span the width, so the cost of a
    word grows with the logarithm of the width.
    """
    def widened(hashes: Column, by: int) -> Column:
        return let(hashes, lambda h: F.zip_with(
            h, F.slice(h, by + 1, F.greatest(F.size(h) - by, F.lit(0))), lambda x, y: F.xxhash64(x, y)))

    hashes, span = F.transform(words, lambda w: F.xxhash64(w)), 1
    while span < width:
        hashes, span = widened(hashes, min(span, width - span)), min(2 * span, width)
    return let(hashes, lambda h: F.slice(h, 1, F.greatest(F.size(h) - width + 1, F.lit(0))))


def running(values: Column, start: int, combine: Callable[[Column, Column], Column], block: int = 128) -> Column:
    """For each of the int ``values`` what ``combine`` makes of ``start`` and all values up to it, such as running sums.

    Appending to an array copies it, so blocks are scanned first and then carried on: the cost hardly exceeds the length.
    """
    def scan(items: Column) -> Column:
        def add(done: Column, x: Column) -> Column:
            return F.concat(done, F.array(combine(F.coalesce(F.get(F.slice(done, -1, 1), F.lit(0)), F.lit(start)), x)))
        return F.aggregate(items, F.array().cast("array<int>"), add)

    def carried(parts: Column) -> Column:
        ends = scan(F.transform(parts, lambda part: F.element_at(part, -1)))
        return let(ends, lambda e: F.flatten(F.transform(parts, lambda part, i: F.when(i == 0, part).otherwise(
            F.transform(part, lambda x: combine(F.get(e, i - 1), x))))))

    def blocks(all_values: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(all_values), F.lit(block))
        return let(F.transform(firsts, lambda i: scan(F.slice(all_values, i, F.lit(block)))), carried)

    return let(values, lambda v: F.when(F.size(v) > block, blocks(v)).otherwise(scan(v)))


def spans_of(text: Column, pattern: str, group: int = 0) -> Column:
    """The leftmost non-overlapping matches of ``pattern`` as structs ``(start, end, value)``.

    Positions count code points from 0, the end is exclusive; ``value`` is the
    text of ``group``. The pattern must not match the empty string.
    The gaps between the matches and the matches themselves alternate, so a
    match ends after as many gaps and matches as there are up to it.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    items = F.arrays_zip(gaps.alias("gap"), F.transform(whole, F.length).alias("size"), value.alias("value"))
    matches = F.filter(items, lambda x: x["size"].isNotNull())

    def placed(m: Column) -> Column:
        ends = running(F.transform(m, lambda x: x["gap"] + x["size"]), 0, lambda a, b: a + b)
        return F.transform(F.arrays_zip(m.alias("m"), ends.alias("end")), lambda x: F.struct(
            (x["end"] - x["m"]["size"]).alias("start"), x["end"].alias("end"), x["m"]["value"].alias("value")))

    return let(matches, placed)
