"""Finding benchmark passages in training documents, to keep test items out of training.

The benchmark's word windows are hashed into a small filter that every task
holds; it grows with their number, up to 8 MB. Scanning a document looks each of its windows up there; the
few that pass are compared word by word with the benchmark's own windows.
"""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.common import let, materialise, window_hashes, words_of

# ASCII characters that are neither letters nor digits separate words.
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# The filter has 2^14 to 2^20 cells of 64 bits, and 16 bits or more a window up to four million windows. Then about one
# in 70 other windows passes; beyond, more do, which costs time but changes no result.
_CELL_BITS = range(14, 21)


def exact_words(text: Column) -> Column:
    """Words with A-Z lower-cased and every other character as it is."""
    return words_of(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), SEPARATOR)


def _loose_words(text: Column) -> Column:
    # Lower-casing all letters is much faster and can only add candidates, once the
    # lower-case sigma no longer depends on the letters around it.
    return words_of(F.replace(F.lower(text), F.lit("ς"), F.lit("σ")), SEPARATOR)


def _places(h: Column, size: int) -> list[tuple[Column, Column]]:
    """Two (cell, bit) places of a hash in a filter of ``2 ** size`` cells."""
    part = lambda shift, bits: F.shiftrightunsigned(h, shift).bitwiseAND(F.lit((1 << bits) - 1)).cast("int")
    return [(part(0, size), part(size, 6)), (part(size + 6, size), part(2 * size + 6, 6))]


def filter_size(windows: int) -> int:
    """The size, as a power of two, of the filter for so many windows."""
    return min(max((windows // 4).bit_length(), _CELL_BITS[0]), _CELL_BITS[-1])


def _filter_of(hashes: DataFrame, size: int) -> Column:
    """The filter that holds every ``h`` of ``hashes``, as an array of ``2 ** size`` numbers."""
    places = hashes.select(F.explode(F.array(*(F.struct(c.alias("cell"), b.alias("bit")) for c, b in _places(F.col("h"), size)))).alias("p"))
    cells = places.groupBy("p.cell").agg(F.expr("bit_or(shiftleft(1L, p.bit))").alias("bits")).toArrow()
    table = np.zeros(1 << size, np.int64)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return F.from_json(F.lit(str(table.tolist())), "array<bigint>")


def benchmark_windows(benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Distinct ``(item_id, size, h, window)``: the word windows of each item; a shorter item is one window."""
    words = materialise(benchmark.select("item_id", exact_words(F.col("text")).alias("w"), _loose_words(F.col("text")).alias("loose"))
                        .where("size(w) > 0").withColumn("size", F.least(F.size("w"), F.lit(width))), "benchmark")
    sizes = [r[0] for r in words.select("size").distinct().collect()]  # at most ``width`` of them
    parts = [words.where(F.col("size") == n).select("item_id", "size", F.posexplode(window_hashes(F.col("loose"), n)).alias("at", "h"), "w")
             .select("item_id", "size", "h", F.array_join(F.slice("w", F.col("at") + 1, n), " ").alias("window")) for n in sizes]
    if not parts:
        return words.select("item_id", "size", F.lit(0).cast("bigint").alias("h"), F.lit("").alias("window"))
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return materialise(whole.distinct(), "benchmark-windows")


def _candidates(text: Column, words: Column, size: int, held: Column, held_size: int) -> Column:
    """Windows of ``size`` words whose hash is in the filter ``held`` of ``held_size``, as structs ``(at, size, window)``."""
    def passing(h: Column) -> Column:
        def found(i: Column) -> Column:
            (c1, b1), (c2, b2) = _places(F.get(h, i), held_size)
            return (F.getbit(F.get(held, c1), b1) == 1) & (F.getbit(F.get(held, c2), b2) == 1)
        return F.when(F.size(h) > 0, F.filter(F.sequence(F.lit(0), F.size(h) - 1), found)).otherwise(F.array().cast("array<int>"))

    return let(let(window_hashes(words, size), passing), lambda places: F.when(
        F.size(places) > 0, let(exact_words(text), lambda w: F.transform(places, lambda i: F.struct(
            i.alias("at"), F.lit(size).alias("size"), F.array_join(F.slice(w, i + 1, size), " ").alias("window"))))
    ).otherwise(F.array().cast("array<struct<at:int,size:int,window:string>>")))


def covered_words(hits: Column) -> Column:
    """How many words the windows ``(at, size)`` cover together."""
    state = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(F.sort_array(hits), state, lambda s, x: F.struct(
        (s["n"] + F.greatest(F.lit(0), x["at"] + x["size"] - F.greatest(x["at"], s["end"]))).alias("n"),
        F.greatest(s["end"], x["at"] + x["size"]).alias("end")), lambda s: s["n"])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10,
                            carried: list[str] | None = None) -> DataFrame:
    """Each row of ``docs`` as the struct ``doc``, with ``n_words``, ``hits``, ``n_hit`` and ``item_ids``.

    A window is ``width`` consecutive words of one ``benchmark(item_id, text)`` item, or all words
    of a shorter one. ``hits`` lists where windows occur in the whole text as ``(at, size)`` in
    words, ``n_hit`` counts the words they cover, ``item_ids`` names their items as sorted strings;
    items without an id are found but not named. NULL texts have no words. Repeated rows all stay.
    ``doc`` holds the ``carried`` columns, or all.
    """
    windows = benchmark_windows(benchmark, width)
    held_size = filter_size(windows.count())
    held = _filter_of(windows.select("h"), held_size)
    sizes = sorted(r[0] for r in windows.select("size").distinct().collect())
    text = F.col("text")
    found = let(held, lambda f: let(_loose_words(text), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.flatten(F.array(*(_candidates(text, w, n, f, held_size) for n in sizes or [width]))).alias("candidates"))))
    scanned = materialise(docs.select(F.struct(*(carried or ["*"])).alias("doc"), found.alias("found"), F.monotonically_increasing_id().alias("row")), "scanned")
    near = scanned.where("size(found.candidates) > 0").select("row", F.explode("found.candidates").alias("c"))
    matched = near.select("row", "c.at", "c.size", "c.window").join(windows.select("item_id", "size", "window"), ["size", "window"])
    hits = materialise(matched.groupBy("row").agg(
        F.collect_set(F.struct("at", "size")).alias("hits"), F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")), "hits")
    return scanned.join(hits, "row", "left").select(
        "doc", "found.n_words", "hits", F.coalesce(covered_words(F.col("hits")), F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window; their columns are unchanged."""
    return find_benchmark_passages(docs, benchmark, width).where("n_hit = 0").select("doc.*")
