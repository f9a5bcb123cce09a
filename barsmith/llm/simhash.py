"""SimHash fingerprints and near-duplicate groups by generalised pigeonhole search.

Two fingerprints within ``max_distance`` bits must be close in at least one
part of the bits. The 64 bits are grouped into parts, correlated bits
together, and every fingerprint searches each part within a threshold of its
own. The thresholds of one fingerprint add up to ``max_distance - parts + 1``,
which no neighbour can escape; a dynamic program picks the split that promises
the fewest probes and candidates, so a fingerprint whose value of one part is
very common searches the other parts more widely instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.llm.common import materialise
from barsmith.llm.components import component_labels

BITS = 64
# Values of one part that at least this share of all fingerprints hold count as common;
# there can be no more of them than its inverse, whatever the size of the corpus.
COMMON_SHARE = 1 / 512


def fingerprint(text: str | None, shingle_words: int = 3, chunk: int = 1 << 15) -> int:
    """SimHash of the word shingles of ``text``: each bit is set if over half of the shingles' hashes set it.

    Letters A-Z are lower-cased; words are separated by ASCII white space. Repeated shingles
    count each time. A text with fewer words is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, chunk):
        part = words[at:min(at + chunk, count) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
        ones += np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with the SimHash of its whole ``text`` as a bigint column ``fingerprint``, replacing one of that name."""
    docs = docs.drop("fingerprint")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values.view(np.int64))], [*batch.schema.names, "fingerprint"])

    return docs.mapInArrow(add, T.StructType([*docs.schema, T.StructField("fingerprint", T.LongType())]))


def bit_groups(together: np.ndarray, total: int, parts: int) -> list[int]:
    """Masks that split the bits into ``parts`` groups of nearly equal size, correlated bits together.

    ``together[i, j]`` counts the fingerprints with bits i and j set. A group starts
    with the free bit that is most correlated with the other free bits and takes the
    bit closest to its members until it is full.
    """
    p = together / max(total, 1)
    each = np.diag(p)
    spread = np.sqrt(np.outer(each * (1 - each), each * (1 - each)))
    related = np.abs(np.divide(p - np.outer(each, each), spread, out=np.zeros_like(p), where=spread > 0))
    np.fill_diagonal(related, 0)
    free, masks = list(range(BITS)), []
    for k in range(parts):
        group = [max(free, key=lambda b: related[b, free].sum())]
        free.remove(group[0])
        while len(group) < BITS // parts + (k < BITS % parts):
            group.append(max(free, key=lambda b: related[b, group].sum()))
            free.remove(group[-1])
        masks.append(sum(1 << b for b in group))
    return masks


@lru_cache(maxsize=64)
def flips(mask: int, threshold: int) -> np.ndarray:
    """All ways to flip up to ``threshold`` bits of ``mask``."""
    bits = [1 << b for b in range(BITS) if mask >> b & 1]
    return np.array([sum(c) for n in range(threshold + 1) for c in combinations(bits, n)], np.uint64)


def allocate(costs: np.ndarray, total: int) -> np.ndarray:
    """Thresholds of each row with the smallest summed cost.

    ``costs[i, p, t + 1]`` is what row i pays for searching part p within t bits;
    t = -1 leaves the part out. Each row's thresholds add up to ``total``.
    """
    rows, parts, options = costs.shape
    best = np.full((rows, parts * options), np.inf)
    best[:, 0] = 0
    choice = np.zeros((parts, rows, parts * options), np.int8)
    for p in range(parts):
        new = np.full_like(best, np.inf)
        for t in range(options):
            with_t = np.full_like(best, np.inf)
            with_t[:, t:] = best[:, :best.shape[1] - t] + costs[:, p, t, None]
            better = with_t < new
            new[better] = with_t[better]
            choice[p][better] = t
        best = new
    at = np.full(rows, total + parts)
    picked = np.empty((rows, parts), np.int64)
    for p in reversed(range(parts)):
        picked[:, p] = choice[p][np.arange(rows), at]
        at = at - picked[:, p]
    return picked - 1


def _bits_together(points: DataFrame) -> tuple[np.ndarray, int]:
    """How many fingerprints set each pair of bits, and how many there are: 4,096 numbers at any corpus size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            sums += (bits.T @ bits).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(sums.ravel())], ["cell", "n"])

    cells = points.select("fingerprint").mapInArrow(count, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    table = np.zeros(BITS * BITS, np.int64)
    for cell, n in cells.collect():
        table[cell] = n
    return table.reshape(BITS, BITS), points.count()


def _common_values(points: DataFrame, masks: list[int], total: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each part, the values that at least ``COMMON_SHARE`` of the fingerprints have, with their counts."""
    found = []
    for mask in masks:
        common = (points.groupBy(F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("value"))
                  .count().where(F.col("count") >= max(2, total * COMMON_SHARE)).collect())
        found.append((np.array([r[0] for r in common], np.int64).view(np.uint64), np.array([r[1] for r in common], np.float64)))
    return found


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def links_within(points: DataFrame, max_distance: int = 3, parts: int = 2) -> DataFrame:
    """All pairs ``(a, b)`` of the distinct ``fingerprint`` values of ``points`` at ``max_distance`` bits or fewer.

    Every pair is found, since the search of either side within its thresholds
    reaches the other; the exact distance decides. Candidates meet in an
    equi-join on the part and its value. A pair may appear more than once.
    """
    together, total = _bits_together(points)
    masks = bit_groups(together, total, parts)
    common = _common_values(points, masks, total)

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                values = batch.column(0).slice(at, 2048).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
                costs = np.zeros((len(values), parts, max_distance + 2))
                for p, (mask, (known, counts)) in enumerate(zip(masks, common)):
                    away = np.bitwise_count((values[:, None] & np.uint64(mask)) ^ known[None, :])
                    for t in range(max_distance + 1):
                        ball = len(flips(mask, t))
                        near = ((away <= t) * counts).sum(1)
                        costs[:, p, t + 1] = ball + near + max(0, total - counts.sum()) * ball / 2.0 ** mask.bit_count()
                thresholds = allocate(costs, max_distance - parts + 1)
                for p, mask in enumerate(masks):
                    for t in range(max_distance + 1):
                        own = values[thresholds[:, p] == t]
                        if len(own):
                            keys = (own[:, None] & np.uint64(mask)) ^ flips(mask, t)[None, :]
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(np.full(keys.size, p, np.int32)), pa.array(keys.ravel().view(np.int64)),
                                 pa.array(np.repeat(own, keys.shape[1]).view(np.int64))], ["part", "value", "a"])

    probing = points.select("fingerprint").mapInArrow(probes, "part int, value bigint, a bigint")
    held = points.select(F.explode(F.array(*(
        F.struct(F.lit(p).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("value"))
        for p, mask in enumerate(masks)))).alias("k"), F.col("fingerprint").alias("b")).select("k.part", "k.value", "b")
    return (probing.join(held, ["part", "value"])
            .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
            .select("a", "b"))


def near_duplicate_groups(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """``(fingerprint, root, component_id)`` for every distinct fingerprint of ``prints(doc_id, fingerprint)``.

    Fingerprints at ``max_distance`` bits or fewer are linked, and groups follow links
    of links: all of a group share a ``root``. ``component_id`` is the smallest ``doc_id`` of the whole group; a NULL id counts as none.
    """
    points = materialise(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprints")
    roots = component_labels(links_within(points, max_distance))
    rooted = points.join(roots, points["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    first = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return rooted.join(first, "root").select("fingerprint", "root", "component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    NULL and empty texts have fingerprint zero and are linked like any other;
    repeated rows are all returned. An empty table gives no rows.
    """
    prints = materialise(with_fingerprint(docs.select("doc_id", "text"), shingle_words).drop("text"), "simhash")
    return prints.join(near_duplicate_groups(prints, max_distance), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` without the near duplicates: of each group the row with the smallest ``doc_id`` stays.

    Of several rows with that id one stays, and rows without an id go before none of the others.
    All columns are returned unchanged.
    """
    marked = with_fingerprint(docs.select("text", F.struct("*").alias("doc")), shingle_words).select(
        "doc", "fingerprint", F.monotonically_increasing_id().alias("row"))
    rows = materialise(marked, "simhash")
    prints = rows.select(F.col("doc.doc_id").alias("doc_id"), "fingerprint", "row")
    roots = near_duplicate_groups(prints, max_distance).select("fingerprint", "root")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    kept = prints.groupBy("fingerprint").agg(first).join(roots, "fingerprint").groupBy("root").agg(F.min("first").alias("first"))
    dropped = materialise(prints.select("row").join(kept.select("first.row"), "row", "left_anti"), "near-duplicates")
    return rows.join(dropped, "row", "left_anti").select("doc.*")
