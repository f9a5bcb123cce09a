"""Stretches of a text that repeat the same few words over and over.

Such runs come from broken scrapers, spam and looping generators. A run has a period ``q``: words
``q`` apart are equal. It counts if it holds at least four periods and six words.

Seeds are equal word sequences (grams) at two places of one text. A run with a period from
``2^j`` to ``2^(j+1) - 1`` overlaps itself, shifted by its period, in at least ``3 * 2^j`` words.
So grams of that length find it, and because they are longer than the period, each
occurrence inside the run is followed by the next exactly one period later. Comparing only
neighbouring occurrences is therefore enough: the work grows with the words, not with
the pairs of equal grams, however often a gram occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from barsmith.llm.word_arrays import slices, split_words

LEAST_WORDS = 6
LEAST_PERIODS = 4
RUNS = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")]))


def _ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Numbers from 0 that are equal exactly where both inputs are."""
    return np.unique(first * (int(second.max(initial=0)) + 1) + second, return_inverse=True)[1]


def _matched_until(words: np.ndarray, at: int, lag: int, end: int) -> int:
    """The first place from ``at`` on whose word differs from the one ``lag`` later, at most ``end - lag``."""
    step = 64
    while at < end - lag:
        stop = min(at + step, end - lag)
        differing = np.flatnonzero(words[at:stop] != words[at + lag:stop + lag])
        if len(differing):
            return at + int(differing[0])
        at, step = stop, 2 * step
    return at


def runs_of(words: np.ndarray, row: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs in ``words``, numbers that stand for the words of consecutive texts.

    ``row`` is the text of each word and ``ends`` the place after each text's last word. Runs
    are sorted by start, then period.
    """
    found: list[tuple[int, int, int]] = []
    size, period = 3, 1
    at = np.flatnonzero(row[size - 1:] == row[:len(row) - size + 1]) if len(words) >= size else np.zeros(0, np.int64)
    gram = _ranks(_ranks(words[at], words[at + 1]), words[at + 2])
    while len(at):
        order = np.argsort(gram, kind="stable")
        here, later = at[order[:-1]], at[order[1:]]
        repeated = (gram[order[:-1]] == gram[order[1:]]) & (row[here] == row[later])
        here, later = here[repeated], later[repeated]

        lag = later - here
        seeds = np.flatnonzero((period <= lag) & (lag < 2 * period))
        seeds = seeds[np.lexsort((here[seeds], lag[seeds]))]
        starts, lags = here[seeds], lag[seeds]
        fresh = np.ones(len(seeds), bool)  # the seed before it lies on the same diagonal
        fresh[1:] = (lags[1:] != lags[:-1]) | (starts[1:] != starts[:-1] + 1)
        covered: dict[int, int] = {}  # for each lag, how far its diagonals are compared
        for start, q in zip(starts[fresh].tolist(), lags[fresh].tolist()):
            if start >= covered.get(q, 0):
                covered[q] = until = _matched_until(words, start, q, int(ends[row[start]]))
                if until - start + q >= max(LEAST_WORDS, LEAST_PERIODS * q):
                    found.append((start, until - start + q, q))

        # Grams of twice the length repeat only where both halves do.
        ranks = np.full(len(words), -1)
        alive = np.zeros(len(words), bool)
        alive[here] = alive[later] = True
        ranks[at] = gram
        at = at[alive[at]]
        at = at[at + size < len(words)]
        at = at[alive[at + size] & (row[at] == row[at + size])]
        gram = _ranks(ranks[at], ranks[at + size])
        size, period = 2 * size, 2 * period
    return sorted(found, key=lambda run: (run[0], run[2]))


def find_periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the periodic ``runs`` of every whole text and the text ``collapsed`` to one period of each.

    Words are separated by ASCII white space and numbered from 0. ``runs`` holds ``start``,
    ``length`` and ``period`` in words, by start, then period. ``collapsed`` leaves out what
    follows the first period of any run and joins the kept words by one space. NULL and empty texts
    have no runs and an empty ``collapsed``; repeated rows each get their own result, and an empty table stays empty.
    Columns named ``runs`` or ``collapsed`` are replaced, all others are kept.
    """
    docs = docs.drop("runs", "collapsed")
    names = docs.columns
    place = names.index(text)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Column names may repeat or clash, so only the text is looked up, by its place.
            keyed = pa.RecordBatch.from_arrays(
                [batch.column(place), pa.array(np.arange(batch.num_rows))], ["text", "row"])
            for part in slices(keyed):
                first = part.column("row")[0].as_py()
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(first, part.num_rows).columns, *_search_texts(part.column("text"))],
                    [*names, "runs", "collapsed"])

    return docs.mapInArrow(search, T.StructType(
        [*docs.schema, T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())]))


def _search_texts(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    words, counts = split_words(texts)
    ends = np.cumsum(counts)
    row = np.repeat(np.arange(len(counts)), counts)
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    found = np.array(runs_of(codes, row, ends), np.int64).reshape(-1, 3)
    start, length, period = found.T

    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    at = np.append(0, np.cumsum(np.bincount(row[kept], minlength=len(counts))))
    rest = words.filter(pa.array(kept)).cast(pa.string())
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(at, pa.int32()), rest), " ")

    text = row[start]
    fields = [pa.array(x) for x in (start - (ends - counts)[text], length, period)]
    at = np.append(0, np.cumsum(np.bincount(text, minlength=len(counts))))
    runs = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    return runs, collapsed
