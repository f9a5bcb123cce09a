"""The highest-scoring documents of a corpus for each text of a set of queries.

Every task turns its documents into impact lists: for each term, the documents holding it from
the highest impact down. A query reads its terms' lists by the Best Position Algorithm. A
document met in one list is scored in full at once, which also marks its places in
the query's other lists as seen. A list's best position is the end of its longest seen
beginning; the next places are read from there on. No document still unseen can score
more than the sum of the impacts that follow the best positions, so a query stops as
soon as that sum is strictly below the score of its last place.

Documents are never grouped by term, so a term that most of them hold is spread over all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.common import materialise
from barsmith.llm.word_arrays import bytes_outside, slices, split_words

# Terms consist of ASCII letters and digits and of all characters outside ASCII.
SEPARATORS = bytes_outside((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A))
POSTINGS_AT_ONCE = 2_000_000
NO_ID = -2 ** 63
INDEX = "doc_id bigint, n bigint, terms array<int>, times array<int>"


def term_counts(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Of each document its number of terms ``n``, and which ``terms`` of ``vocabulary`` it holds how many ``times``."""
    known = pa.array(vocabulary, pa.large_string())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, counts = split_words(part.column("text"), SEPARATORS, lower=True)
                term = pc.fill_null(pc.index_in(words, value_set=known), -1).to_numpy()
                held = term >= 0
                keys = np.repeat(np.arange(len(counts)), counts)[held] * len(vocabulary) + term[held]
                keys, times = np.unique(keys, return_counts=True)
                row, term = np.divmod(keys, max(1, len(vocabulary)))
                at = pa.array(np.append(0, np.cumsum(np.bincount(row, minlength=len(counts)))), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts.astype(np.int64)),
                     *(pa.ListArray.from_arrays(at, pa.array(x, pa.int32())) for x in (term, times))],
                    ["doc_id", "n", "terms", "times"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.col("text").cast("string").alias("text")).mapInArrow(count, INDEX)


class ImpactLists:
    """The impact lists of some documents, and each document's places in them."""

    def __init__(self, doc_ids: np.ndarray, starts: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        """Document ``d`` holds ``terms[starts[d]:starts[d + 1]]``; documents are in ascending order of id."""
        self.doc_ids, self.starts, self.terms = doc_ids, starts, terms
        doc = np.repeat(np.arange(len(doc_ids), dtype=np.int32), np.diff(starts))
        order = np.lexsort((-impacts, terms))
        self.docs, self.impacts = doc[order], np.append(impacts[order], 0)
        self.place = np.empty(len(terms), np.int64)
        self.place[order] = np.arange(len(terms))
        self.lists = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.seen = np.zeros(len(terms) + 1, bool)
        self.met = np.zeros(len(doc_ids), bool)

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of documents that score above 0, among them the ``k`` best that reach ``least``.

        ``weights`` belong to the query's distinct ``terms``.
        """
        position, ends = self.lists[terms], self.lists[terms + 1]
        weight_of = np.zeros(len(self.lists), np.int64)
        weight_of[terms] = weights
        found, scores, marked, step = [], [], [], 16
        while True:
            following = np.where(position < ends, self.impacts[position], 0)
            if (following * weights).sum() < max(least, 1):
                break
            # The next unseen places of every list, more in each round.
            ahead = [np.arange(a, min(a + step, b)) for a, b in zip(position.tolist(), ends.tolist()) if a < b]
            ahead = np.concatenate(ahead)
            docs = self.docs[ahead[~self.seen[ahead]]]
            docs = np.unique(docs[~self.met[docs]])
            self.met[docs] = True

            sizes = self.starts[docs + 1] - self.starts[docs]
            rows = np.repeat(self.starts[docs] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            weight = weight_of[self.terms[rows]]
            rows, weight, owner = rows[weight > 0], weight[weight > 0], np.repeat(np.arange(len(docs)), sizes)[weight > 0]
            places = self.place[rows]
            self.seen[places] = True
            score = np.zeros(len(docs), np.int64)
            np.add.at(score, owner, weight * self.impacts[places])
            found.append(docs), scores.append(score), marked.append(places)

            for i, (a, b) in enumerate(zip(position.tolist(), ends.tolist())):
                while a < b and self.seen[a]:
                    unseen = np.flatnonzero(~self.seen[a:min(a + 4 * step, b)])
                    a = a + int(unseen[0]) if len(unseen) else min(a + 4 * step, b)
                position[i] = a
            score = np.concatenate(scores)
            if len(score) >= k:
                least = max(least, int(np.partition(score, -k)[-k]))
            step *= 2
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        docs, score = np.concatenate(found), np.concatenate(scores)
        self.met[docs] = False
        self.seen[np.concatenate(marked)] = False
        good = score >= max(least, 1)
        return self.doc_ids[docs[good]], score[good]


def _best_of_task(queries: list[tuple[np.ndarray, np.ndarray]], n_terms: int, n_docs: int, all_terms: int, k: int):
    """A function for ``mapInArrow`` that ranks the documents of one task for all ``queries``."""
    def lists_of(parts: list[pa.RecordBatch]) -> ImpactLists:
        table = pa.Table.from_batches(parts).combine_chunks()
        ids = pc.fill_null(table["doc_id"], NO_ID)
        table = table.take(pc.sort_indices(ids)).combine_chunks()
        ids, n = (pc.fill_null(table[c], NO_ID).to_numpy() for c in ("doc_id", "n"))
        terms, times = (table[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
        sizes = pc.list_value_length(table["terms"]).to_numpy()
        length = np.repeat(75 + 25 * n * n_docs // all_terms, sizes)
        impacts = 10 ** 9 * times // (1000 * times + 12 * length)
        return ImpactLists(ids, np.append(0, np.cumsum(sizes)), terms, impacts, n_terms)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(queries)

        def read(parts: list[pa.RecordBatch]) -> None:
            lists = lists_of(parts)
            for i, (terms, weights) in enumerate(queries):
                ids, scores = best[i]
                found = lists.best(terms, weights, k, int(scores[-1]) if len(scores) == k else 0)
                ids, scores = np.append(ids, found[0]), np.append(scores, found[1])
                order = np.lexsort((ids, -scores))[:k]
                best[i] = ids[order], scores[order]

        waiting, held = [], 0
        for batch in batches:
            waiting.append(batch)
            held += len(batch.column("terms").flatten())
            if held >= POSTINGS_AT_ONCE:
                read(waiting)
                waiting, held = [], 0
        if held:
            read(waiting)
        sizes = [len(ids) for ids, _ in best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(queries)), sizes)), *(pa.array(np.concatenate([none, *x])) for x in zip(*best))],
            ["query", "doc_id", "score"])

    return rank


def _keep_best(ranked: DataFrame, k: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, terms_at_once: int = 1_000_000) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; whole texts are searched
    and other columns ignored. A term's weight falls with the number of documents that hold it, and
    its impact in a document grows with its share there. Scores are whole numbers above 0; among equal
    ones the smaller ``doc_id`` comes first, and a NULL id before all others. NULL and empty texts
    match nothing. Repeated documents are ranked one by one, repeated items once. Items are
    searched in blocks of about ``terms_at_once`` terms, each with one reading of ``docs``.
    """
    items = items.select("item_id", F.col("text").cast("string").alias("text")).where("text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // (4 * terms_at_once) + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return reduce(DataFrame.unionByName, (_rank_block(docs, items.where(block == b), k) for b in range(blocks)))


def _rank_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    asked = items.orderBy("item_id", "text").collect()
    words, counts = split_words(pa.array([r.text for r in asked], pa.string()), SEPARATORS, lower=True)
    coded = words.dictionary_encode()
    vocabulary = coded.dictionary.to_pylist()

    index = materialise(term_counts(docs, vocabulary), "term-counts")
    n_docs, all_terms = index.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
    holding = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(vocabulary))], np.int64)

    queries = []
    for terms in np.split(coded.indices.to_numpy().astype(np.int64), np.cumsum(counts)[:-1]):
        terms, times = np.unique(terms, return_counts=True)
        weight = weights[terms] * times
        queries.append((terms[weight > 0], weight[weight > 0]))
    found = index.select("doc_id", "n", "terms", "times").mapInArrow(
        _best_of_task(queries, len(vocabulary), n_docs, all_terms or 1, k), "query bigint, doc_id bigint, score bigint")
    # Many tasks each have k rows for every item; a first round thins them out in groups of tasks.
    grouped = found.withColumn("part", F.spark_partition_id() % 256)
    best = _keep_best(_keep_best(grouped, k, "query", "part"), k, "query")
    ids = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(asked)], f"query bigint, item_id {items.schema['item_id'].dataType.simpleString()}")
    return best.join(ids, "query").select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
