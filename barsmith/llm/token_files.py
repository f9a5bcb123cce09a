"""Token ids of a corpus in compressed files that can be read in independent blocks.

Files follow the order of ``doc_id``. Each row of a file is a block of whole
documents, coded with one canonical Huffman code for the corpus; known bit
offsets inside the block let a reader start in many places at once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from sys import getsizeof

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barsmith.llm.common import materialise
from barsmith.llm.word_arrays import slices
from barsmith.llm.huffman import Codebook, code_lengths

BLOCK_TOKENS = 1 << 16
WORDS_AT_ONCE = 20_000
WORD_BYTES = 120  # a remembered word's place in the tables, besides its text and ids
BLOCKS = ("file int, block int, first bigint, n_tokens int, doc_ids array<bigint>, sizes array<int>, "
          "offsets array<bigint>, bits binary")
ROWS = "doc_id bigint, file int, first bigint, n_tokens bigint, token_ids binary"


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words.

    The tokenizer lower-cases, splits at white space and between letters and full stops or
    commas before it merges anything, so a text's ids are those of its words in order.
    Its file must describe such a tokenizer.
    """

    def __init__(self, path: str, remembered_bytes: int = 1 << 27):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.remembered_bytes = Tokenizer.from_file(path), remembered_bytes
        # ``places`` numbers the known words; word i has ``sizes[i]`` ids in ``pool`` from ``starts[i]``.
        self.places: dict[str, int] = {}
        self.pool = np.zeros(0, np.uint32)
        self.starts = self.sizes = np.zeros(0, np.int64)
        self.held = 0  # bytes, roughly

    def ids_at(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words at ``places``, and where each word's begin, with the end of the last."""
        each = self.sizes[places]
        before = np.concatenate([[0], np.cumsum(each)])
        return self.pool[np.repeat(self.starts[places] - before[:-1], each) + np.arange(before[-1])], before

    def forget_all_but(self, words: list[str]) -> None:
        at = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        pool, before = self.ids_at(at)
        self.places = dict(zip(words, range(len(words))))
        self.pool, self.sizes, self.starts = pool, np.diff(before), before[:-1]
        self.held = pool.nbytes + sum(getsizeof(w) + WORD_BYTES for w in words)

    def places_of(self, words: list[str]) -> np.ndarray:
        if self.held > self.remembered_bytes:
            self.forget_all_but([w for w in words if w in self.places])
        new = [w for w in words if w not in self.places]
        sizes, pools = [self.sizes], [self.pool]
        # The tokenizer returns far more than ids for each word, so only a few words are in its hands at once.
        for at in range(0, len(new), WORDS_AT_ONCE):
            found = [x.ids for x in self.tokenizer.encode_batch_fast(new[at:at + WORDS_AT_ONCE], add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            pools.append(np.fromiter(chain.from_iterable(found), np.uint32, int(sizes[-1].sum())))
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
        self.sizes, self.pool = np.concatenate(sizes), np.concatenate(pools)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.held += sum(x.nbytes for x in pools[1:]) + sum(getsizeof(w) + WORD_BYTES for w in new)
        return np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))

    def words_of(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All words of ``texts`` in order, and how many each text has."""
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # special tokens are written in exact case
            texts = pc.ascii_lower(texts)
        parted = pc.replace_substring_regex(texts, r"([0-9A-Za-zÀ-ÖØ-öø-ÿ])([.,]+\s)", r"\1 \2")
        lists = pc.ascii_split_whitespace(parted.cast(pa.large_string()))
        return lists.flatten(), pc.list_value_length(lists).to_numpy()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts``, ``end_id`` after each text, and where each text ends."""
        words, counts = self.words_of(pc.fill_null(texts, ""))
        words = words.dictionary_encode()
        at = self.places_of(words.dictionary.to_pylist())[words.indices.to_numpy()]
        flat, before = self.ids_at(at)
        ends = before[np.cumsum(counts)]
        return np.insert(flat, ends, end_id), ends + np.arange(1, len(ends) + 1)


@lru_cache(maxsize=2)
def load_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for each Python worker, so that its remembered words outlast a task."""
    return WordEncoder(tokenizer_file)


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """``(doc_id, token_ids)`` of ``docs(doc_id, text)`` with ``end_id`` after each text.

    Ids are packed little-endian unsigned integers of 16 bits if the vocabulary allows it,
    else of 32. NULL and empty texts consist of the end id.
    """
    kind = _packing(tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                ids, ends = load_encoder(tokenizer_file).encode(part.column("text"), end_id)
                packed = [x.tobytes() for x in np.split(ids.astype(kind), ends[:-1])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "token_ids"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        encode, "doc_id bigint, token_ids binary")


def _packing(tokenizer_file: str) -> str:
    return "<u2" if load_encoder(tokenizer_file).tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


def count_ids(encoded: DataFrame, kind: str) -> np.ndarray:
    """How often each id occurs in the whole corpus; as long as the vocabulary, whatever the corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for value in batch.column(0):
                found = np.bincount(np.frombuffer(value.as_py(), kind))
                if len(found) > len(total):
                    total = np.pad(total, (0, len(found) - len(total)))
                total[:len(found)] += found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    rows = encoded.select("token_ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n")).collect()
    counts = np.zeros(max((r[0] for r in rows), default=0) + 1, np.int64)
    for i, n in rows:
        counts[i] = n
    return counts


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int, file_tokens: int = 1 << 24) -> np.ndarray:
    """Writes the ids of ``docs`` under ``path`` and returns the code lengths that readers need.

    Documents are in ascending order of ``doc_id`` (NULL first; equal ids in any order), in
    files of about ``file_tokens`` tokens. An empty table gives files without blocks.
    """
    kind = _packing(tokenizer_file)
    encoded = materialise(encode_documents(docs, tokenizer_file, end_id), "token-ids")
    counts = count_ids(encoded, kind)
    lengths = code_lengths(counts, max(16, int(np.count_nonzero(counts)).bit_length()))
    files = int(counts.sum()) // file_tokens + 1

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book, first, block = Codebook.of(lengths), 0, 0
        waiting: list[np.ndarray] = []
        names: list[int | None] = []

        def close(file: int) -> pa.RecordBatch:
            nonlocal first, block
            ids = np.concatenate(waiting)
            bits, offsets = book.encode(ids)
            row = {"file": file, "block": block, "first": first, "n_tokens": len(ids), "doc_ids": list(names),
                   "sizes": [len(x) for x in waiting], "offsets": offsets, "bits": bits}
            first, block = first + len(ids), block + 1
            waiting.clear(), names.clear()
            return pa.RecordBatch.from_pylist([row], _BLOCK_SCHEMA)

        file, size = 0, 0
        for batch in batches:
            for doc_id, packed, file in zip(*(batch.column(c) for c in ("doc_id", "token_ids", "file"))):
                waiting.append(np.frombuffer(packed.as_py(), kind))
                names.append(doc_id.as_py())
                size += len(waiting[-1])
                if size >= BLOCK_TOKENS:
                    yield close(file.as_py())
                    size = 0
        if waiting:
            yield close(file.as_py())

    (encoded.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
     .withColumn("file", F.spark_partition_id()).mapInArrow(write, BLOCKS).write.parquet(path))
    return lengths


_BLOCK_SCHEMA = pa.schema([
    ("file", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int32()),
    ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("offsets", pa.list_(pa.int64())), ("bits", pa.binary())])


def read_token_files(spark: SparkSession, path: str, lengths: np.ndarray) -> DataFrame:
    """``(doc_id, start, n_tokens, token_ids)`` of every document under ``path``.

    ``start`` counts the tokens of all documents before it, ``token_ids`` are packed
    little-endian unsigned 32-bit integers. Blocks are decoded independently.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook.of(lengths)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                ids = book.decode(row["bits"].as_py(), row["offsets"].values.to_numpy(), row["n_tokens"].as_py())
                sizes = row["sizes"].values.to_numpy().astype(np.int64)
                ends = np.cumsum(sizes)
                packed = [x.astype("<u4").tobytes() for x in np.split(ids, ends[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"].values, pa.array(np.full(len(sizes), row["file"].as_py(), np.int32)),
                     pa.array(row["first"].as_py() + ends - sizes), pa.array(sizes), pa.array(packed, pa.binary())],
                    ["doc_id", "file", "first", "n_tokens", "token_ids"])

    # One row per file: small enough for a single window.
    totals = blocks.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    starts = totals.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    return blocks.mapInArrow(read, ROWS).join(F.broadcast(starts), "file").select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "token_ids")
