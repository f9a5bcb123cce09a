"""Byte-level BPE token ids of whole texts, and the bytes behind token ids."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# How a text is split before merging: English contractions, letters, digits, other symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# No match of the pattern runs from a visible character into the white space after it.
_BOUNDARY = re.compile(r"(?<=\S)[ \n]")


@lru_cache(maxsize=4)
def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """The encoding of a rank file: a base64 token and its rank on each line. No special tokens."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(rank_file, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def safe_pieces(text: str, size: int = 1 << 17) -> Iterator[str]:
    """``text`` in pieces of about ``size`` characters whose tokens, joined, are those of the whole text."""
    start = 0
    while len(text) - start > size and (cut := _BOUNDARY.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def encode_text(encoding: tiktoken.Encoding, text: str | None) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return b"".join(np.asarray(encoding.encode_to_numpy(piece, disallowed_special=()), "<u4").tobytes()
                    for piece in safe_pieces(text or "") if piece)


def decode_ids(encoding: tiktoken.Encoding, ids: bytes | None) -> bytes:
    return encoding.decode_bytes(np.frombuffer(ids or b"", "<u4").tolist())


def _with_binary(df: DataFrame, source: str, target: str, convert) -> DataFrame:
    df = df.drop(target) if target != source else df

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            while at < batch.num_rows:  # a batch of long texts leaves in several parts
                made, size, start = [], 0, at
                while at < batch.num_rows and size < 1 << 24:
                    made.append(convert(batch.column(source)[at].as_py()))
                    size += len(made[-1])
                    at += 1
                part = batch.slice(start, at - start)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(made, pa.binary())], [*part.schema.names, target])

    return df.mapInArrow(add, T.StructType([*df.schema, T.StructField(target, T.BinaryType())]))


def with_token_ids(df: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``df`` with the token ids of the whole ``text`` as packed little-endian unsigned 32-bit integers.

    NULL and empty texts have no ids. A column named ``ids`` is replaced, all others
    are kept. ``rank_file`` is read on the executors, once in each Python worker.
    """
    return _with_binary(df, text, ids, lambda value: encode_text(load_encoding(rank_file), value))


def with_decoded_bytes(df: DataFrame, rank_file: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``df`` with the raw bytes that the packed ``ids`` stand for; they need not be valid UTF-8. NULL gives none."""
    return _with_binary(df, ids, decoded, lambda value: decode_ids(load_encoding(rank_file), value))
