"""Words of many texts at once, as Arrow arrays inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANKS = b" \t\n\v\f\r"


def bytes_outside(*ranges: tuple[int, int]) -> bytes:
    """The ASCII bytes that lie in none of ``ranges``; both ends belong to a range."""
    return bytes(b for b in range(128) if not any(lo <= b <= hi for lo, hi in ranges))


def slices(batch: pa.RecordBatch, size: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` with about ``size`` bytes of ``text`` each; a longer text stands alone."""
    lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths.astype(np.int64)) // size
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` in a row, and where each text starts, with the end of the last. NULL is empty."""
    whole = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    at = np.frombuffer(whole.buffers()[1], np.int64)[whole.offset:whole.offset + len(whole) + 1]
    data = np.frombuffer(whole.buffers()[2] or b"", np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The strings between consecutive ``offsets`` into ``data``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data)))


def split_words(texts: pa.Array, separators: bytes = BLANKS, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in order, and the number of words in each text.

    A word is a longest run of bytes other than the ASCII ``separators``. With ``lower``,
    the letters A to Z become small; no other letter changes.
    """
    data, at = text_bytes(texts)
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    kept = inside[data]
    starts = kept.copy()
    starts[1:] &= ~kept[:-1]
    first = at[:-1][at[:-1] < at[1:]]
    starts[first] = kept[first]
    places = np.flatnonzero(starts)
    before = np.cumsum(kept, dtype=np.int64)
    offsets = np.append(before[places] - 1, before[-1] if len(before) else 0)
    return strings(table[data[kept]], offsets), np.diff(np.searchsorted(places, at))
