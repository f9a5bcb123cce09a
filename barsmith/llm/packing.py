"""Token sequences of one length for training, filled with whole documents as far as possible.

Every task packs its own documents as they come, by the sum-of-squares rule: a document goes to
the fill level at which the squared numbers of open sequences at each level grow least. So no
level gathers many sequences that wait for the same rare length. Documents are only cut where they exceed a
sequence, and to fill the few sequences that are still open at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.token_files import WordEncoder
from barsmith.llm.word_arrays import slices, strings, text_bytes

PIECES = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
          "token_ids binary")
PIECE_NAMES = [field.split()[0] for field in PIECES.split(", ")]
PIECES_AT_ONCE = 4096
ALPHANUMERIC = np.array([b < 128 and chr(b).isalnum() for b in range(256)])


class ByteLevelEncoder(WordEncoder):
    """Encodes texts of a byte-level tokenizer word by word, each with the white space before it.

    Such a tokenizer never merges a visible character with white space after it, so a text may be
    split there. Only ASCII blanks and line ends after visible ASCII or part of a character
    count, and not after what could be other white space. Nor does it merge letters or digits with
    the full stop or comma after them.
    """

    def words_of(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, at = text_bytes(texts)
        starts = (data == 0x20) | (data == 0x0A)
        starts[1:] &= (data[:-1] > 0x20) & (data[:-1] != 0x7F)
        # White space outside ASCII ends on one of these pairs or lies in these blocks of three bytes.
        wide = np.zeros(len(data), bool)
        wide[1:] = (data[:-1] == 0xC2) & ((data[1:] == 0x85) | (data[1:] == 0xA0))
        wide[2:] |= ((data[:-2] == 0xE1) & (data[1:-1] == 0x9A)) | ((data[:-2] == 0xE3) & (data[1:-1] == 0x80))
        wide[2:] |= (data[:-2] == 0xE2) & ((data[1:-1] == 0x80) | (data[1:-1] == 0x81))
        starts[1:] &= ~wide[:-1]
        # Full stops and commas also leave the letter or digit before them: ASCII or an accented Latin letter.
        plain = ALPHANUMERIC[data]
        plain[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        starts[1:] |= ((data[1:] == 0x2C) | (data[1:] == 0x2E)) & plain[:-1]
        starts[at[:-1][at[:-1] < at[1:]]] = True
        places = np.flatnonzero(starts)
        return strings(data, np.append(places, len(data))), np.diff(np.searchsorted(places, at))


@lru_cache(maxsize=2)
def load_encoder(tokenizer_file: str) -> ByteLevelEncoder:
    """One encoder for each Python worker, so that its remembered words outlast a task."""
    return ByteLevelEncoder(tokenizer_file)


class Packer:
    """Places pieces of documents into sequences of ``size`` tokens.

    A piece is ``(doc_id, start, token ids, tokens of the document)``. ``levels[h]`` counts the open
    sequences that hold ``h`` tokens, and ``open[h]`` lists their pieces.
    """

    def __init__(self, size: int, first_id: int, most_open: int = 4096):
        self.size, self.next_id, self.most_open = size, first_id, most_open
        self.levels = np.zeros(size + 1, np.int64)
        self.open: list[list[list[tuple]]] = [[] for _ in range(size)]
        self.done: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Packs one document. What exceeds a sequence fills sequences of its own."""
        whole = len(ids) // self.size * self.size
        for start in range(0, whole, self.size):
            self.finish([(doc_id, start, ids[start:start + self.size].copy(), len(ids))])
        if whole < len(ids):
            self.place((doc_id, whole, ids[whole:].copy(), len(ids)))
        if self.levels.sum() > self.most_open:
            self.close()

    def place(self, piece: tuple) -> None:
        length = len(piece[2])
        at = self.level_for(length)
        pieces = self.open[at].pop() if at else []
        pieces.append(piece)
        self.levels[at] -= at > 0
        if at + length == self.size:
            self.finish(pieces)
        else:
            self.open[at + length].append(pieces)
            self.levels[at + length] += 1

    def level_for(self, length: int) -> int:
        """The level whose use adds least to the sum of squares, the fullest of equal ones; 0 opens a sequence."""
        used = np.flatnonzero(self.levels[1:self.size - length + 1]) + 1
        # Moving a sequence from level h to h + length changes the sum by this much; full ones no longer count.
        change = 2 * (self.levels[used + length] - self.levels[used]) + 2 - (used + length == self.size)
        opening = 2 * self.levels[length] + 1
        if not len(used) or opening < change.min():
            return 0
        return int(used[len(used) - 1 - np.argmin(change[::-1])])

    def finish(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.done.append((doc_id, start, len(ids), doc_tokens, self.next_id, offset, ids.tobytes()))
            offset += len(ids)
        self.next_id += 1

    def close(self) -> None:
        """Fills the fullest open sequences with pieces of the emptiest.

        What is left at last becomes sequences whose lengths are powers of two, so nothing is padded.
        """
        waiting = [pieces for level in reversed(self.open) for pieces in level]
        full, left = divmod(int(self.levels @ np.arange(self.size + 1)), self.size)
        powers = [1 << b for b in reversed(range(self.size.bit_length())) if left >> b & 1]
        spare = [piece for pieces in waiting[full:] for piece in pieces]
        for length, pieces in [*((self.size, pieces) for pieces in waiting[:full]), *((power, []) for power in powers)]:
            room = length - sum(len(piece[2]) for piece in pieces)
            while room:
                doc_id, start, ids, doc_tokens = spare.pop()
                if len(ids) > room:
                    spare.append((doc_id, start + room, ids[room:], doc_tokens))
                pieces.append((doc_id, start, ids[:room], doc_tokens))
                room -= min(room, len(ids))
            self.finish(pieces)
        self.levels[:] = 0
        self.open = [[] for _ in range(self.size)]


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, size: int = 2048) -> DataFrame:
    """The token ids of all ``docs(doc_id, text)``, each text followed by ``end_id``, in sequences of ``size`` tokens.

    Returns one row for each piece of a document: its ``start`` and ``length`` in the document's
    ``doc_tokens`` ids, its place ``offset`` in the sequence ``sequence_id``, and its ``token_ids``,
    packed little-endian unsigned 32-bit integers. Only the last sequences of a task are shorter
    than ``size``; their lengths are powers of two. NULL and empty texts consist of the end id.
    Repeated rows and NULL ids are packed like any others; an empty table gives no rows.

    Sequence ids are unique and have gaps. Write the result before using it twice, and ``docs``
    before packing if its rows have no fixed order: a task that runs again must see them in the same order.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(size, TaskContext.get().partitionId() << 40)

        def finished() -> pa.RecordBatch:
            rows, packer.done = packer.done, []
            return pa.RecordBatch.from_arrays(
                [*(pa.array(column, pa.int64()) for column in list(zip(*rows))[:-1]), pa.array([r[-1] for r in rows], pa.binary())],
                PIECE_NAMES)

        for batch in batches:
            for part in slices(batch):
                ids, ends = load_encoder(tokenizer_file).encode(part.column("text"), end_id)
                start = 0
                for doc_id, end in zip(part.column("doc_id").to_pylist(), ends.tolist()):
                    packer.add(doc_id, ids[start:end])
                    start = end
                    if len(packer.done) >= PIECES_AT_ONCE:
                        yield finished()
        packer.close()
        if packer.done:
            yield finished()

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(pack, PIECES)
