"""Canonical length-limited Huffman codes for arrays of token ids."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CHECKPOINT = 64  # tokens between two known bit offsets of a block


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Optimal code length of each symbol with a positive count, none over ``limit``, by package-merge."""
    lengths = np.zeros(len(counts), np.int64)
    used = np.flatnonzero(counts)
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.int64)
    level, sources = leaves, []
    for _ in range(limit - 1):
        packages = level[:len(level) // 2 * 2].reshape(-1, 2).sum(1)
        merged = np.concatenate([leaves, packages])
        order = np.argsort(merged, kind="stable")
        level = merged[order]
        sources.append(order < len(leaves))
    take, found = 2 * len(leaves) - 2, np.zeros(len(leaves), np.int64)
    for is_leaf in reversed(sources):
        taken = int(is_leaf[:take].sum())
        found[:taken] += 1
        take = 2 * (take - taken)
    found[:take] += 1
    lengths[used] = found
    return lengths


@dataclass
class Codebook:
    """Codes that follow from the lengths alone: shorter first, then by symbol."""

    lengths: np.ndarray
    codes: np.ndarray
    table: np.ndarray
    width: int

    @classmethod
    def of(cls, lengths: np.ndarray) -> Codebook:
        width = int(lengths.max(initial=1))
        symbols = np.flatnonzero(lengths)
        symbols = symbols[np.argsort(lengths[symbols], kind="stable")]
        # A code of n bits stands for 2 ** (width - n) entries of the decoding table.
        spans = 1 << (width - lengths[symbols])
        codes = np.zeros(len(lengths), np.uint32)
        codes[symbols] = (np.cumsum(spans) - spans) << (32 - width)
        table = np.zeros(1 << width, np.uint32)
        entries = np.repeat((symbols << 5 | lengths[symbols]).astype(np.uint32), spans)
        table[:len(entries)] = entries
        return cls(lengths, codes, table, width)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The packed bits of ``ids`` and the bit offset of every ``CHECKPOINT``-th of them."""
        lengths = self.lengths[ids]
        offsets = np.cumsum(lengths) - lengths
        bits = [self._bits(ids[at:at + (1 << 16)]) for at in range(0, len(ids), 1 << 16)]
        return np.packbits(np.concatenate(bits) if bits else np.zeros(0, np.uint8)).tobytes(), offsets[::CHECKPOINT]

    def _bits(self, ids: np.ndarray) -> np.ndarray:
        size = -(-self.width // 8)
        spread = np.unpackbits(self.codes[ids].astype(">u4").view(np.uint8).reshape(-1, 4)[:, :size], axis=1)
        return spread[np.arange(8 * size) < self.lengths[ids][:, None]]

    def decode(self, packed: bytes, offsets: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` ids of a block; all stretches between two checkpoints advance together."""
        room = CHECKPOINT * self.width // 8 + 8  # the last stretch may read past the end
        data = np.frombuffer(packed + bytes(room), np.uint8).astype(np.uint32)
        words = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        at = np.asarray(offsets, np.int64).copy()
        out = np.empty((len(at), CHECKPOINT), np.uint32)
        for k in range(CHECKPOINT):
            entry = self.table[(words[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.width)]
            out[:, k] = entry >> 5
            at += entry & 31
        return out.ravel()[:count]
