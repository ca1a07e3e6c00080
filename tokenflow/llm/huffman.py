"""Canonical length-limited Huffman codes for blocks of token ids.

Encoding and decoding are vectorised: a block is decoded from many checkpoints
at once, one id of each stretch per step, by one table lookup.
"""

from __future__ import annotations

import numpy as np

# Ids between two bit-offset checkpoints.
STRETCH = 256


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits for positive counts, by
    merging packages of equal total weight level by level."""
    size = len(counts)
    if size == 1:
        return np.ones(1, dtype=np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    merged, levels = leaves, [np.ones(size, dtype=bool)]
    for _ in range(limit - 1):
        packages = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, packages])
        at = np.argsort(both, kind="stable")
        merged = both[at]
        levels.append(at < size)
    lengths, wanted = np.zeros(size, dtype=np.int64), 2 * size - 2
    for leaf in reversed(levels):
        single = int(leaf[:wanted].sum())
        lengths[:single] += 1
        wanted = 2 * (wanted - single)
    out = np.empty(size, dtype=np.int64)
    out[order] = lengths
    return out


class Code:
    """A canonical code: shorter codes first, ties by id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order], lengths[order]
        self.bits = int(lengths.max(initial=1))
        spans = np.left_shift(1, self.bits - lengths)
        first = np.cumsum(spans) - spans
        size = int(ids.max(initial=0)) + 1
        self.lengths, self.codes = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.uint64)
        self.lengths[ids], self.codes[ids] = lengths, (first >> (self.bits - lengths)).astype(np.uint64)
        self.table_ids = np.zeros(1 << self.bits, dtype=np.uint32)
        self.table_lengths = np.ones(1 << self.bits, dtype=np.int64)
        self.table_ids[:spans.sum()] = np.repeat(ids, spans)
        self.table_lengths[:spans.sum()] = np.repeat(lengths, spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The packed bits of ``ids``, and the bit offset of every stretch."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        word, used = starts >> 5, (starts & 31)
        value = self.codes[ids] << (64 - used - lengths).astype(np.uint64)
        size = int(ends[-1] >> 5) + 2 if len(ids) else 1
        # Bits of one word come from different ids and never overlap: sums are exact.
        packed = np.bincount(word, (value >> np.uint64(32)).astype(np.float64), size)
        packed += np.bincount(word + 1, (value & np.uint64(0xFFFFFFFF)).astype(np.float64), size)
        return packed.astype(">u4").tobytes(), starts[::STRETCH].astype("<u4").tobytes()

    def decode(self, packed: bytes, checkpoints: bytes, size: int) -> np.ndarray:
        """The first ``size`` ids of a block."""
        at = np.frombuffer(checkpoints, dtype="<u4").astype(np.int64)
        words = np.frombuffer(packed, dtype=">u4").astype(np.uint64)
        # The last stretch may be short; its surplus steps read zeros.
        words = np.concatenate([words, np.zeros(STRETCH * self.bits // 32 + 3, dtype=np.uint64)])
        pairs = (words[:-1] << np.uint64(32)) | words[1:]
        out = np.empty((STRETCH, len(at)), dtype=np.uint32)
        rest = np.uint64(64 - self.bits)
        for step in range(min(STRETCH, size)):
            seen = (pairs[at >> 5] << (at & 31).astype(np.uint64)) >> rest
            out[step] = self.table_ids[seen]
            at += self.table_lengths[seen]
        return out.T.ravel()[:size]
