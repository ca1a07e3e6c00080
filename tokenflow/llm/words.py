"""Vectorised word and shingle hashing over Arrow text columns.

A word is a run of bytes other than the space and the control characters from
tab to carriage return.  Hashes are polynomials over random 64-bit codes,
computed from prefix sums, so a run of any length costs one subtraction.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Bytes or words hashed at a time.  Prefix sums and tables of powers stay that
# small, however long a text is.
PIECE = 1 << 17

_BYTE_CODES = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
_BYTE_BASE = 0xD1342543DE82EF95
WINDOW_BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xAF251AF3B0F025B5


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo 2**64."""
    both = []
    for value in (base, pow(base, -1, 2**64)):
        steps = np.full(size, value, dtype=np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    # A table for a single word or run longer than a piece is not kept.
    up, down = _powers(base, 2 * PIECE) if size <= 2 * PIECE else _powers.__wrapped__(base, size)
    return up[:size], down[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_hashes(values: np.ndarray, size: int, base: int = WINDOW_BASE) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values, by its start."""
    count = len(values) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    found = np.empty(count, dtype=np.uint64)
    for at in range(0, count, PIECE):
        part = values[at:at + PIECE + size - 1]
        up, down = powers(base, len(part))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part * up, dtype=np.uint64, out=sums[1:])
        found[at:at + PIECE] = mix((sums[size:] - sums[:-size]) * down[:len(part) - size + 1])
    return found


class WordBlock:
    """The words of some consecutive texts.

    ``bounds[i]:bounds[i + 1]`` are the words of text ``i``; ``starts`` and
    ``ends`` are byte positions in ``data``, ``offsets`` those of the texts.
    """

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray):
        self.first, self.data, self.offsets = first, data, offsets
        filled = ~SPACE[data]
        before = np.zeros(len(data) + 1, dtype=bool)
        before[1:] = filled
        before[offsets] = False
        self.starts = np.flatnonzero(filled & ~before[:-1])
        after = np.zeros(len(data) + 1, dtype=bool)
        after[:-1] = filled
        after[offsets] = False
        self.ends = np.flatnonzero(filled & ~after[1:]) + 1
        self.filled = filled
        self.bounds = np.searchsorted(self.starts, offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        found = np.empty(len(self.starts), dtype=np.uint64)
        at = 0
        while at < len(found):
            first = self.starts[at]
            stop = max(at + 1, int(np.searchsorted(self.ends, first + PIECE, side="right")))
            part = self.data[first:self.ends[stop - 1]]
            up, down = powers(_BYTE_BASE, len(part) + 1)
            sums = np.zeros(len(part) + 1, dtype=np.uint64)
            np.cumsum(_BYTE_CODES[part] * up[:-1], dtype=np.uint64, out=sums[1:])
            starts, ends = self.starts[at:stop] - first, self.ends[at:stop] - first
            found[at:stop] = mix((sums[ends] - sums[starts]) * down[starts])
            at = stop
        return found

    def words(self, row: int) -> list[bytes]:
        """The words of one text."""
        return self.data[self.offsets[row]:self.offsets[row + 1]].tobytes().split()


def word_blocks(texts: pa.Array, lower: bool = False, block_bytes: int = 1 << 20) -> Iterator[WordBlock]:
    """Cut a text column into blocks of about ``block_bytes``; a longer text
    has a block of its own.  A null counts as an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + block_bytes, side="right")) - 1)
        part = data[ends[row]:ends[stop]]
        yield WordBlock(row, LOWER[part] if lower else part, ends[row:stop + 1] - ends[row])
        row = stop


def list_column(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """An Arrow list column from its flattened values and each row's length."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
