"""Vectorised hashes of byte ranges and words over many texts at once.

Texts of an Arrow column lie back to back in one byte buffer.  A prefix sum
of keyed byte values times powers of an odd base gives the 64-bit hash of
any byte range with one subtraction and one multiplication, so ranges of all
texts in a block are hashed without a Python loop.  All arithmetic wraps at
64 bits on purpose.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        factors = np.full(max(size, 2 * BLOCK_BYTES), base, dtype=np.uint64)
        factors[0] = 1
        table = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return table


@dataclass
class Block:
    """Some texts back to back: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __post_init__(self) -> None:
        self.sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_KEYS[self.data] * _power_table(_BASE, len(self.data) + 1)[: len(self.data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each byte range; equal ranges anywhere hash alike."""
        return mix((self.sums[ends] - self.sums[starts]) * _power_table(_INVERSE, len(self.sums))[starts])

    def gram_hashes(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from every position that has as many after it in the block."""
        n = len(self.data) - size + 1
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mix((self.sums[size:] - self.sums[:n]) * _power_table(_INVERSE, len(self.sums))[:n])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the words between ASCII white space, and each text's first word (with a final total)."""
        inside = ~_SPACE[self.data]
        before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
        after = np.concatenate((inside[1:], [False])) if len(inside) else inside
        edges = self.offsets[self.offsets < len(self.data)]
        before[edges] = False
        after[edges[edges > 0] - 1] = False
        starts = np.flatnonzero(inside & ~before)
        return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, self.offsets)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` word hashes."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = words[:n].copy()
    for k in range(1, size):
        total *= _SHINGLE_BASE
        total += words[k : k + n]
    return mix(total)


def blocks(column: pa.Array) -> Iterator[Block]:
    """Cut a string column into blocks of about a megabyte; a longer text is a block of its own."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + BLOCK_BYTES, side="right")) - 1)
        yield Block(first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last
