"""Arrow text columns as flat byte arrays, so that word, line and window work is vectorised.

Many texts are laid out one after another, each closed by a newline, in slices of about a megabyte: tasks
hold a few times that much, or a few times their longest text, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
#: Space, tab, newline, vertical tab, form feed, carriage return.
IS_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values (the finaliser of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _power(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    if size > len(_powers.get("up", ())):
        size = max(size, 2 * SLICE_BYTES)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


class RangeHash:
    """64-bit hashes of any byte ranges of one array, each from two look-ups in running sums."""

    def __init__(self, data: np.ndarray):
        up, self.down = _power(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * up[:len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


@dataclass
class Texts:
    """Rows ``first`` to ``last`` of a batch: text i is ``data[starts[i]:starts[i + 1] - 1]``."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray

    @property
    def size(self) -> int:
        return self.last - self.first

    @cached_property
    def word_bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word, in order."""
        edges = np.flatnonzero(np.diff(~IS_SPACE[self.data], prepend=False))
        return edges[::2], edges[1::2]

    @cached_property
    def word_index(self) -> np.ndarray:
        """The first word of each text; ``size + 1`` values."""
        return np.searchsorted(self.word_bounds[0], self.starts)

    @cached_property
    def word_text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(self.size), np.diff(self.word_index))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums of a value per byte over each text."""
        return np.add.reduceat(values, self.starts[:-1], dtype=np.int64)

    def raw(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.starts[i + 1] - 1].tobytes()


def texts_of(column: pa.Array, lower: bool = False, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Slices of a string column; a null counts as an empty text. ``lower`` maps A-Z to a-z."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(column))
        starts = offsets[first:last + 1] - offsets[first] + np.arange(last - first + 1)
        padded = np.full(int(starts[-1]), 10, np.uint8)
        inside = np.ones(len(padded), bool)
        inside[starts[1:] - 1] = False
        padded[inside] = data[offsets[first]:offsets[last]]
        yield Texts(first, last, LOWER[padded] if lower else padded, starts)
        first = last


def windows(words: np.ndarray, text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` successive words of one text, and the index of their first word."""
    total = len(words) - width + 1
    if total <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(total, np.uint64)
    for i in range(width):
        out = out * np.uint64(_BASE) + words[i:i + total]
    at = np.flatnonzero(text[:total] == text[width - 1:])
    return mix(out[at]), at
