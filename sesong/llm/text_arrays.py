"""Words, lines and their hashes, computed with numpy on the bytes of Arrow text columns.

A word is a run of anything but ASCII white space.  Hashes have 64 bits and
depend on the bytes alone, so every worker gives a word the same hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SLICE_BYTES = 1 << 20

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a one-to-one map)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pair_hash(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of two hashes that depends on their order."""
    return mix(a * np.uint64(3) + mix(b + np.uint64(0x632BE59BD9B4E019)))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1), modulo 2 ** 64."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


class Texts:
    """The UTF-8 bytes of some documents; nulls count as empty."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        column = column.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        if not len(column) or offsets[0] == offsets[-1]:
            return cls(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
        data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def slices(self, size: int = SLICE_BYTES) -> Iterator[Texts]:
        """Consecutive documents in slices of about ``size`` bytes; a longer document is one slice."""
        i = 0
        while i < len(self):
            j = max(i + 1, int(np.searchsorted(self.offsets, self.offsets[i] + size, "right")) - 1)
            yield Texts(self.data[self.offsets[i]:self.offsets[j]], self.offsets[i:j + 1] - self.offsets[i])
            i = j

    def take(self, chosen: np.ndarray) -> Texts:
        """The documents marked ``chosen``."""
        sizes = np.diff(self.offsets)
        return Texts(self.data[np.repeat(chosen, sizes)], np.concatenate(([0], np.cumsum(sizes[chosen]))))

    def lowered(self) -> Texts:
        """A-Z in lower case, everything else as it is."""
        return Texts(LOWER[self.data], self.offsets)

    def document_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of bytes marked ``inside``; no run crosses documents."""
        before, after = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edges = self.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(inside))]
        before[edges], after[edges - 1] = False, False
        return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        return self.runs(~SPACE[self.data])

    @cached_property
    def word_documents(self) -> np.ndarray:
        return self.document_of(self.words[0])

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.hashes(*self.words)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each stretch."""
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE[self.data] * _power(_FACTOR, len(self.data)), out=sums[1:])
        return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(self.data) + 1)[starts]
                   + (ends - starts).astype(np.uint64))

    def totals(self, documents: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """How often each document occurs in ``documents``, or the sums of its ``weights``."""
        return np.bincount(documents, weights, len(self)).astype(np.int64)

    def byte_totals(self, marked: np.ndarray) -> np.ndarray:
        """How many marked bytes each document has."""
        sums = np.zeros(len(marked) + 1, np.int64)
        np.cumsum(marked, out=sums[1:])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]
