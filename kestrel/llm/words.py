"""Hashes of words and word sequences, computed for a whole text at once.

Texts are arrays of UTF-8 bytes as Arrow holds them, so nothing is decoded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Spans hashed at once, which bounds the memory that a long text takes.
_SLICE = 1 << 16
_BYTE_VALUES = np.random.default_rng(20_111).integers(1, 1 << 63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, modulo 2**64, as far as needed so far."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(2 * n + 1, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up, self.down


_powers = _Powers()


def texts(column: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of each string, without a copy; none for NULL."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    for i in range(len(column)):
        yield data[offsets[i]:offsets[i + 1]] if column[i].is_valid else data[:0]


def lower(text: np.ndarray) -> np.ndarray:
    """A copy with the letters A-Z in lower case."""
    return np.where((text >= 65) & (text <= 90), text + 32, text).astype(np.uint8)


def spans(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).astype(np.int8)))
    return edges[::2], edges[1::2]


def span_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes; both bounds must ascend."""
    out = np.empty(len(starts), np.uint64)
    for i in range(0, len(starts), _SLICE):
        first, last = starts[i:i + _SLICE], ends[i:i + _SLICE]
        part = _BYTE_VALUES[text[first[0]:last[-1]]]
        up, down = _powers.upto(len(part))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(part * up[:len(part)])))
        first, last = first - first[0], last - first[0]
        out[i:i + _SLICE] = mix((sums[last] - sums[first]) * down[first])
    return out
