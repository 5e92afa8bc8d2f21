"""Texts as byte arrays, and rolling fingerprints of their windows."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Longest stretch of one text that is hashed at once; bounds the memory that a very long text needs.
BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def byte_arrays(column) -> list[np.ndarray]:
    """One uint8 array per row of an Arrow string or binary column, without copying; NULL gives an empty array."""
    if len(column) == 0:
        return []
    wide = str(column.type).startswith("large")
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return [data[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit fingerprint."""
    h = (h ^ (h >> _HALF)) * _MIX
    return h ^ (h >> _HALF)


@lru_cache(maxsize=1)
def _tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random 64-bit value per byte; powers of the base; powers of its inverse modulo 2**64."""
    values = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
    powers = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        powers.append(np.cumprod(steps, dtype=np.uint64))
    return values, *powers


class Prefixes:
    """Polynomial prefix sums of a byte array of at most ``BLOCK`` + 4096 bytes: any window's fingerprint in O(1)."""

    def __init__(self, data: np.ndarray):
        values, powers, self._inverse = _tables(BLOCK + 4097)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers[: len(data)], out=self._sums[1:])

    def windows(self, size: int) -> np.ndarray:
        """Fingerprints of all windows of ``size`` bytes."""
        n = max(0, len(self._sums) - size)
        return mix((self._sums[size:] - self._sums[:n]) * self._inverse[:n])

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Fingerprints of the given slices; length is part of the fingerprint."""
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every window of ``width`` values, by doubling."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    if done < width:
        values = np.minimum(values[: len(values) - (width - done)], values[width - done :])
    return values
