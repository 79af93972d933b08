"""Polynomial hashes of byte spans, computed for whole buffers at once.

The hash of bytes ``i..j`` is ``sum(TABLE[b[x]] * BASE**(x - i))`` modulo 2**64, so equal
spans have equal hashes wherever they stand.  Prefix sums give any span in three steps.
"""

from __future__ import annotations

import functools

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


@functools.lru_cache(maxsize=2)
def _table(seed: int) -> np.ndarray:
    """256 fixed random odd words, one for each byte value."""
    return np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i for i up to ``size``."""
    both = []
    for factor in (BASE, INVERSE):
        steps = np.full(size + 1, factor, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


class Spans:
    """Hashes of any spans of one buffer of bytes."""

    def __init__(self, data: np.ndarray, seed: int = 1) -> None:
        size = 1 << max(20, int(len(data)).bit_length())
        up, self._down = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_table(seed)[data] * up[:len(data)], out=self._sums[1:])

    def grams(self, length: int) -> np.ndarray:
        """The hash of every span of ``length`` bytes, by start."""
        n = len(self._sums) - length
        return scramble((self._sums[length:] - self._sums[:n]) * self._down[:n])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hashes of the spans from ``start`` up to ``end``."""
        return scramble((self._sums[end] - self._sums[start]) * self._down[start])


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x
