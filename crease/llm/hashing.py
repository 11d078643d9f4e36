"""Hashes of byte strings inside a text, many at a time.

The hash of any stretch comes from one running polynomial over the whole text, so that equal stretches
have equal hashes wherever they stand.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class StretchHashes:
    """64-bit hashes of stretches of one byte string; ``which`` picks one of two independent hash functions."""

    def __init__(self, values: np.ndarray, which: int = 0):
        base = BASES[which]
        size = 1 << max(16, len(values).bit_length())
        self.back = _powers(pow(base, -1, 1 << 64), size)
        self.total = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _powers(base, size)[: len(values)], out=self.total[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.total[ends] - self.total[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))
