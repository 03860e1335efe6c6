"""Polynomial hashes of runs of symbols, for whole blocks of text at once.

A run ``s[0..n)`` has the hash ``sum(s[i] * BASE**i)`` modulo 2**64, so sums
over a block give the hash of any run inside it by one subtraction.
"""

from __future__ import annotations

import numpy as np

BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def byte_codes(seed: int) -> np.ndarray:
    """A fixed random 64-bit code for each byte value."""
    return np.random.default_rng(seed).integers(1, 2**64, 256, np.uint64, endpoint=False) | np.uint64(1)


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class RunHashes:
    """Hashes of the runs of one sequence of 64-bit symbols."""

    def __init__(self, symbols: np.ndarray, base: int = BASES[0]):
        n = len(symbols)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(symbols * powers(base, n)[:n], out=self.sums[1:])
        self.shift = powers(pow(base, -1, 1 << 64), n)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Mixed hashes of the runs ``[start, end)``."""
        return mixed((self.sums[end] - self.sums[start]) * self.shift[start])

    def all(self, length: int) -> np.ndarray:
        """Mixed hashes of every run of ``length`` symbols."""
        n = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:n]) * self.shift[:n]) if n > 0 else np.zeros(0, np.uint64)
