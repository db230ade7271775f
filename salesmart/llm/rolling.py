"""Rabin-Karp hashes of every window of a sequence, computed for whole arrays at once.

With prefix sums c[i] = sum of v[k] * B**k for k < i (mod 2**64, B odd), the
window [i, j) has the hash (c[j] - c[i]) * B**-i, the same wherever it stands.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(2024).integers(1, 2**64, 256, dtype=np.uint64)
_powers = np.ones((2, 1), dtype=np.uint64)


def power_tables(n: int) -> np.ndarray:
    """Rows B**k and B**-k for k up to n; grown on demand and kept for the life of the process."""
    global _powers
    if _powers.shape[1] <= n:
        size = max(n + 1, 1 << 16)
        table = np.empty((2, size), dtype=np.uint64)
        table[0], table[1] = BASE, pow(BASE, -1, 1 << 64)
        table[:, 0] = 1
        _powers = np.cumprod(table, axis=1, dtype=np.uint64)
    return _powers


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums over 64-bit values, one longer than the sequence."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power_tables(len(values))[0][:len(values)], out=sums[1:])
    return sums


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of a hash over all of its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end)."""
    return mixed((sums[ends] - sums[starts]) * power_tables(len(sums))[1][starts])


def window_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all windows of `length` values."""
    n = max(len(sums) - length, 0)
    return mixed((sums[len(sums) - n:] - sums[:n]) * power_tables(len(sums))[1][:n])
