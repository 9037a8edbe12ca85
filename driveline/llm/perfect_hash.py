"""Minimal perfect hash: n keys to the numbers 0 to n - 1 without storing the keys.

Keys come as pairs of independent 64-bit hashes. At each level every key left
marks one bit of a bitmap; keys that met no other keep their bit, the others go
on to the next level. A key's number is the count of set bits before its own.
"""

from __future__ import annotations

import numpy as np

SPREAD = 2  # bits per key left at a level
MIX = np.uint64(0x9E3779B97F4A7C15)


def _place(first: np.ndarray, second: np.ndarray, level: int, bits: int) -> np.ndarray:
    x = first + np.uint64(level) * (second | np.uint64(1))
    x = (x ^ (x >> np.uint64(32))) * MIX
    return ((x ^ (x >> np.uint64(29))) % np.uint64(bits)).astype(np.int64)


def build(first: np.ndarray, second: np.ndarray) -> list[np.ndarray]:
    """The bitmaps (boolean arrays), one for each level. No two keys may share both hashes."""
    levels = []
    while first.size:
        bits = max(8, SPREAD * first.size)
        at = _place(first, second, len(levels), bits)
        alone = np.bincount(at, minlength=bits) == 1
        levels.append(alone)
        left = ~alone[at]
        first, second = first[left], second[left]
        if len(levels) > 200:
            raise ValueError("two keys have the same hashes")
    return levels


class PerfectHash:
    """Looks keys up in the bitmaps of :func:`build`, at most one probe a level."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks, start = [], 0
        for bits in levels:
            self.ranks.append(np.cumsum(bits) - bits + start)
            start += int(bits.sum())
        self.size = start

    def numbers(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The number of each key; -1 for some keys that aren't in the set, any number for the others."""
        out = np.full(first.size, -1, dtype=np.int64)
        left = np.arange(first.size)
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks, strict=True)):
            at = _place(first[left], second[left], level, bits.size)
            hit = bits[at]
            out[left[hit]] = ranks[at[hit]]
            left = left[~hit]
        return out
