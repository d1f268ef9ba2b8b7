"""A minimal perfect hash: n known keys onto the places 0 to n - 1, in about 3.5 bits a key.

Keys are 64-bit hashes.  Each level has a bit array; a key that falls on a bit of
its own is settled there, and those that collide go on to the next, smaller level.
A key's place is the number of bits set before its own.  The keys themselves are
not stored, so a key that was not among them may get any place or none: callers
keep a fingerprint at each place to tell.
"""

from __future__ import annotations

import numpy as np

STEP = 0x9E3779B97F4A7C15
BITS_PER_KEY = 2  # more settle keys in fewer levels, fewer save space


def mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """Every level sees the keys in an order of its own."""
    x = keys + np.uint64((level + 1) * STEP % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Places of the keys it was built for; ``words`` and ``sizes`` are all there is to store."""

    def __init__(self, words: np.ndarray, sizes: list[int]):
        self.words, self.sizes = words, sizes
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` are distinct 64-bit numbers."""
        levels = []
        while len(keys):
            n_words = len(keys) * BITS_PER_KEY // 64 + 1
            at = mixed(keys, len(levels)) % np.uint64(n_words * 64)
            alone = np.bincount(at.astype(np.int64), minlength=n_words * 64) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[at]]
        return cls(np.concatenate([np.zeros(0, "<u8"), *levels]), [len(x) for x in levels])

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; -1 where a key certainly was not among those built for."""
        found = np.full(len(keys), -1)
        left, start = np.arange(len(keys)), 0
        for level, n_words in enumerate(self.sizes):
            at = mixed(keys[left], level) % np.uint64(n_words * 64)
            word, bit = start + (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            value = self.words[word]
            hit = (value >> bit) & np.uint64(1) == 1
            lower = value & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[hit]] = (self.before[word] + np.bitwise_count(lower))[hit]
            left, start = left[~hit], start + n_words
        return found
