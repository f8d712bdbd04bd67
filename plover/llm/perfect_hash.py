"""Minimal perfect hashing of 64-bit keys: each key has a slot of its own, from 0 without gaps.

Each level is a bit field. A bit is set where exactly one key falls; keys that meet another one go on to the next
level. A key's slot is the number of bits set before its own. Other keys get some slot too, so callers keep each
slot's key and compare.
"""

from __future__ import annotations

import numpy as np

from plover.llm.texts import mix

#: Bits in a level for each of its keys, and the least there are, as a power of two.
ROOM, LEAST_BITS = 2, 6


class PerfectHash:
    """Fields of bits, one after the other in 64-bit words, and where each field starts."""

    def __init__(self, words: np.ndarray, starts: np.ndarray):
        self.words, self.starts = words, starts
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """For distinct keys, as unsigned 64-bit integers."""
        words, starts = [np.zeros(0, np.uint64)], [0]
        while len(keys):
            n_words = -(-max(ROOM * len(keys), 1 << LEAST_BITS) // 64)
            at = cls._places(keys, len(starts), n_words)
            alone = np.bincount(at, minlength=64 * n_words) == 1
            words.append(np.packbits(alone, bitorder="little").view("<u8"))
            starts.append(starts[-1] + n_words)
            keys = keys[~alone[at]]
        return cls(np.concatenate(words), np.array(starts, np.int64))

    @staticmethod
    def _places(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
        return (mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(64 * n_words)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key. Keys that the hash wasn't made for get -1 or the slot of another key."""
        found, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (start, end) in enumerate(zip(self.starts[:-1], self.starts[1:]), 1):
            at = self._places(keys[left], level, int(end - start))
            word, bit = start + (at >> 6), (at & 63).astype(np.uint64)
            is_set = (self.words[word] >> bit) & np.uint64(1) == 1
            below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[is_set]] = (self.before[word] + np.bitwise_count(below))[is_set]
            left = left[~is_set]
        return found
