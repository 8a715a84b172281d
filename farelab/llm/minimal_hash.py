"""Minimal perfect hashing: n distinct 64-bit keys get the numbers 0 to n - 1.

Each key has one bit in a first level of bits. Keys that share a bit move on to
a second, smaller level, and so on until every key has a bit of its own. A
key's number is the count of set bits before its own. This takes about three
bits for each key, and the keys themselves are not stored: a key that was not
among them may get any number, or none.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from farelab.llm.shingles import mix

_SALT = 0x9E3779B97F4A7C15


def _places(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
    return (mix(keys + np.uint64((level + 1) * _SALT % 2**64)) % np.uint64(bits)).astype(np.int64)


@dataclass
class MinimalHash:
    words: np.ndarray  #: the bits of all levels, 64 to a word
    bounds: np.ndarray  #: the first bit of each level, and the end of the last one

    @classmethod
    def of(cls, keys: np.ndarray) -> MinimalHash:
        """Number distinct keys (64-bit whole numbers)."""
        left, words, bounds = keys.view(np.uint64), [np.zeros(0, dtype="<u8")], [0]
        while len(left):
            bits = -(-len(left) * 3 // 128) * 64
            at = _places(left, len(bounds) - 1, bits)
            alone = np.bincount(at, minlength=bits)[at] == 1
            level = np.zeros(bits, dtype=bool)
            level[at[alone]] = True
            words.append(np.packbits(level, bitorder="little").view("<u8"))
            bounds.append(bounds[-1] + bits)
            left = left[~alone]
        return cls(np.concatenate(words), np.array(bounds, dtype=np.int64))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; -1 for some of the keys that were never numbered."""
        keys = keys.view(np.uint64)
        before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        found, left = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys))
        for level, (first, end) in enumerate(zip(self.bounds[:-1], self.bounds[1:])):
            at = first + _places(keys[left], level, int(end - first))
            word, bit = self.words[at >> 6], np.uint64(1) << (at & 63).astype(np.uint64)
            has = (word & bit) != 0
            found[left[has]] = before[at[has] >> 6] + np.bitwise_count(word[has] & (bit[has] - np.uint64(1)))
            left = left[~has]
        return found
