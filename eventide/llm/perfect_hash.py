"""Minimal perfect hashing of distinct 64-bit keys."""

from __future__ import annotations

import numpy as np

from eventide.llm.texts import mix


class PerfectHash:
    """Gives each of n distinct keys its own slot from 0 to n - 1.

    A level is a bitmap about twice the number of keys. A key that is alone at its bit stays there, and
    the others go on to the next level. A key's slot is the number of bits set before its own. Each slot
    also holds its key, so that other keys are told apart.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        left, placed = keys, 0
        while len(left):
            size = 64 * (1 + len(left) // 32)
            bit = self._bit(left, len(self.levels), size)
            alone = np.bincount(bit, minlength=size) == 1
            words = np.packbits(alone, bitorder="little").view("<u8")
            before = placed + np.cumsum(np.append(0, np.bitwise_count(words)[:-1]), dtype=np.int64)
            self.levels.append((size, words, before))
            placed += np.count_nonzero(alone)
            left = left[~alone[bit]]
        self.keys = np.zeros(len(keys), np.int64)
        self.keys[self._slots(keys)] = keys

    @staticmethod
    def _bit(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys.view(np.uint64) * np.uint64(2) + np.uint64(2 * level + 1)) % np.uint64(size)).astype(np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for level, (size, words, before) in enumerate(self.levels):
            bit = self._bit(keys[left], level, size)
            word, place = words[bit >> 6], (bit & 63).astype(np.uint64)
            here = (word >> place) & np.uint64(1) == 1
            lower = np.bitwise_count(word & ((np.uint64(1) << place) - np.uint64(1)))
            slots[left[here]] = (before[bit >> 6] + lower)[here]
            left = left[~here]
        return slots

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slots of keys, and which of them are among the hashed keys at all."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        slots = self._slots(keys)
        return slots, self.keys[slots] == keys
