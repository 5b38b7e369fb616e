"""A minimal perfect hash function for 64-bit keys (Limasset et al., "BBHash", 2017)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from leanseason.llm.buffers import offsets_from_sizes, mix64

BITS_PER_PENDING_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps n keys to the indices 0 to n - 1 using about 3.3 bits per key, without storing the keys.

    Each level hashes the pending keys into a bit array. A key with no collision sets its bit, and colliding keys move
    to the next level. A key's index is the rank of its bit, i.e. the number of set bits before it.
    """

    level_words: tuple[int, ...]
    words: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        pending, levels = np.sort(keys), []
        if np.any(pending[1:] == pending[:-1]):
            raise ValueError("The keys of a perfect hash must be distinct.")
        while len(pending):
            n_words = -(-len(pending) * BITS_PER_PENDING_KEY // 64)
            positions = _bit_positions(pending, len(levels), n_words)
            is_unique = np.bincount(positions, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            pending = pending[~is_unique[positions]]
        return cls(
            tuple(map(len, levels)), np.concatenate([np.empty(0, "<u8"), *levels])
        )

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return offsets_from_sizes(np.bitwise_count(self.words))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key. Keys outside the original key set map to an arbitrary index or -1."""
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, n_words in enumerate(self.level_words):
            positions = _bit_positions(keys[pending], level, n_words)
            word = word_offset + (positions >> 6)
            bit = np.uint64(1) << (positions & 63).astype(np.uint64)
            found = self.words[word] & bit != 0
            indices[pending[found]] = (
                self._ones_before[word] + np.bitwise_count(self.words[word] & (bit - 1))
            )[found]
            pending = pending[~found]
            word_offset = word_offset + n_words
            if not len(pending):
                break
        return indices


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return (mix64(mix64(keys) + np.uint64(level)) % np.uint64(64 * n_words)).astype(
        np.int64
    )
