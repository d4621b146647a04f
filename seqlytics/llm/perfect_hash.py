"""Minimal perfect hashing of 128-bit keys, using about 3.3 bits per key (Limasset et al., 2017).

Keys are hashed into a bit array with two bits per key. Keys that do not collide set their bit, and colliding keys
are rehashed into a smaller array at the next level. A key's slot is its rank: the number of set bits before its own.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from seqlytics.llm.texts import GOLDEN_GAMMA, mix64, counts_to_offsets

# Each level resolves about 61% of its keys, so in practice only duplicate keys can reach this limit.
_MAX_LEVELS = 64


def _hash_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    salt = np.uint64(GOLDEN_GAMMA * (level + 1) % 2**64)
    return (mix64(mix64(keys[:, 0] + salt) ^ keys[:, 1]) % np.uint64(num_bits)).astype(
        np.int64
    )


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash function stored as one bit array per level.

    ``words`` holds the concatenated bit arrays packed into 64-bit words. ``level_offsets`` holds the starting bit
    offset of each level, followed by the end offset of the last.
    """

    words: np.ndarray
    level_offsets: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash from distinct keys, each a row of two unsigned 64-bit integers."""
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            num_bits = -(-2 * len(keys) // 64) * 64
            positions = _hash_positions(keys, len(levels), num_bits)
            levels.append(np.bincount(positions, minlength=num_bits) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.concatenate([np.zeros(0, bool), *levels])
        return cls(
            np.packbits(bits, bitorder="little").view("<u8"),
            counts_to_offsets(list(map(len, levels))),
        )

    @cached_property
    def _bits_before(self) -> np.ndarray:
        return counts_to_offsets(np.bitwise_count(self.words))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Map each of the n known keys to a unique slot from 0 to n - 1. Unknown keys get an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, end) in enumerate(pairwise(self.level_offsets.tolist())):
            word_index, bit_index = np.divmod(
                start + _hash_positions(keys[pending], level, end - start), 64
            )
            prefix_bits = self.words[word_index] << (63 - bit_index).astype(np.uint64)
            found = (prefix_bits >> 63).astype(bool)
            slots[pending[found]] = (
                self._bits_before[word_index[found]]
                + np.bitwise_count(prefix_bits[found])
                - 1
            )
            pending = pending[~found]
        return slots
