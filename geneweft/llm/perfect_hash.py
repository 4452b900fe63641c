"""A minimal perfect hash of 64-bit keys, built from a cascade of bitmaps.

Each level hashes the remaining keys into a bitmap, and places those that do not collide. A key's
*slot* is the number of bits set before its own, so ``n`` keys get the slots 0 to ``n - 1``
(Limasset, Rizk, Chikhi and Peterlongo, "Fast and scalable minimal perfect hashing for massive key
sets", 2017).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from geneweft.llm.batches import (
    GOLDEN_RATIO_64,
    mix,
    lengths_to_offsets,
    sorted_distinct,
)

# At two bits per key, each level places about 60% of the remaining keys.
_KEYS_PER_WORD = 32


@dataclass(frozen=True)
class PerfectHash:
    # The number of bits in each level.
    levels: tuple[int, ...]
    # The concatenated bitmaps of all levels, and the number of bits set before each word.
    words: np.ndarray
    ranks: np.ndarray
    # The key in each slot. Used to reject false positives, as an unknown key may hash to any slot.
    keys: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build a perfect hash of ``keys``, ignoring order and duplicates."""
        remaining = sorted_distinct(keys.astype(np.int64))
        bitmaps, keys_by_level = [], []
        while len(remaining) or not bitmaps:
            size = 64 * (len(remaining) // _KEYS_PER_WORD + 1)
            bits = _bits(remaining, len(bitmaps), size)
            bitmaps.append(np.bincount(bits, minlength=size) == 1)
            collision_free = bitmaps[-1][bits]
            keys_by_level.append(
                remaining[collision_free][np.argsort(bits[collision_free])]
            )
            remaining = remaining[~collision_free]
        words = np.packbits(np.concatenate(bitmaps), bitorder="little").view("<u8")
        ranks = lengths_to_offsets(np.bitwise_count(words))
        return cls(
            tuple(map(len, bitmaps)), words, ranks, np.concatenate(keys_by_level)
        )

    def __len__(self) -> int:
        return len(self.keys)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key, or -1 if it is not in the set."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (size, start) in enumerate(
            zip(self.levels, lengths_to_offsets(self.levels))
        ):
            word, bit_offset = np.divmod(start + _bits(keys[pending], level, size), 64)
            bit = np.uint64(1) << bit_offset.astype(np.uint64)
            hit = self.words[word] & bit != 0
            found = pending[hit]
            pending = pending[~hit]
            word = word[hit]
            slot = self.ranks[word] + np.bitwise_count(
                self.words[word] & (bit[hit] - np.uint64(1))
            )
            slots[found] = np.where(self.keys[slot] == keys[found], slot, -1)
        return slots


def _bits(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64((level + 1) * int(GOLDEN_RATIO_64) % (1 << 64))
    return (mix(keys.astype(np.uint64) + seed) % np.uint64(size)).astype(np.int64)
