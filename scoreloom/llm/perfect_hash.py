"""Minimal perfect hashing of integer keys using cascading bit arrays (BBHash; Limasset et al., 2017)."""

from dataclasses import dataclass

import numpy as np

from scoreloom.llm.blocks import mix64, sizes_to_offsets

NOT_FOUND = -1
# With two bits per key, about 60% of the keys at each level are placed without a collision.
BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps n keys one-to-one onto the slots 0 to n - 1.

    Each key sets a bit in the first level where it has no collision, and its slot is that bit's rank (the number of
    set bits before it). ``keys`` stores the key in each slot so that lookups can detect unknown keys.
    """

    level_starts: np.ndarray
    words: np.ndarray
    bits_before: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash from non-negative keys. Key order and duplicates do not affect the result."""
        remaining = np.unique(keys)
        levels = [np.zeros(0, bool)]
        placed_keys = [keys[:0]]
        while len(remaining):
            n_bits = -(-BITS_PER_KEY * len(remaining) // 64) * 64
            positions = _places(remaining, len(levels) - 1, n_bits)
            levels.append(np.bincount(positions, minlength=n_bits) == 1)
            is_collision_free = levels[-1][positions]
            placed_keys.append(
                remaining[is_collision_free][np.argsort(positions[is_collision_free])]
            )
            remaining = remaining[~is_collision_free]
        words = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        starts = sizes_to_offsets([len(level) for level in levels[1:]])
        return cls(
            starts,
            words,
            sizes_to_offsets(np.bitwise_count(words).astype(np.int64)),
            np.concatenate(placed_keys),
        )

    def __len__(self) -> int:
        return len(self.keys)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot, or ``NOT_FOUND`` for keys the hash was not built with."""
        slots = np.full(len(keys), NOT_FOUND)
        pending = np.arange(len(keys))
        for level, (start, n_bits) in enumerate(
            zip(self.level_starts, np.diff(self.level_starts))
        ):
            positions = start + _places(keys[pending], level, n_bits)
            # Shift the key's bit into the most significant position, leaving only the word's preceding bits below it.
            words = self.words[positions >> 6] << (63 - (positions & 63)).astype(
                np.uint64
            )
            is_set = words >> 63 == 1
            slots[pending[is_set]] = (
                self.bits_before[positions[is_set] >> 6]
                + np.bitwise_count(words[is_set])
                - 1
            )
            pending = pending[~is_set]
        candidates = np.flatnonzero(slots != NOT_FOUND)
        slots[candidates[self.keys[slots[candidates]] != keys[candidates]]] = NOT_FOUND
        return slots


def _places(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    salt = mix64(np.array([level + 1], np.uint64))
    return (mix64(keys.astype(np.uint64) + salt) % np.uint64(n_bits)).astype(np.int64)
