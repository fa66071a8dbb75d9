"""Minimal perfect hashing for 128-bit keys, using about three bits per key.

Keys are hashed into a bit array with two bits per key. Collision-free keys set their bit, and
colliding keys are rehashed into a smaller array at the next level. A key's slot is the number of
set bits preceding its bit (Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive
Key Sets", 2017).
"""

from __future__ import annotations

import numpy as np

from gloomcast.llm.arrays import lengths_to_offsets

# The multipliers of the SplitMix64 finaliser.
_MIXERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class PerfectHash:
    """Maps each of n keys to a unique slot in ``range(n)``. A key is two random 64-bit halves."""

    def __init__(self, level_sizes: list[int], bits: np.ndarray):
        self.level_sizes, self.bits = level_sizes, bits
        self._set_before = lengths_to_offsets(np.bitwise_count(bits))

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> PerfectHash:
        """Build a perfect hash over the given keys, which must be distinct."""
        levels = []
        while len(high):
            if len(levels) == 256:
                raise ValueError("the keys of a perfect hash must be distinct")
            size = 64 * -(-len(high) // 32)
            positions = _positions(high, low, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            has_collision = ~levels[-1][positions]
            high = high[has_collision]
            low = low[has_collision]
        bits = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        )
        return cls([len(level) for level in levels], bits.view("<u8"))

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys map to either -1 or another key's slot."""
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        word_offset = 0
        for level, size in enumerate(self.level_sizes):
            positions = _positions(high[pending], low[pending], level, size)
            word_indices = word_offset + (positions >> 6)
            prefix_bits = self.bits[word_indices] << (63 - (positions & 63)).astype(
                np.uint64
            )
            found = prefix_bits >> 63 == 1
            ranks = self._set_before[word_indices] + np.bitwise_count(prefix_bits) - 1
            slots[pending[found]] = ranks[found]
            pending = pending[~found]
            word_offset = word_offset + size // 64
        return slots


def _positions(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (
        low.view(np.uint64) + high.view(np.uint64) * np.uint64(level) + np.uint64(level)
    )
    for multiplier in _MIXERS:
        mixed = (mixed ^ mixed >> 30) * multiplier
    return ((mixed >> 16) % size).astype(np.int64)
