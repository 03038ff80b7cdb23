"""Minimal perfect hashing: map n known keys to slots 0 to n - 1 using a few bits per key.

Keys are hashed into a bit array, and those without a collision set their bit. Colliding keys are
rehashed into a smaller array at the next level (Limasset et al., 2017). A key's slot is the rank of
its bit, i.e. the number of set bits before it. A lookup takes fewer than two probes on average,
regardless of the number of keys.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from stakeline.llm.ragged import lengths_to_offsets

_BITS_PER_KEY = 2
# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


class PerfectHash:
    """Perfect hash over uint64 pairs. ``levels`` holds each bit array's offset in ``words``."""

    def __init__(self, levels: np.ndarray, words: np.ndarray):
        self.levels, self.words = levels, words
        self._ranks = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function for ``keys``, which must be distinct."""
        if len(np.unique(keys, axis=0)) < len(keys):
            raise ValueError("A perfect hash function needs distinct keys.")
        bit_arrays = []
        while len(keys):
            num_bits = 64 * (_BITS_PER_KEY * len(keys) // 64 + 1)
            bit_indices = _probe(keys, len(bit_arrays), num_bits)
            is_singleton = np.bincount(bit_indices, minlength=num_bits) == 1
            bit_arrays.append(np.packbits(is_singleton, bitorder="little").view("<u8"))
            keys = keys[~is_singleton[bit_indices]]
        levels = lengths_to_offsets(
            np.array([len(array) for array in bit_arrays], np.int64)
        )
        return cls(levels, np.concatenate([np.empty(0, "<u8"), *bit_arrays]))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, end) in enumerate(pairwise(self.levels.tolist())):
            if not len(pending):
                break
            word_indices, bit_offsets = np.divmod(
                _probe(keys[pending], level, 64 * (end - start)), 64
            )
            words = self.words[start + word_indices]
            masks = np.uint64(1) << bit_offsets.astype(np.uint64)
            is_set = words & masks != 0
            ranks = self._ranks[start + word_indices] + np.bitwise_count(
                words & (masks - np.uint64(1))
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
        return slots


def _probe(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    hashes = np.full(len(keys), (level + 1) * _GAMMA % 2**64, np.uint64)
    for key_part in keys.T:
        hashes += key_part
        hashes = (hashes ^ hashes >> np.uint64(30)) * np.uint64(_FIRST_MIX)
        hashes = (hashes ^ hashes >> np.uint64(27)) * np.uint64(_SECOND_MIX)
        hashes ^= hashes >> np.uint64(31)
    return (hashes % np.uint64(num_bits)).view(np.int64)
