"""A hierarchical index of 64-bit fingerprints for Hamming-distance joins (Tang et al., 2015).

Fingerprints that are adjacent in Gray code order share many bits. Each node merges two adjacent
child nodes and stores the bits common to all their fingerprints. The search counts each differing
bit once, at the highest node pair where it is known, and prunes a pair of subtrees as soon as
their accumulated distance exceeds the threshold.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_PAIRS_PER_STEP = 1 << 15


class _Level(NamedTuple):
    pattern: np.ndarray
    shared: np.ndarray
    """Mask of the bits where all of a node's fingerprints match its pattern."""
    own: np.ndarray
    """Mask of the shared bits not already covered by the parent node."""
    first_cell: np.ndarray
    last_cell: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """An index of one or more unsigned fingerprints that only matches pairs in the same cell."""

    def __init__(self, fingerprints: np.ndarray, cells: np.ndarray):
        self._order = np.lexsort((gray_rank(fingerprints), cells))
        pattern = fingerprints[self._order]
        shared_mask = ~np.zeros_like(pattern)
        first_cell = last_cell = cells[self._order]
        self._levels = []
        while len(pattern) > 1:
            left = np.arange(0, len(pattern), 2)
            right = np.minimum(left + 1, len(pattern) - 1)
            parent_mask = (
                shared_mask[left]
                & shared_mask[right]
                & ~(pattern[left] ^ pattern[right])
            )
            own_mask = shared_mask & ~np.repeat(parent_mask, 2)[: len(shared_mask)]
            self._levels.append(
                _Level(pattern, shared_mask, own_mask, first_cell, last_cell)
            )
            pattern, shared_mask = pattern[left], parent_mask
            first_cell = first_cell[left]
            last_cell = last_cell[right]

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs for all same-cell fingerprints within ``max_distance``."""
        root = np.zeros(1, np.int64)
        stack = [(len(self._levels), root, root, np.zeros(1, np.uint8))]
        while stack:
            height, left, right, distances = stack.pop()
            if height == 0:
                yield self._order[left[left < right]], self._order[right[left < right]]
                continue
            children = _descend(
                self._levels[height - 1], left, right, distances, max_distance
            )
            for start in range(0, len(children[0]), _PAIRS_PER_STEP):
                batch = slice(start, start + _PAIRS_PER_STEP)
                stack.append((height - 1, *(array[batch] for array in children)))


def _descend(
    level: _Level,
    left: np.ndarray,
    right: np.ndarray,
    distances: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the child pairs that may still contain a match, with their accumulated distances."""
    left = (2 * left[:, None] + [0, 0, 1, 1]).ravel()
    right = (2 * right[:, None] + [0, 1, 0, 1]).ravel()
    is_valid = (left <= right) & (right < len(level.pattern))
    left = left[is_valid]
    right = right[is_valid]
    distances = np.repeat(distances, 4)[is_valid]
    new_bits_mask = (level.own[left] & level.shared[right]) | (
        level.own[right] & level.shared[left]
    )
    distances += np.bitwise_count(
        (level.pattern[left] ^ level.pattern[right]) & new_bits_mask
    )
    is_candidate = (distances <= max_distance) & (
        level.last_cell[left] >= level.first_cell[right]
    )
    return left[is_candidate], right[is_candidate], distances[is_candidate]
