"""NumPy kernels for substring deduplication: group suffixes by anchor and sort each group.

A window is the first ``length`` bytes of a suffix. Its anchor is a shorter substring selected by
content alone, so equal windows have equal anchors and adjacent windows usually share one
(winnowing; Schleimer et al., 2003).
"""

from typing import NamedTuple

import numpy as np

from stakeline.llm.ragged import GOLDEN_RATIO, Ragged, run_start_indices, is_run_start

_GRAM_BYTES = 8
_WINDOWS_PER_BLOCK = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)


class Stretches(NamedTuple):
    """Segments of consecutive windows with equal anchors, as byte ranges in a slice of texts."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    """A hash of the anchor's bytes."""
    uses: np.ndarray
    """The number of positions in the segment where the anchor was selected."""

    def where(self, selector: np.ndarray | slice) -> "Stretches":
        """Return the segments selected by a boolean mask or slice."""
        return Stretches(*(field[selector] for field in self))


def find_anchored_segments(texts: Ragged, length: int, anchor_bytes: int) -> Stretches:
    """Split texts into segments that together contain every window exactly once."""
    num_windows = len(texts.values) - length + 1
    blocks = [
        _find_block_segments(texts, block_start, length, anchor_bytes)
        for block_start in range(0, num_windows, _WINDOWS_PER_BLOCK)
    ]
    empty_block = np.empty((len(Stretches._fields), 0), np.int64)
    return Stretches(*np.concatenate([empty_block, *blocks], axis=1))


def bucket_pointers(texts: Ragged, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes of at least ``depth`` bytes by that prefix (Schürmann and Stoye, 2007).

    Returns the suffix positions and their bucket pointers, which compare like the prefixes. A
    pointer is the first index of its bucket in the suffix array. Suffixes are initially bucketed
    by q-gram. Each bucket is refined by sorting its suffixes on the pointers a fixed offset ahead.
    The updated pointers are the sort keys for the next refinement, which doubles the offset.
    """
    suffix_lengths = np.repeat(texts.offsets[1:], texts.lengths()) - np.arange(
        len(texts.values)
    )
    pointers = np.zeros(len(texts.values), np.int64)

    def refine_buckets(
        suffixes: np.ndarray, keys: np.ndarray, prefix_length: int
    ) -> None:
        """Split buckets by their sorted keys, which identify the first ``prefix_length`` bytes."""
        is_bucket_start = is_run_start(keys)
        pointers[suffixes] += run_start_indices(is_bucket_start) - run_start_indices(
            is_run_start(pointers[suffixes])
        )
        offset = min(prefix_length, depth - prefix_length)
        is_singleton = is_bucket_start & np.append(is_bucket_start[1:], True)
        suffixes = suffixes[
            ~is_singleton & (suffix_lengths[suffixes] >= prefix_length + offset)
        ]
        if offset and len(suffixes):
            keys = pointers[suffixes] * len(pointers) + pointers[suffixes + offset]
            suffixes, keys = _sort_suffixes(suffixes, keys, "stable")
            refine_buckets(suffixes, keys, prefix_length + offset)

    gram_bytes = min(_GRAM_BYTES, depth)
    gram_starts = np.flatnonzero(suffix_lengths >= gram_bytes)
    grams = _pack_byte_ngrams(texts.values, gram_bytes)[gram_starts].byteswap()
    refine_buckets(*_sort_suffixes(gram_starts, grams, "quicksort"), gram_bytes)
    suffix_starts = np.flatnonzero(suffix_lengths >= depth)
    return suffix_starts, pointers[suffix_starts]


def _sort_suffixes(
    suffixes: np.ndarray, keys: np.ndarray, kind: str
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind=kind)
    return suffixes[order], keys[order]


def _find_block_segments(
    texts: Ragged, block_start: int, length: int, anchor_bytes: int
) -> Stretches:
    data = texts.values[block_start : block_start + _WINDOWS_PER_BLOCK + length - 1]
    candidates_per_window = length - anchor_bytes + 1
    grams = _pack_byte_ngrams(data, min(_GRAM_BYTES, anchor_bytes))
    positions = np.arange(len(data) - anchor_bytes + 1, dtype=np.uint64)
    candidate_keys = (
        grams[: len(positions)] * GOLDEN_RATIO
    ) & ~_POSITION_MASK | positions
    minimizers = _sliding_minimum(candidate_keys, candidates_per_window)

    # A run of windows also ends at the start of a text, and where windows first overrun its end.
    is_boundary = np.append(is_run_start(minimizers), True)
    text_bounds = (
        np.concatenate([texts.offsets, texts.offsets - length + 1]) - block_start
    )
    is_boundary[text_bounds[(text_bounds >= 0) & (text_bounds < len(minimizers))]] = (
        True
    )
    boundaries = np.flatnonzero(is_boundary) + block_start
    text_indices = np.searchsorted(texts.offsets, boundaries[:-1], side="right") - 1
    in_bounds = boundaries[:-1] + length <= texts.offsets[text_indices + 1]
    text_indices = text_indices[in_bounds]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds]
    anchor_positions = (minimizers[starts - block_start] & _POSITION_MASK).view(
        np.int64
    )
    anchors = _hash_strings(grams, anchor_positions, anchor_bytes)

    # In periodic text each window has its own anchor position, so merge runs with equal anchors.
    run_starts = starts[run_start_indices(is_run_start(text_indices, anchors))]
    first_runs = np.flatnonzero(
        is_run_start(run_starts, (starts - run_starts) // candidates_per_window)
    )
    anchor_counts = np.diff(first_runs, append=len(starts))
    segment_ends = ends[first_runs + anchor_counts - 1] + length - 1
    return Stretches(
        text_indices[first_runs],
        starts[first_runs],
        segment_ends,
        anchors[first_runs],
        anchor_counts,
    )


def _pack_byte_ngrams(data: np.ndarray, size: int) -> np.ndarray:
    """Pack the ``size`` bytes (at most eight) at each position into a little-endian integer."""
    padded = np.append(data, np.zeros(_GRAM_BYTES, np.uint8))
    return np.ndarray(len(data), "<u8", padded, strides=1) & np.uint64(
        (1 << 8 * size) - 1
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _hash_strings(grams: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    last_offset = max(size - _GRAM_BYTES, 0)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, last_offset, _GRAM_BYTES), last_offset):
        hashes = (hashes + grams[starts + offset]) * GOLDEN_RATIO
        hashes ^= hashes >> np.uint64(29)
    return hashes.view(np.int64)
