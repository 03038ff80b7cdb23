"""A fixed-size cache of the token ids of recently encoded words."""

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from stakeline.llm.ragged import Ragged, lengths_to_offsets

SLOT_BITS = 20

_KEY_BYTES = 24
_MAX_IDS = 11
# Odd 64-bit hash multipliers, one for each eight bytes of a key.
_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class WordCache:
    """A direct-mapped cache: a new word evicts the entry in its slot. Keys are compared in full."""

    def __init__(self, largest_id: int, slot_bits: int = SLOT_BITS):
        id_type = np.min_scalar_type(largest_id)
        entry_dtype = [
            ("key", "<u8", _KEY_BYTES // 8),
            ("count", id_type),
            ("ids", id_type, _MAX_IDS),
        ]
        self._entries = np.zeros(1 << slot_bits, entry_dtype)
        self._shift = np.uint64(64 - slot_bits)

    def encode(
        self, words: Ragged, encode_misses: Callable[[Ragged], Ragged]
    ) -> Ragged:
        """Return token ids for ``words``, which must each be non-empty.

        Words too long to fit in a slot are never cached and are re-encoded on every call.
        """
        keys = _pad_rows(words, _KEY_BYTES)
        keys[:, -1] = np.minimum(words.lengths(), _KEY_BYTES)
        keys = keys.view("<u8")
        slots = ((keys ^ keys >> np.uint64(29)) @ _MULTIPLIERS >> self._shift).view(
            np.int64
        )
        entries = self._entries.take(slots)
        is_hit = (entries["key"] == keys).all(axis=1)

        miss_indices = np.flatnonzero(~is_hit)
        encoded_misses = encode_misses(words.take(miss_indices))
        new_entries = entries.take(miss_indices)
        new_entries["key"], new_entries["count"] = (
            keys[miss_indices],
            encoded_misses.lengths(),
        )
        new_entries["ids"] = _pad_rows(encoded_misses, _MAX_IDS)
        is_cacheable = (words.lengths()[miss_indices] < _KEY_BYTES) & (
            encoded_misses.lengths() <= _MAX_IDS
        )
        self._entries.put(
            slots[miss_indices[is_cacheable]], new_entries.compress(is_cacheable)
        )

        cached_lengths = entries["count"] * is_hit
        cached_ids = entries["ids"][np.arange(_MAX_IDS) < cached_lengths[:, None]]
        lengths = np.append(cached_lengths, encoded_misses.lengths())
        row_indices = np.arange(len(words))
        row_indices[miss_indices] = len(words) + np.arange(len(miss_indices))
        values = np.concatenate(
            [cached_ids, encoded_misses.values], dtype=encoded_misses.values.dtype
        )
        return Ragged(values, lengths_to_offsets(lengths)).take(row_indices)


def _pad_rows(rows: Ragged, width: int) -> np.ndarray:
    """Truncate or zero-pad each row to ``width`` values."""
    windows = sliding_window_view(np.pad(rows.values, (0, width)), width)[
        rows.offsets[:-1]
    ]
    return windows * (np.arange(width) < rows.lengths()[:, None])
