"""Ragged arrays: variable-length rows in one flat array, used by tasks for texts and token ids."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Fibonacci hashing multiplier, used to combine adjacent values into a single hash.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Ragged:
    """Ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.

    The rows cover all of ``values``.
    """

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, rows: pa.Array, dtype=np.uint8) -> Ragged:
        """Create a view of an Arrow binary array, which must not contain nulls."""
        rows = rows.cast(pa.large_binary())
        _, offsets, data = rows.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(rows) + 1, 8 * rows.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_bytes(cls, rows: Sequence[bytes], dtype=np.uint8) -> Ragged:
        """Create a ragged array from the raw bytes of each row."""
        values = np.frombuffer(b"".join(rows), dtype)
        byte_lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        return cls(values, lengths_to_offsets(byte_lengths // values.itemsize))

    @classmethod
    def from_spans(
        cls, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Ragged:
        """Create a ragged array by copying the slices ``values[start:end]``, which may overlap."""
        offsets = lengths_to_offsets(ends - starts)
        shifts = np.repeat(starts - offsets[:-1], ends - starts)
        return cls(values[shifts + np.arange(offsets[-1])], offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lengths(self) -> np.ndarray:
        """Return the number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths())

    def take(self, indices: np.ndarray) -> Ragged:
        """Return the rows at ``indices``, in the given order."""
        return Ragged.from_binary(self.to_binary().take(indices), self.values.dtype)

    def distinct(self) -> tuple[Ragged, np.ndarray]:
        """Return the distinct rows and each original row's index into them."""
        encoded = self.to_binary().dictionary_encode()
        return (
            Ragged.from_binary(encoded.dictionary, self.values.dtype),
            encoded.indices.to_numpy(),
        )

    def to_binary(self) -> pa.Array:
        """Convert the rows to an Arrow binary array without copying the values."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_bytes(self) -> list[bytes]:
        """Convert the rows to Python byte strings."""
        return self.to_binary().to_numpy(zero_copy_only=False).tolist()

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets, self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first element and every element where any key changes."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = keys[0][1:] != keys[0][:-1]
    for key in keys[1:]:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def run_start_indices(is_start: np.ndarray) -> np.ndarray:
    """Return the start index of each element's run."""
    return np.maximum.accumulate(np.arange(len(is_start)) * is_start)
