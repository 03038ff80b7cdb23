"""Bloom filter cascade for exact set membership over a known universe of keys.

The first level stores the member keys, the second stores the first level's false positives, the
third stores the members that are false positives of the second, and so on until a level has no
false positives (Larisch et al., 2017). This takes a few bytes per member, regardless of key length.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, col, explode, expr, shiftright
from xxhash import xxh3_128_digest

from stakeline.errors import SizeLimitExceededError
from stakeline.llm.ragged import Ragged, lengths_to_offsets
from stakeline.llm.tasks import apply_batch_udf
from stakeline.runtime.scratch import materialize, temporary_tables

MAX_CASCADE_BYTES = 64 << 20

# Caps each level's false positive rate at 2 ** -_MIN_HASHES. A filter with a 50% rate would be
# smaller, but every additional level costs a Spark job.
_MIN_HASHES = 6


class _BloomLevel(NamedTuple):
    seed: int
    hashes: int
    words: np.ndarray

    def passes(self, keys: pa.Array) -> np.ndarray:
        positions = _bit_positions(keys, self.seed, self.hashes, len(self.words))
        return (self.words[positions >> 6] >> (positions & 63) & 1).all(axis=1)


@dataclass(frozen=True)
class BloomCascade:
    """A membership filter that is exact for its members and the key universe it was built for."""

    levels: tuple[_BloomLevel, ...]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Test each key for membership. A key is a member if it passes an odd number of levels."""
        encoded = keys.dictionary_encode()
        is_member = np.zeros(len(encoded.dictionary), bool)
        candidates = np.arange(len(is_member))
        for level in self.levels:
            candidates = candidates[level.passes(encoded.dictionary.take(candidates))]
            is_member[candidates] ^= True
        return is_member[encoded.indices.to_numpy()]

    def listed_among(self, keys: Column) -> Column:
        """Filter an array column to its member keys, broadcasting the cascade to avoid a join."""
        broadcast_cascade = SparkSession.active().sparkContext.broadcast(self)

        def filter_members(key_lists: pa.Array) -> pa.Array:
            keys = key_lists.flatten()
            is_member = broadcast_cascade.value.contains(keys)
            offsets = lengths_to_offsets(
                key_lists.value_lengths().fill_null(0).to_numpy()
            )
            return pa.ListArray.from_arrays(
                lengths_to_offsets(is_member)[offsets], keys.filter(is_member)
            )

        return apply_batch_udf(filter_members, "array<string>", keys)


def build_cascade(
    keys_df: DataFrame, universe_df: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> BloomCascade:
    """Build a cascade of the strings in ``keys_df.key`` over the arrays in ``universe_df.keys``.

    The universe is scanned but not shuffled, since only the first level's false positives are kept.
    Raises ``SizeLimitExceededError`` before building a level that would take the total size over
    ``max_bytes``.
    """
    levels = []
    with temporary_tables():
        members_df = materialize(
            keys_df.select("key").dropna().distinct(), "listed-keys"
        )
        probe_df = universe_df.select("keys")
        probe_count = probe_df.agg(F.sum(array_size("keys"))).first()[0] or 0
        while member_count := members_df.count():
            hashes = max(
                math.ceil(math.log2(1 + probe_count / member_count)), _MIN_HASHES
            )
            size = math.ceil(member_count * hashes / math.log(2) / 64)
            if 8 * (size + sum(len(level.words) for level in levels)) > max_bytes:
                raise SizeLimitExceededError(
                    f"The list needs a cascade of over {max_bytes:,} bytes."
                )
            levels.append(_build_level(members_df, len(levels), hashes, size))
            matched_keys = BloomCascade((levels[-1],)).listed_among(col("keys"))
            false_positives_df = probe_df.select(
                explode(matched_keys).alias("key")
            ).distinct()
            false_positives_df = materialize(
                false_positives_df.join(members_df, "key", "left_anti"),
                "false-positives",
            )
            probe_df, probe_count = (
                members_df.select(array("key").alias("keys")),
                member_count,
            )
            members_df = false_positives_df
    return BloomCascade(tuple(levels))


def _build_level(
    members_df: DataFrame, seed: int, hashes: int, size: int
) -> _BloomLevel:
    positions = apply_batch_udf(
        partial(_bit_position_lists, seed, hashes, size), "array<long>", "key"
    )
    nonzero_words = (
        members_df.select(explode(positions).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("place"))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("word"))
        .toArrow()
    )
    words = np.zeros(size, np.int64)
    words[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
    return _BloomLevel(seed, hashes, words)


def _bit_position_lists(seed: int, hashes: int, size: int, keys: pa.Array) -> pa.Array:
    positions = _bit_positions(keys, seed, hashes, size)
    return Ragged(positions.ravel(), hashes * np.arange(len(keys) + 1)).to_lists()


def _bit_positions(keys: pa.Array, seed: int, hashes: int, size: int) -> np.ndarray:
    """Compute each key's bit positions in a filter of ``size`` 64-bit words by double hashing."""
    digests = b"".join(
        map(xxh3_128_digest, Ragged.from_binary(keys).to_bytes(), repeat(seed))
    )
    hash1, hash2 = np.frombuffer(digests, "<u8").reshape(-1, 2).T
    combined = hash1[:, None] + hash2[:, None] * np.arange(hashes, dtype=np.uint64)
    return ((combined ^ combined >> np.uint64(32)) % np.uint64(64 * size)).view(
        np.int64
    )
