"""Groups near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Fingerprints are deduplicated first, so exact duplicates cost one entry. They are then partitioned
into cells of a few thousand: two fingerprints within distance d agree on at least one of any d + 1
disjoint sets of bits, so they share a cell. Oversized cells are repartitioned on additional bits.
Each task self-joins its cells using a Gray-order index and emits a spanning forest, not all pairs.
"""

import math
import re
from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from stakeline.llm.frames import document_key, sparing_disk, temp_column_name
from stakeline.llm.gray_index import GrayIndex
from stakeline.llm.ragged import Ragged
from stakeline.llm.tasks import Columns, map_small_groups, apply_text_udf, text_as_utf8
from stakeline.network.components import with_component
from stakeline.network.kernels import union_components
from stakeline.runtime.scratch import materialize_with_cleanup, materialize
from stakeline.runtime.skew import deduplicate_by_key, join_lookup
from stakeline.runtime.small_tables import collect_bounded, create_small_dataframe

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_CELL_SIZE = 100_000

_HASH_SEED = 42
_PIECE_BYTES = 1 << 18
_WHITESPACE_PATTERN = re.compile(rb"\s")
_TARGET_CELL_SIZE = 2048


def simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of ``text``: the bits set in over half the XXH64 hashes of its shingles.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than a
    shingle is treated as a single shingle, and a text without words has fingerprint zero.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
        text_as_utf8(),
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Groups are connected components. Null and empty texts share a fingerprint and therefore a group.
    Duplicate rows are preserved. A document with a null id is linked like any other but never
    supplies the group's id, so a group with only null ids has a null ``component_id``.
    """
    fingerprints, representatives = _group(docs, shingle_words, max_distance)
    return join_lookup(fingerprints, representatives, ["fingerprint"]).select(
        _extract_doc_id(col("document")).alias("doc_id"),
        "fingerprint",
        _extract_doc_id(col("first")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per group: the one with the minimum id, even if duplicated."""
    _, representatives = _group(docs, shingle_words, max_distance)
    key_col = temp_column_name()
    tiebreak_col = temp_column_name()
    keyed_docs = docs.withColumns(
        {key_col: document_key(), tiebreak_col: _row_digest(docs)}
    )
    representative_keys = representatives.where("is_first").select(
        col("first").alias(key_col)
    )
    return (
        deduplicate_by_key(keyed_docs, [key_col], [tiebreak_col])
        .join(representative_keys, key_col)
        .drop(key_col, tiebreak_col)
    )


def find_hamming_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_cell_size: int = MAX_CELL_SIZE,
) -> DataFrame:
    """Add a ``component`` column with the minimum fingerprint in each row's connected component.

    The input must be materialized and have one row per ``fingerprint``.
    ``max_cell_size`` limits the work per task and does not affect the result.
    """
    entries = reduce(
        DataFrame.union,
        _partition_into_cells(fingerprints, max_distance, max_cell_size),
    )
    build_forest = partial(_spanning_forest, max_distance=max_distance)
    forest = map_small_groups(
        entries, "cell", build_forest, "fingerprint long, root long"
    )
    return with_component(
        fingerprints, materialize(forest, "forest"), [], "fingerprint", "root"
    )


def _group(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key and fingerprint, and the first document in each fingerprint's group."""

    def find_representatives() -> DataFrame:
        distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
            F.min("document").alias("document")
        )
        components = find_hamming_components(
            materialize(distinct_fingerprints, "distinct"), max_distance
        )
        components = materialize(components, "linked")
        representatives = components.groupBy("component").agg(
            F.min("document").alias("first")
        )
        return join_lookup(components, representatives, ["component"]).select(
            "fingerprint", "first", (col("document") == col("first")).alias("is_first")
        )

    with sparing_disk(docs.sparkSession):
        columns = document_key().alias("document"), simhash(shingle_words).alias(
            "fingerprint"
        )
        fingerprints = materialize(docs.select(*columns), "fingerprints")
        return fingerprints, materialize_with_cleanup(
            find_representatives, "near-duplicates"
        )


def _extract_doc_id(document: Column) -> Column:
    return when(~document["unnamed"], document["id"])


def _row_digest(docs: DataFrame) -> Column:
    """Hash all columns except ``text``, supporting arbitrary column names and types."""
    quoted_columns = [
        f"`{name.replace('`', '``')}`" for name in docs.columns if name != "text"
    ]
    return xxhash64(struct(*quoted_columns).cast("string"))


def _compute_fingerprints(texts: Ragged, shingle_words: int) -> np.ndarray:
    bit_votes = np.zeros((len(texts), 64), np.int64)
    for row, text in enumerate(texts.to_bytes()):
        for words in _iter_overlapping_word_chunks(text, shingle_words):
            shifted_words = (
                words[offset:] for offset in range(min(shingle_words, len(words)))
            )
            shingles = map(b" ".join, zip(*shifted_words, strict=False))
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
            )
            bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
            bit_votes[row] += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return np.packbits(bit_votes > 0).view("<i8")


def _iter_overlapping_word_chunks(
    text: bytes, shingle_words: int
) -> Iterator[list[bytes]]:
    """Yield lowercased words in overlapping chunks so that each shingle is in exactly one chunk."""
    words, start = [], 0
    while start < len(text):
        whitespace_match = _WHITESPACE_PATTERN.search(text, start + _PIECE_BYTES)
        end = whitespace_match.end() if whitespace_match else len(text)
        next_words = text[start:end].lower().split()
        start = end
        if next_words and len(words) >= shingle_words:
            yield words
            words = words[len(words) - shingle_words + 1 :]
        words += next_words
    yield words


def _partition_into_cells(
    fingerprints: DataFrame, max_distance: int, max_cell_size: int
) -> Iterator[DataFrame]:
    """Assign fingerprints to size-limited cells so that every near-duplicate pair shares a cell."""
    # A cell with too few free bits to be repartitioned cannot be larger than this.
    max_cell_size = max(max_cell_size, 2**max_distance)
    target_size = min(_TARGET_CELL_SIZE, max_cell_size / 2)
    pending = fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
    max_size_per_mask = [(0, fingerprints.count())]
    while max_size_per_mask:
        mask_pairs = {
            (mask, extended_mask)
            for mask, size in max_size_per_mask
            for extended_mask in _extend_mask(mask, size / target_size, max_distance)
        }
        masks = create_small_dataframe(
            fingerprints.sparkSession, mask_pairs, "mask long, wider long"
        )
        cell_id = xxhash64("wider", col("fingerprint").bitwiseAND(col("wider")))
        assignments = pending.join(broadcast(masks), "mask").select(
            cell_id.alias("cell"), "fingerprint", col("wider").alias("mask")
        )
        cell_sizes = assignments.groupBy("cell", "mask").count()
        oversized_cells = materialize(
            cell_sizes.where(col("count") > max_cell_size), "crowded-cells"
        )
        max_size_per_mask = collect_bounded(
            oversized_cells.groupBy("mask").max("count"), "masks of crowded cells"
        )
        if max_size_per_mask:
            flagged = materialize(
                join_lookup(assignments, oversized_cells, ["cell", "mask"], "left"),
                "cells",
            )
            assignments = flagged.where(isnull("count"))
            pending = (
                flagged.where(isnotnull("count"))
                .select("fingerprint", "mask")
                .distinct()
            )
        yield assignments.select("cell", "fingerprint")


def _extend_mask(mask: int, target_cell_count: float, max_distance: int) -> list[int]:
    """Extend the signed mask with each of ``max_distance + 1`` disjoint bands of its free bits.

    The initial bands are just wide enough for uniformly distributed fingerprints. An oversized
    cell indicates similar fingerprints, so it is repartitioned on all of its remaining bits.
    """
    free_bits = [bit for bit in range(64) if not mask >> bit & 1]
    num_bands = max_distance + 1
    band_width = (
        len(free_bits) if mask else math.ceil(math.log2(max(target_cell_count, 4)))
    )
    band_masks = (
        sum(1 << bit for bit in free_bits[band::num_bands][:band_width])
        for band in range(num_bands)
    )
    return [mask | int(np.uint64(band_mask).view(np.int64)) for band_mask in band_masks]


def _spanning_forest(entries: pa.RecordBatch, max_distance: int) -> Columns:
    """Map each fingerprint with a match in these cells to the minimum one in its component."""
    fingerprints = entries["fingerprint"].to_numpy()
    distinct_fingerprints, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct_fingerprints))
    index = GrayIndex(fingerprints.view(np.uint64), entries["cell"].to_numpy())
    for left, right in index.close_pairs(max_distance):
        roots = union_components(roots, node_ids[left], node_ids[right])
    has_match = np.bincount(roots)[roots] > 1
    return {
        "fingerprint": distinct_fingerprints[has_match],
        "root": distinct_fingerprints[roots[has_match]],
    }
