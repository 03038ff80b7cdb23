"""BPE encoding with a cache for repeated text, and BPE decoding.

Texts are split by content-defined chunking with a rolling hash, so a passage produces the same
chunks wherever it appears. Chunks that repeat across the corpus are encoded once and broadcast.
Concatenating per-chunk token ids is incorrect where a chunk boundary splits a token, so a window
around each boundary is re-encoded and expanded until its first and last tokens match the per-chunk
encoding. The result is identical to encoding the whole text, and no documents are shuffled.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc
from xxhash import xxh3_64_intdigest

from stakeline.llm.encoder import Encoder, BroadcastEncoder
from stakeline.llm.frames import add_derived_columns
from stakeline.llm.ragged import Ragged, lengths_to_offsets
from stakeline.llm.tasks import (
    Columns,
    map_partitions,
    apply_batch_udf,
    apply_text_udf,
    iter_text_slices,
    text_as_utf8,
)

MEAN_CHUNK_BYTES = 256
MAX_SHARED_BYTES = 8 << 20

_HASH_WINDOW = 16
_MAX_SHARED_CHUNKS = 100_000
_BYTE_HASHES = np.array(
    [xxh3_64_intdigest(bytes([byte])) >> 32 for byte in range(256)], np.uint32
)


def encode_texts(
    docs_df: DataFrame,
    tokenizer_path: str,
    round_trip: bool = False,
    mean_chunk_bytes: int = MEAN_CHUNK_BYTES,
    max_shared_bytes: int = MAX_SHARED_BYTES,
) -> DataFrame:
    """Add a column of token ``ids`` and, if ``round_trip`` is set, the ``decoded`` text.

    Special tokens are not added, but any that appear in the text map to their ids. Null or empty
    text produces no ids, and duplicate rows are preserved. Malformed UTF-8 is read as U+FFFD.

    The most frequent chunks are cached and broadcast, up to ``max_shared_bytes`` of text. Other
    chunks are encoded by the tasks that read them. Neither size parameter affects the ids.
    """
    encoder = BroadcastEncoder(docs_df.sparkSession, tokenizer_path)
    chunk_cache = docs_df.sparkSession.sparkContext.broadcast(
        encode_shared_chunks(docs_df, encoder, mean_chunk_bytes, max_shared_bytes)
    )

    def encode_batch(texts: Ragged) -> Columns:
        ids = encode_in_chunks(
            texts, encoder.get(), mean_chunk_bytes, chunk_cache.value
        )
        decoded = {"decoded": encoder.get().decode(ids)} if round_trip else {}
        return {"ids": ids.to_lists()} | decoded

    column_types = {"ids": "array<int>"} | ({"decoded": "string"} if round_trip else {})
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    encoded = apply_text_udf(encode_batch, schema, text_as_utf8(repaired=True))
    return add_derived_columns(
        docs_df, encoded, lambda result: {name: result[name] for name in column_types}
    )


def decode_ids(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column, including special tokens.

    Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    encoder = BroadcastEncoder(encoded_df.sparkSession, tokenizer_path)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = Ragged(id_lists.flatten().fill_null(-1).to_numpy(), offsets)
        return pa.array(encoder.get().decode(ids), pa.string())

    return encoded_df.withColumn(
        "decoded", apply_batch_udf(decode_batch, "string", "ids")
    )


def encode_shared_chunks(
    docs_df: DataFrame, encoder: BroadcastEncoder, mean_chunk_bytes: int, max_bytes: int
) -> dict[bytes, bytes]:
    """Map the most frequently repeated chunks to packed token ids, up to ``max_bytes`` of text."""

    def iter_hashed_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, Ragged]]:
        for batch in batches:
            for _, texts in iter_text_slices(batch["text"]):
                chunks = split_chunks(texts, mean_chunk_bytes)
                digests = np.fromiter(
                    map(xxh3_64_intdigest, chunks.to_bytes()), np.uint64
                )
                yield digests.view(np.int64), chunks

    def compute_chunk_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for digests, chunks in iter_hashed_chunks(batches):
            yield {"digest": digests, "size": chunks.lengths()}

    def extract_selected_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for digests, chunks in iter_hashed_chunks(batches):
            is_selected = (
                selected_digests.take(
                    np.searchsorted(selected_digests, digests), mode="clip"
                )
                == digests
            )
            yield {"chunk": chunks.to_binary().filter(is_selected).unique()}

    def encode_batch(chunks: Ragged) -> pa.Array:
        return encoder.get().encode(chunks).to_binary()

    texts_df = docs_df.select(text_as_utf8(repaired=True).alias("text"))
    frequent_chunks = (
        map_partitions(texts_df, compute_chunk_sizes, "digest long, size int")
        .where(col("size").between(_HASH_WINDOW, max_bytes))
        .groupBy("digest", "size")
        .count()
        .where(col("count") > 1)
        .orderBy(desc("count"), "digest")
        .limit(_MAX_SHARED_CHUNKS)
        .toArrow()
    )
    within_budget = (
        np.cumsum(frequent_chunks["size"].to_numpy(), dtype=np.int64) <= max_bytes
    )
    selected_digests = np.sort(frequent_chunks["digest"].to_numpy()[within_budget])
    if not len(selected_digests):
        return {}
    chunks_df = map_partitions(
        texts_df, extract_selected_chunks, "chunk binary"
    ).distinct()
    table = chunks_df.withColumn(
        "ids", apply_text_udf(encode_batch, "binary", col("chunk"))
    ).toArrow()
    return dict(zip(table["chunk"].to_pylist(), table["ids"].to_pylist(), strict=True))


def split_chunks(texts: Ragged, mean_bytes: int) -> Ragged:
    """Split texts at character boundaries where the rolling hash is at or below a threshold."""
    prefix_sums = np.cumsum(_BYTE_HASHES.take(texts.values), dtype=np.uint32)
    hashes = prefix_sums[_HASH_WINDOW:] - prefix_sums[:-_HASH_WINDOW]
    boundaries = np.flatnonzero(hashes <= (2**32 - 1) // mean_bytes) + _HASH_WINDOW
    # Enforce a minimum gap; a run of one character would otherwise split at every position or none.
    boundaries = boundaries[np.diff(boundaries, prepend=0) > mean_bytes // 16]
    is_char_start = texts.values[boundaries] & 0xC0 != 0x80
    return Ragged(texts.values, np.union1d(boundaries[is_char_start], texts.offsets))


def encode_in_chunks(
    texts: Ragged,
    encoder: Encoder,
    mean_chunk_bytes: int,
    chunk_cache: Mapping[bytes, bytes],
) -> Ragged:
    """Encode each text chunk by chunk, reusing the token ids in ``chunk_cache`` where available."""
    chunks = split_chunks(texts, mean_chunk_bytes)
    unique_chunks, inverse_indices = chunks.distinct()
    packed_ids = list(map(chunk_cache.get, unique_chunks.to_bytes()))
    cache_misses = np.flatnonzero([ids is None for ids in packed_ids])
    for index, ids in zip(
        cache_misses,
        encoder.encode(unique_chunks.take(cache_misses)).to_bytes(),
        strict=True,
    ):
        packed_ids[index] = ids
    initial_ids = Ragged.from_bytes(packed_ids, np.int32).take(inverse_indices).values

    ids = _repair_chunk_boundaries(
        texts, np.setdiff1d(chunks.offsets, texts.offsets), initial_ids, encoder
    )
    return encoder.split_like(texts, ids)


def _repair_chunk_boundaries(
    texts: Ragged, boundaries: np.ndarray, initial_ids: np.ndarray, encoder: Encoder
) -> np.ndarray:
    """Re-encode a window around each chunk boundary and splice the result into ``initial_ids``.

    A window starts and ends at word boundaries that are also token boundaries in ``initial_ids``.
    Once its first and last tokens match ``initial_ids``, every adjacent token pair has occurred in
    a correct encoding, which guarantees that the whole sequence is the correct encoding of its text.
    """
    if not len(boundaries):
        return initial_ids
    token_starts = lengths_to_offsets(encoder.tokens.lengths()[initial_ids])
    split_points = token_starts[encoder.is_word_edge(texts)[token_starts]]
    text_indices = np.searchsorted(texts.offsets, boundaries) - 1
    prev_split = np.searchsorted(split_points, boundaries) - 1
    next_split = np.searchsorted(split_points, boundaries, side="right")
    radius = np.ones(len(boundaries), np.int64)
    while True:
        lower = np.maximum(
            split_points.take(prev_split - radius, mode="clip"),
            texts.offsets[text_indices],
        )
        upper = np.minimum(
            split_points.take(next_split + radius, mode="clip"),
            texts.offsets[text_indices + 1],
        )
        lower = np.minimum.accumulate(lower[::-1])[::-1]
        upper = np.maximum.accumulate(upper)
        is_window_start = np.append(True, lower[1:] >= upper[:-1])
        starts = lower[is_window_start]
        ends = upper[np.append(is_window_start[1:], True)]
        window_tokens = encoder.encode(Ragged.from_spans(texts.values, starts, ends))

        start_indices = np.searchsorted(token_starts, starts)
        end_indices = np.searchsorted(token_starts, ends)
        edge_tokens = window_tokens.values[
            [window_tokens.offsets[:-1], window_tokens.offsets[1:] - 1]
        ]
        is_text_edge = np.isin([starts, ends], texts.offsets)
        is_match = (
            (edge_tokens == initial_ids[[start_indices, end_indices - 1]])
            | is_text_edge
        ).all(axis=0)
        if is_match.all():
            return _splice_tokens(
                initial_ids, start_indices, end_indices, window_tokens
            )
        radius[~is_match[np.cumsum(is_window_start) - 1]] *= 2


def _splice_tokens(
    ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, replacements: Ragged
) -> np.ndarray:
    """Return ``ids`` with each slice ``start:end`` replaced by its row in ``replacements``."""
    offsets = np.concatenate([[0], np.column_stack([starts, ends]).ravel()])
    segments = Ragged(
        np.append(ids, replacements.values),
        np.append(offsets, len(ids) + replacements.offsets),
    )
    segment_indices = np.arange(len(offsets))
    segment_indices[1::2] = len(offsets) + np.arange(len(replacements))
    return segments.take(segment_indices).values
