"""Exact substring deduplication using a distributed suffix array. First occurrences are kept.

Sorting all suffixes of a corpus would shuffle many times its size. Only suffixes that begin with
the same window need to be compared, so the array is built in independent partitions:

1. Group windows by anchor and count the anchors. A window whose anchor occurs once is unique,
   which rules out most of a corpus at the cost of one narrow row per few dozen bytes.
2. Shuffle the text segments around the remaining anchors to their groups. Sort their suffixes by
   bucket-pointer refinement, and mark all but the earliest in each final bucket as duplicates.
3. If a group is too large for one task, deduplicate its segments before any shuffle and regroup
   the rest by longer anchors. The last anchor is the whole window, which guarantees termination.

Hashes only determine where bytes are compared, so a collision cannot change the result.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stakeline.llm.frames import (
    DOCUMENT_KEY_SCHEMA,
    document_key,
    sparing_disk,
    temp_column_name,
)
from stakeline.llm.ragged import Ragged, lengths_to_offsets, is_run_start
from stakeline.llm.suffix_buckets import (
    Stretches,
    find_anchored_segments,
    bucket_pointers,
)
from stakeline.llm.tasks import (
    Columns,
    map_partitions,
    map_small_groups,
    apply_batch_udf,
    iter_text_slices,
    text_as_utf8,
)
from stakeline.runtime.scratch import materialize_with_cleanup, materialize
from stakeline.runtime.skew import deduplicate_by_key, join_lookup

MIN_REPEAT_BYTES = 100
MAX_GROUP_SIZE = 500

# Anchor length as a fraction of the window length, for each grouping pass.
_ANCHOR_SHARES = (0.32, 0.8, 1.0)
_SEGMENTS_PER_BATCH = 1 << 15
_DOCUMENT_FIELD = f"document {DOCUMENT_KEY_SCHEMA}"
_SEGMENT_SCHEMA = f"{_DOCUMENT_FIELD}, start int, bytes binary, anchor long, uses int"
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def add_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    max_group_size: int = MAX_GROUP_SIZE,
    column: str = "spans",
) -> DataFrame:
    """Add a column with the byte ranges [``start``, ``end``) that duplicate earlier text.

    A byte is in a span if it lies in a substring of ``min_bytes`` bytes that also starts earlier,
    either in the same text or in a document with a smaller id. Spans are sorted, disjoint and
    non-adjacent. Null, empty and short texts have no spans. ``max_group_size`` limits memory use
    per task and does not affect the result.

    Rows with the same id and text count as one document and get the same spans. Different texts
    with the same id are ordered by hash, and null ids sort last.
    """
    with sparing_disk(docs.sparkSession):
        spans = materialize_with_cleanup(
            lambda: _merge_spans(_find_repeats(docs, min_bytes, max_group_size)),
            "repeats",
        )
    key_col = temp_column_name()
    spans_col = temp_column_name()
    return (
        docs.withColumn(key_col, document_key())
        .join(spans.toDF(key_col, spans_col), key_col, "left")
        .withColumn(column, coalesce(spans_col, array().cast(_SPANS_SCHEMA)))
        .drop(key_col, spans_col)
    )


def bytes_outside_spans(spans: Column | str) -> Column:
    """Return the bytes of ``text`` not covered by any span. The result may be invalid UTF-8."""
    return apply_batch_udf(
        partial(_remove_spans, False), "binary", text_as_utf8(), spans
    )


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Remove repeated spans from ``text``, including any character split by a span boundary.

    All rows are kept, even if their text becomes empty. A null text stays null.
    """
    spans_col = temp_column_name()
    deduplicated_text = apply_batch_udf(
        partial(_remove_spans, True), "binary", text_as_utf8(), spans_col
    ).cast("string")
    docs_with_spans = add_repeated_spans(docs, min_bytes, column=spans_col)
    return docs_with_spans.withColumn(
        "text", when(isnotnull("text"), deduplicated_text)
    ).drop(spans_col)


def _find_repeats(docs: DataFrame, length: int, max_group_size: int) -> DataFrame:
    """Return repeated spans as rows of ``document``, ``start`` and ``end``. Spans may overlap."""
    anchor_sizes = [max(round(fraction * length), 1) for fraction in _ANCHOR_SHARES]
    texts = docs.select(document_key().alias("document"), text_as_utf8().alias("bytes"))
    segments = materialize_with_cleanup(
        lambda: _find_shared_segments(texts, length, anchor_sizes[0], max_group_size),
        "stretches",
    )
    find_windows = partial(_find_repeated_windows, length=length)
    span_dfs = []
    for anchor_bytes in (*anchor_sizes[1:], None):
        small_groups = segments.where(~col("crowded")).drop("crowded")
        span_dfs.append(
            map_small_groups(
                small_groups,
                "anchor",
                find_windows,
                f"{_DOCUMENT_FIELD}, start int, end int",
            )
        )
        oversized_groups = segments.where("crowded")
        if oversized_groups.isEmpty():
            break
        first_segments = deduplicate_by_key(
            oversized_groups, ["bytes"], ["document", "start"]
        )
        first_segments = materialize(
            first_segments.select("document", "start", "bytes"), "first-stretches"
        )
        span_dfs.append(
            _segments_to_spans(oversized_groups).join(
                first_segments, ["document", "start"], "left_anti"
            )
        )
        if anchor_bytes is not None:
            regroup = partial(
                _regroup_segments, first_segments, length, anchor_bytes, max_group_size
            )
            segments = materialize_with_cleanup(regroup, "stretches")
    return reduce(DataFrame.unionByName, span_dfs)


def _find_shared_segments(
    texts: DataFrame, length: int, anchor_bytes: int, max_group_size: int
) -> DataFrame:
    """Return segments whose anchor occurs more than once. ``crowded`` flags oversized groups."""
    texts = texts.withColumn("tag", xxhash64("document"))
    list_anchors = partial(_list_anchors, length=length, anchor_bytes=anchor_bytes)
    anchors = map_partitions(
        texts.drop("document"), list_anchors, "tag long, anchor long, uses int"
    )

    def aggregate_shared_anchors() -> DataFrame:
        shared_anchors = _filter_shared_anchors(
            materialize(anchors, "anchors"), max_group_size
        )
        return shared_anchors.groupBy("tag").agg(
            collect_set("anchor").alias("shared"),
            collect_set(when(col("crowded"), col("anchor"))).alias("crowded"),
        )

    anchors_by_tag = materialize_with_cleanup(
        aggregate_shared_anchors, "shared-anchors"
    )
    candidate_docs = deduplicate_by_key(
        texts.join(anchors_by_tag, "tag"), ["tag", "document"], ["tag"]
    ).drop("tag")
    extract_segments = partial(
        _extract_shared_segments, length=length, anchor_bytes=anchor_bytes
    )
    return map_partitions(
        candidate_docs, extract_segments, f"{_SEGMENT_SCHEMA}, crowded boolean"
    )


def _regroup_segments(
    stretches: DataFrame, length: int, anchor_bytes: int, max_group_size: int
) -> DataFrame:
    extract_segments = partial(
        _extract_all_segments, length=length, anchor_bytes=anchor_bytes
    )
    subsegments = materialize(
        map_partitions(stretches, extract_segments, _SEGMENT_SCHEMA), "pieces"
    )
    return _filter_shared_anchors(subsegments, max_group_size)


def _filter_shared_anchors(df: DataFrame, max_group_size: int) -> DataFrame:
    shared_anchors = (
        df.groupBy("anchor")
        .agg(F.sum("uses").alias("size"))
        .where(col("size") > 1)
        .select("anchor", (col("size") > max_group_size).alias("crowded"))
    )
    return join_lookup(df, shared_anchors, ["anchor"])


def _segments_to_spans(stretches: DataFrame) -> DataFrame:
    return stretches.select(
        "document", "start", (col("start") + F.length("bytes")).alias("end")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into one sorted array per document."""
    window_spec = Window.partitionBy("document").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_start = when(col("start") > coalesce(prev_max_end, lit(-1)), col("start"))
    return (
        spans.withColumn("opening", merged_start)
        .withColumn("opening", F.max("opening").over(window_spec))
        .groupBy("document", col("opening").alias("start"))
        .agg(F.max("end").alias("end"))
        .groupBy("document")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _iter_segments(
    batches: Iterator[pa.RecordBatch], length: int, anchor_bytes: int
) -> Iterator[tuple[pa.RecordBatch, Ragged, Stretches]]:
    """Yield rows, their texts and a bounded batch of segments, regardless of text length."""
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["bytes"]):
            segments = find_anchored_segments(texts, length, anchor_bytes)
            for start in range(0, len(segments.text), _SEGMENTS_PER_BATCH):
                yield batch[row_slice], texts, segments.where(
                    slice(start, start + _SEGMENTS_PER_BATCH)
                )


def _list_anchors(
    batches: Iterator[pa.RecordBatch], length: int, anchor_bytes: int
) -> Iterator[Columns]:
    for batch, _, segments in _iter_segments(batches, length, anchor_bytes):
        yield {
            "tag": batch["tag"].take(segments.text),
            "anchor": segments.anchor,
            "uses": segments.uses,
        }


def _extract_shared_segments(
    batches: Iterator[pa.RecordBatch], length: int, anchor_bytes: int
) -> Iterator[Columns]:
    for batch, texts, segments in _iter_segments(batches, length, anchor_bytes):
        segments = segments.where(_is_listed(segments.anchor, batch["shared"]))
        is_oversized = _is_listed(segments.anchor, batch["crowded"])
        yield _build_segment_rows(batch["document"], texts, segments) | {
            "crowded": is_oversized
        }


def _extract_all_segments(
    batches: Iterator[pa.RecordBatch], length: int, anchor_bytes: int
) -> Iterator[Columns]:
    for batch, texts, segments in _iter_segments(batches, length, anchor_bytes):
        columns = _build_segment_rows(batch["document"], texts, segments)
        yield columns | {
            "start": columns["start"] + batch["start"].to_numpy()[segments.text]
        }


def _build_segment_rows(
    documents: pa.Array, texts: Ragged, segments: Stretches
) -> dict:
    return {
        "document": documents.take(segments.text),
        "start": segments.start - texts.offsets[segments.text],
        "bytes": Ragged.from_spans(
            texts.values, segments.start, segments.end
        ).to_binary(),
        "anchor": segments.anchor,
        "uses": segments.uses,
    }


def _is_listed(anchors: np.ndarray, anchor_lists: pa.Array) -> np.ndarray:
    return pc.is_in(anchors, anchor_lists.flatten()).to_numpy(zero_copy_only=False)


def _find_repeated_windows(groups: pa.RecordBatch, length: int) -> Columns:
    """Return the spans of all windows that have an earlier occurrence in these segments."""
    segment_starts = groups["start"].to_numpy()
    sort_keys = [
        field.to_numpy(zero_copy_only=False) for field in groups["document"].flatten()
    ]
    corpus_order = np.lexsort([segment_starts, *reversed(sort_keys)])
    segments = Ragged.from_binary(groups["bytes"])

    # Sort only the first occurrence of each segment, since every window in a duplicate is a repeat.
    _, segment_ids = segments.distinct()
    is_first = np.zeros(len(segments), bool)
    is_first[np.unique(segment_ids[corpus_order], return_index=True)[1]] = True
    first_rows = corpus_order[is_first]
    duplicate_rows = corpus_order[~is_first]
    group_ids = np.cumsum(is_run_start(groups["anchor"].to_numpy()))[first_rows]
    first_rows = first_rows[
        np.bincount(group_ids, groups["uses"].to_numpy()[first_rows])[group_ids] > 1
    ]

    texts = segments.take(first_rows)
    suffixes, buckets = bucket_pointers(texts, length)
    earliest_in_bucket = np.full(len(texts.values), len(texts.values))
    np.minimum.at(earliest_in_bucket, buckets, suffixes)
    repeats = suffixes[suffixes > earliest_in_bucket[buckets]]

    text_indices = np.searchsorted(texts.offsets, repeats, side="right") - 1
    run_starts = np.flatnonzero(
        is_run_start(text_indices, repeats - np.arange(len(repeats)))
    )
    rows = np.concatenate([first_rows[text_indices[run_starts]], duplicate_rows])
    offsets = np.append(
        repeats[run_starts] - texts.offsets[text_indices[run_starts]],
        np.zeros_like(duplicate_rows),
    )
    span_lengths = np.append(
        np.diff(run_starts, append=len(repeats)) + length - 1,
        segments.lengths()[duplicate_rows],
    )
    span_starts = segment_starts[rows] + offsets
    return {
        "document": groups["document"].take(rows),
        "start": span_starts,
        "end": span_starts + span_lengths,
    }


def _remove_spans(
    drop_partial_chars: bool, texts: pa.Array, spans: pa.Array
) -> pa.Array:
    endpoints = np.column_stack(
        [field.to_numpy() for field in spans.flatten().flatten()]
    ).ravel()
    row_bounds = pairwise(2 * lengths_to_offsets(spans.value_lengths().to_numpy()))
    cleaned_texts = []
    for text, (row_start, row_end) in zip(texts, row_bounds, strict=True):
        data = text.as_py()
        boundaries = [0, *endpoints[row_start:row_end].tolist(), len(data)]
        chunks = [
            data[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
        ]
        if drop_partial_chars and row_start < row_end:
            chunks = [chunk.decode(errors="ignore").encode() for chunk in chunks]
        cleaned_texts.append(b"".join(chunks))
    return pa.array(cleaned_texts, pa.binary())
