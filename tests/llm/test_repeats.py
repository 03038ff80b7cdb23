import random

import brute_force
import hypothesis
import numpy as np
import pytest
from hypothesis import strategies as st
from made_up import documents, generate_prose, with_colliding_columns

from stakeline.llm import repeats
from stakeline.llm.ragged import Ragged
from stakeline.llm.suffix_buckets import find_anchored_segments, bucket_pointers

pieces = st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abababab", b"aaaaaaaaaaaa"])
repetitive_texts = st.lists(st.lists(pieces, max_size=25).map(b"".join), max_size=6)


def extract_byte_windows(texts: list[bytes], length: int) -> dict[int, bytes]:
    offsets = Ragged.from_bytes(texts).offsets
    return {
        offsets[row] + pos: text[pos : pos + length]
        for row, text in enumerate(texts)
        for pos in range(len(text) - length + 1)
    }


@hypothesis.settings(deadline=None, database=None)
@hypothesis.given(repetitive_texts, st.integers(1, 40))
def test_bucket_pointers_preserve_suffix_order(texts, depth):
    windows = extract_byte_windows(texts, depth)
    suffixes, pointers = bucket_pointers(Ragged.from_bytes(texts), depth)
    assert suffixes.tolist() == list(windows)
    sorted_windows = sorted(set(windows.values()))
    ranks = np.unique(pointers, return_inverse=True)[1]
    assert ranks.tolist() == [
        sorted_windows.index(window) for window in windows.values()
    ]


@hypothesis.settings(deadline=None, database=None)
@hypothesis.given(repetitive_texts, st.integers(1, 12), st.integers(0, 20))
def test_segments_cover_each_window_once_with_content_defined_anchor(
    texts, anchor_len, extra_len
):
    length = anchor_len + extra_len
    windows = extract_byte_windows(texts, length)
    segments = find_anchored_segments(Ragged.from_bytes(texts), length, anchor_len)
    window_anchors = [
        (pos, key)
        for start, end, key in zip(
            segments.start, segments.end, segments.anchor, strict=True
        )
        for pos in range(start, end - length + 1)
    ]
    assert [pos for pos, _ in window_anchors] == list(windows)
    assert len({(windows[pos], key) for pos, key in window_anchors}) == len(
        set(windows.values())
    )


def test_total_segment_size_is_bounded_for_long_single_byte_run():
    segments = find_anchored_segments(Ragged.from_bytes([b"x" * 200_000]), 100, 32)
    assert (segments.end - segments.start).sum() < 3 * 200_000


@pytest.mark.parametrize("min_bytes, max_group_size", [(100, 3), (12, 1)])
def test_spans_match_brute_force_for_oversized_groups(
    spark, settings, min_bytes, max_group_size
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(min_bytes)
    passage = generate_prose(rng, 50)
    line = generate_prose(rng, 12)
    texts = [
        f"{generate_prose(rng, 9)} {shared} {generate_prose(rng, 9)}"
        for shared in [passage, line] * 15
    ]
    rows = list(
        enumerate([*texts, *texts[:3], "z" * 500, "zy" * 300, "z" * 120, passage * 2])
    )
    spans_df = repeats.add_repeated_spans(
        documents(spark, rows), min_bytes, max_group_size
    )
    actual = {
        (row.doc_id, row.text): list(map(tuple, row.spans))
        for row in spans_df.collect()
    }
    assert actual == brute_force.find_repeated_spans(rows, min_bytes)


def test_remove_repeats_preserves_rows_and_utf8_boundaries(spark):
    shared = "0123456789"
    rows = [
        (1, f"ä{shared}é"),
        (2, f"<Ĥ{shared}è>"),
        (3, shared),
        (4, None),
        (None, f"{shared}!"),
    ]
    docs = with_colliding_columns(documents(spark, [*rows, rows[0]]))
    cleaned_df = repeats.remove_repeats(docs, min_bytes=10)
    assert cleaned_df.columns == docs.columns
    actual = sorted(
        (row[:2] for row in cleaned_df.where("spans = 'extra'").collect()), key=str
    )
    assert actual == [rows[0], rows[0], (2, "<>"), (3, ""), (4, None), (None, "!")]


def test_shared_passage_is_kept_once_for_duplicate_doc_ids(spark):
    docs = documents(spark, [(1, "a0123456789"), (1, "b0123456789")])
    assert sorted(
        len(row.text) for row in repeats.remove_repeats(docs, 10).collect()
    ) == [1, 11]
