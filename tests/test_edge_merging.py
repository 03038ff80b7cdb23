"""Tests for memory usage and scope isolation when merging edges within a task."""

import tracemalloc

import pyarrow as pa
from support import APR, JAN

from stakeline.network.kernels import merge_edges


def test_merge_edges_avoids_per_edge_python_objects():
    num_edges = 100_000
    edges = pa.table(
        {
            "snapshot_date": [JAN] * num_edges,
            "high": [f"{n + n // 4 + 1:07}" for n in range(num_edges)],
            "low": [f"{n + n // 4:07}" for n in range(num_edges)],
        }
    )
    tracemalloc.start()
    try:
        merged = merge_edges(edges, ["snapshot_date"])
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 120 * num_edges
    assert merged["high"].equals(edges["high"])
    assert merged["low"].to_pylist() == [f"{n // 4 * 5:07}" for n in range(num_edges)]


def test_null_scope_is_treated_as_separate_group():
    edges = {"date": [JAN, None, None, APR], "high": list("bbcc"), "low": list("aabb")}
    merged = merge_edges(pa.table(edges), ["date"])
    expected = {(JAN, "b", "a"), (None, "b", "a"), (None, "c", "a"), (APR, "c", "b")}
    assert set(zip(*merged.to_pydict().values())) == expected
