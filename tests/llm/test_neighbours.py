import numpy as np
import pytest
from support import collect_sorted_rows

from stakeline.llm.neighbours import (
    MISS_PROBABILITY,
    PROJECTIONS,
    CollisionIndex,
    measure_recall,
    find_nearest_neighbours,
)
from stakeline.runtime.small_tables import create_small_dataframe

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def points(kind: str, count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    noise = rng.normal(size=(count, 48))
    if kind == "clustered":
        return rng.normal(size=(50, 48))[rng.integers(0, 50, count)] + 0.3 * noise
    if kind == "uneven":
        return noise * rng.lognormal(0, 1, (count, 1))
    return noise / np.linalg.norm(noise, axis=1, keepdims=True)


def recall(vectors: np.ndarray, pairs: list[tuple], k: int) -> float:
    query_ids = sorted({query_id for query_id, _ in pairs})
    scores = vectors[query_ids] @ vectors.T
    scores[range(len(query_ids)), query_ids] = -np.inf
    true_pairs = {
        (q, i) for q, row in zip(query_ids, scores) for i in np.argsort(-row)[:k]
    }
    return len(true_pairs.intersection(pairs)) / len(true_pairs)


@pytest.mark.parametrize(
    "kind, verified", [("sphere", 0.25), ("clustered", 0.1), ("uneven", 1)]
)
def test_index_prunes_candidates_with_high_recall(kind, verified):
    vectors = points(kind, 5000)
    index = CollisionIndex(
        np.arange(5000), vectors, PROJECTIONS, MISS_PROBABILITY, seed=0
    )
    query_ids, neighbour_ids, _ = index.search(np.arange(100), vectors[:100], 10)
    assert recall(vectors, list(zip(query_ids, neighbour_ids, strict=True)), 10) >= 0.94
    assert index.verified <= verified * 100 * 5000


def test_sharded_search_covers_all_queries_and_vectors(spark):
    vectors = points("sphere", 2000)
    df = create_small_dataframe(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    options = {"vectors_per_shard": 600, "queries_per_block": 30}
    neighbours_df = find_nearest_neighbours(
        df, df.where("vec_id % 20 = 0"), 20, **options
    )
    pairs = collect_sorted_rows(neighbours_df, "query_id", "vec_id")
    assert len(set(pairs)) == 100 * 20 and recall(vectors, pairs, 20) >= 0.95


def test_measure_recall_matches_brute_force(spark):
    vectors = points("uneven", 600)
    df = create_small_dataframe(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    queries_df = df.where("vec_id < 30")
    neighbours_df = find_nearest_neighbours(df, queries_df, 10).where("rank <> 3")
    expected = recall(
        vectors, collect_sorted_rows(neighbours_df, "query_id", "vec_id"), 10
    )
    assert 0.8 < measure_recall(neighbours_df, df, queries_df, 10) == expected <= 0.9
    assert measure_recall(neighbours_df, df, queries_df.limit(0), 10) == 1


def test_search_handles_ties_duplicates_and_invalid_rows(spark):
    rows = [(vec_id, [1.0, 1.0]) for vec_id in range(300)]
    rows += [rows[2], (3, [9.0, 9.0]), (None, [5.0, 5.0]), (400, [float("inf"), 1.0])]
    rows += [(500, [2.0]), (501, [-3.0]), (600, [1.0, 2.0, 3.0])]
    df = create_small_dataframe(spark, rows, VECTOR_SCHEMA)
    neighbours_df = find_nearest_neighbours(
        df, df.where("vec_id IN (2, 400, 500, 600)"), 3
    )
    assert collect_sorted_rows(neighbours_df) == [
        (2, 1, 0, 2.0),
        (2, 2, 1, 2.0),
        (2, 3, 3, 2.0),
        (500, 1, 501, -6.0),
    ]
