"""Maximum inner product search using query-aware LSH (Huang et al., 2015).

Vectors are hash-partitioned into evenly sized shards, and each shard is searched for each block of
queries. A shard's index holds one sorted array per random projection. Each query defines a window
around its projection in every array, and vectors that fall in enough windows are scored exactly.
The windows expand, without rehashing, until the k-th best vector is within the search radius.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from stakeline.llm.tasks import prepare_workers
from stakeline.runtime.scratch import materialize
from stakeline.runtime.skew import deduplicate_by_key, top_n_per_key

PROJECTIONS = 192
MISS_PROBABILITY = 0.05
VECTORS_PER_SHARD = 8192
QUERIES_PER_BLOCK = 8192

# Ratio of window half-width to radius. Collisions discriminate distances best near this value.
_BUCKET_HALF_WIDTH = 1.1
_RADIUS_GROWTH_FACTOR = 1.4
_MIN_RADIUS = 0.02
# The initial radius is slightly below the median k-th neighbour distance of this many queries.
_PILOT_QUERIES = 5
_QUERIES_PER_BATCH = 1024

# Row indices and scores of one query's current top-k vectors.
_SearchResult = tuple[np.ndarray, np.ndarray]
_EMPTY_RESULT = np.empty(0, np.int64), np.empty(0)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    projections: int = PROJECTIONS,
    miss_chance: float = MISS_PROBABILITY,
    vectors_per_shard: int = VECTORS_PER_SHARD,
    queries_per_block: int = QUERIES_PER_BLOCK,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``k`` per ``query_id``: ``rank``, ``vec_id`` and exact ``score``.

    Both DataFrames need ``vec_id`` and ``embedding`` columns. A true neighbour is missed with
    probability at most ``miss_chance``. Ties go to the smaller id, and a query with fewer than
    ``k`` candidates returns all of them. Candidates have the query's dimension and a different id.

    Rows are dropped if the id is null, or if the vector is null, all zeros, or contains a null or
    non-finite value. The remaining rows are deduplicated by id, keeping the vector that sorts first.
    """
    index_factory = partial(
        CollisionIndex, projections=projections, miss_chance=miss_chance, seed=seed
    )
    return _search_shards(
        vectors, queries, k, index_factory, vectors_per_shard, queries_per_block
    )


def measure_recall(
    results: DataFrame, vectors: DataFrame, queries: DataFrame, k: int
) -> float:
    """Return recall@k of ``results`` for ``queries``, or 1 if there are no true neighbours.

    Ground truth is computed by brute force. ``queries`` may be a subset of those searched.
    """
    join_keys = ["query_id", "vec_id"]
    ground_truth = _search_shards(
        vectors, queries, k, _BruteForceIndex, VECTORS_PER_SHARD, QUERIES_PER_BLOCK
    )
    joined = ground_truth.join(
        results.select(*join_keys, lit(True).alias("is_found")), join_keys, "left"
    )
    hits, total = joined.agg(count("is_found"), count("*")).first()
    return hits / total if total else 1.0


def _search_shards(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    index_factory: Callable,
    vectors_per_shard: int,
    queries_per_block: int,
) -> DataFrame:
    """Build and search an index per (shard, query block) pair, then merge the top-k results."""
    spark = vectors.sparkSession
    prepare_workers(spark)
    vectors, queries = (
        materialize(_get_valid_vectors(df), "vectors") for df in (vectors, queries)
    )
    num_shards = max(math.ceil(vectors.count() / vectors_per_shard), 1)
    num_blocks = max(
        math.ceil(queries.count() / queries_per_block),
        math.ceil(spark.sparkContext.defaultParallelism / num_shards),
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), *_EMPTY_RESULT)]
        if len(shard) and len(block):
            index = index_factory(*_to_numpy_arrays(shard))
            query_arrays = _to_numpy_arrays(block)
            for start in range(0, len(block), _QUERIES_PER_BATCH):
                results.append(
                    index.search(
                        *(a[start : start + _QUERIES_PER_BATCH] for a in query_arrays),
                        k
                    )
                )
        columns = [np.concatenate(parts) for parts in zip(*results, strict=True)]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    results = (
        _group_by_shard_and_block(
            vectors, _hash_partition_id(num_shards), _explode_partition_ids(num_blocks)
        )
        .cogroup(
            _group_by_shard_and_block(
                queries,
                _explode_partition_ids(num_shards),
                _hash_partition_id(num_blocks),
            )
        )
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
    )
    top_k = top_n_per_key(results, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return top_k.select("query_id", "rank", "vec_id", "score")


class _BruteForceIndex:
    """Exact index that scores every vector in a shard. Ids must be in ascending order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self.verified = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, vector ids and scores of each query's top ``k`` matches."""
        top_k = self._best(queries, query_ids[:, None] != self._ids, k)
        rows, scores = (np.concatenate(parts) for parts in zip(*top_k, strict=True))
        return (
            np.repeat(query_ids, [len(matches) for matches, _ in top_k]),
            self._ids[rows],
            scores,
        )

    def _best(
        self, queries: np.ndarray, is_unseen: np.ndarray, k: int
    ) -> list[_SearchResult]:
        candidates = zip(queries, map(np.flatnonzero, is_unseen), strict=True)
        return [
            self._verify(query, rows, _EMPTY_RESULT, k) for query, rows in candidates
        ]

    def _verify(
        self, query: np.ndarray, rows: np.ndarray, top_k: _SearchResult, k: int
    ) -> _SearchResult:
        self.verified += len(rows)
        # Avoid matmul: it may round identical vectors' scores differently and affect tie-breaking.
        scores = np.append(top_k[1], (self._vectors[rows] * query).sum(axis=1))
        rows = np.append(top_k[0], rows)
        if len(rows) > k:
            is_candidate = ~(scores < np.partition(scores, -k)[-k])
            rows = rows[is_candidate]
            scores = scores[is_candidate]
        order = np.lexsort((rows, -scores))[:k]
        return rows[order], scores[order]


class CollisionIndex(_BruteForceIndex):
    """LSH index of one shard that uses sorted projections to avoid scoring most vectors.

    Vectors are scaled into the unit ball and augmented with one extra coordinate to give them unit
    norm. A larger inner product with a query then corresponds to a smaller Euclidean distance.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        projections: int,
        miss_chance: float,
        seed: int,
    ):
        super().__init__(ids, vectors)
        norms = _norms(vectors)
        self._scale = norms.max()
        augmented = np.column_stack(
            [vectors / self._scale, np.sqrt(1 - (norms / self._scale) ** 2)]
        )
        self._directions = np.random.default_rng(seed).normal(
            size=(projections, augmented.shape[1])
        )
        projected = self._directions @ augmented.T
        order = np.argsort(projected, axis=1)
        self._sorted = np.take_along_axis(projected, order, axis=1)
        self._places = np.empty(order.shape, np.min_scalar_type(len(ids)))
        np.put_along_axis(self._places, order, np.arange(len(ids)), axis=1)
        self._threshold = _collision_threshold(projections, miss_chance)

    def _best(
        self, queries: np.ndarray, is_unseen: np.ndarray, k: int
    ) -> list[_SearchResult]:
        unit_queries = queries / _norms(queries)[:, None]
        centres = self._directions[:, :-1] @ unit_queries.T
        radii = np.full(
            len(queries), self._first_radius(unit_queries[:_PILOT_QUERIES], k)
        )
        top_k = [_EMPTY_RESULT] * len(queries)
        active = np.arange(len(queries))
        while len(active):
            starts, widths = self._windows(centres[:, active], radii[active])
            kth_distances = np.zeros(len(active))
            for i, query_idx in enumerate(active):
                is_new = is_unseen[query_idx] & self._collides(starts[i], widths[i])
                is_unseen[query_idx] &= ~is_new
                top_k[query_idx] = self._verify(
                    queries[query_idx], np.flatnonzero(is_new), top_k[query_idx], k
                )
                if is_unseen[query_idx].any():
                    kth_distances[i] = self._kth_distance(
                        unit_queries[query_idx], top_k[query_idx][0], k
                    )
            needs_expansion = kth_distances > radii[active]
            active = active[needs_expansion]
            radii[active] = np.minimum(
                _RADIUS_GROWTH_FACTOR * radii[active], kth_distances[needs_expansion]
            )
        return top_k

    def _first_radius(self, unit_queries: np.ndarray, k: int) -> float:
        cosines = np.sort(unit_queries @ (self._vectors / self._scale).T, axis=1)
        kth_cosine = np.median(cosines[:, -min(k, len(self._ids))])
        return max(0.9 * _cosine_to_distance(kth_cosine), _MIN_RADIUS)

    def _windows(
        self, centres: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and length of each query's window in each sorted array."""
        starts, ends = np.empty((2, *centres.shape), self._places.dtype)
        for i, (values, centre) in enumerate(zip(self._sorted, centres, strict=True)):
            starts[i] = np.searchsorted(values, centre - _BUCKET_HALF_WIDTH * radii)
            ends[i] = np.searchsorted(
                values, centre + _BUCKET_HALF_WIDTH * radii, side="right"
            )
        return starts.T, (ends - starts).T

    def _collides(self, starts: np.ndarray, widths: np.ndarray) -> np.ndarray:
        """Return a mask of the vectors that meet the collision threshold for one query.

        Positions before a window's start wrap around in unsigned arithmetic and are excluded.
        """
        in_window = self._places - starts[:, None] < widths[:, None]
        collisions = in_window.view(np.uint8).sum(
            axis=0, dtype=np.min_scalar_type(len(starts))
        )
        return collisions >= self._threshold

    def _kth_distance(self, unit_query: np.ndarray, rows: np.ndarray, k: int) -> float:
        return (
            _cosine_to_distance(unit_query @ (self._vectors[rows[-1]] / self._scale))
            if len(rows) == k
            else np.inf
        )


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    valid_vectors = df.select(col("vec_id").cast("long"), "embedding").where(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    )
    return deduplicate_by_key(valid_vectors, ["vec_id"], ["embedding"])


def _group_by_shard_and_block(
    df: DataFrame, shard: Column, block: Column
) -> GroupedData:
    keys = {"size": array_size("embedding"), "shard": shard, "block": block}
    return df.withColumns(keys).groupBy(*keys)


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.astype(np.float64).reshape(len(table), -1)


def _norms(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _cosine_to_distance(cosine: float) -> float:
    return math.sqrt(max(2 - 2 * cosine, 0))


def _collision_threshold(projections: int, miss_chance: float) -> int:
    """Return the largest threshold whose miss probability at the radius is <= ``miss_chance``."""
    collision_prob = math.erf(_BUCKET_HALF_WIDTH / math.sqrt(2))
    pmf = np.ones(1)
    for _ in range(projections):
        pmf = np.convolve(pmf, [1 - collision_prob, collision_prob])
    return int(np.searchsorted(np.cumsum(pmf), miss_chance, side="right"))
