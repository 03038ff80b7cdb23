"""Size-limited training sets and the logistic regression solver shared by both classifiers."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnull,
    monotonically_increasing_id,
    posexplode,
    struct,
    xxhash64,
)

from stakeline.llm.ragged import GOLDEN_RATIO, Ragged, is_run_start
from stakeline.llm.tasks import apply_text_udf, text_as_utf8
from stakeline.llm.words import split_letters
from stakeline.runtime.scratch import materialize
from stakeline.runtime.skew import deduplicate_by_key

MAX_LABELLED = 30_000

_GRADIENT_TOLERANCE = 1e-3
# A weak prior that keeps the intercept finite when all examples have the same label.
_INTERCEPT_RIDGE = 0.01
_SHINGLE_WORDS = 5
_MIN_HASHES = 6


def with_labels(
    docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
) -> DataFrame:
    """Return every ``doc_id`` and ``text``, with a 0/1 ``label`` for at most ``max_labelled`` ids.

    The ids are sampled by hash from ``labels`` (``doc_id``, ``label``). Null ids, null labels and
    ids with conflicting labels are ignored. The limit allows a broadcast join, so no text is shuffled.
    """
    sampled_labels_df = (
        labels.select(
            "doc_id", (col("label").cast("int") > 0).cast("int").alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where(col("label") == col("highest"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
        .select("doc_id", "label")
    )
    sampled_labels_df = broadcast(materialize(sampled_labels_df, "labels"))
    return docs.select("doc_id", "text").join(sampled_labels_df, "doc_id", "left")


def drop_near_duplicates(sample_df: DataFrame) -> DataFrame:
    """Deduplicate a sample to about one ``text`` and ``label`` per cluster of near-duplicates.

    Otherwise a cluster's ordinary words would appear predictive of its label. A text is kept only
    if it ranks first in each of its MinHash buckets. Labelled texts rank ahead of unlabelled ones.
    """
    indexed_df = sample_df.select(
        "text", "label", monotonically_increasing_id().alias("row")
    )
    indexed_df = materialize(indexed_df, "sample")
    hashed_df = indexed_df.withColumn(
        "hashes", apply_text_udf(_min_hashes, "array<long>", text_as_utf8())
    )
    sort_keys = [isnull("label"), xxhash64("text", "label"), "row"]
    buckets_df = hashed_df.select(
        "row", struct(*sort_keys).alias("order"), posexplode("hashes")
    )
    top_rank_counts_df = (
        deduplicate_by_key(buckets_df, ["pos", "col"], ["order"]).groupBy("row").count()
    )
    representatives_df = materialize(
        top_rank_counts_df.where(col("count") == _MIN_HASHES).select("row"),
        "first-copies",
    )
    return indexed_df.join(representatives_df, "row", "left_semi").drop("row")


def _min_hashes(texts: Ragged) -> pa.Array:
    """Compute each text's MinHash signature. A short text is treated as a single shingle."""
    tokens = split_letters(texts)
    doc_indices = tokens.codes.owners()
    word_hashes = tokens.hashes()
    remaining_words = tokens.codes.offsets[doc_indices + 1] - np.arange(
        len(word_hashes)
    )
    shingles = np.zeros_like(word_hashes)
    for offset in range(_SHINGLE_WORDS):
        shingles = shingles * GOLDEN_RATIO + np.roll(word_hashes, -offset) * (
            remaining_words > offset
        )
    is_shingle = (remaining_words >= _SHINGLE_WORDS) | is_run_start(doc_indices)
    doc_indices = doc_indices[is_shingle]
    shingles = shingles[is_shingle]
    doc_starts = np.flatnonzero(is_run_start(doc_indices))
    signatures = np.zeros((len(texts), _MIN_HASHES), np.int64)
    for hash_index in range(_MIN_HASHES):
        shingles = (shingles ^ shingles >> np.uint64(32)) * GOLDEN_RATIO
        signatures[doc_indices[doc_starts], hash_index] = np.minimum.reduceat(
            shingles.view(np.int64), doc_starts
        )
    return Ragged(
        signatures.ravel(), _MIN_HASHES * np.arange(len(texts) + 1)
    ).to_lists()


class Design(NamedTuple):
    """A sparse design matrix in COO format, with a row per example and a column per feature."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed(self) -> "Design":
        """Return the transposed matrix."""
        return Design(self.columns, self.rows, self.values, self.shape[::-1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    design: Design,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    lasso: float,
    ridge: float,
) -> tuple[float, np.ndarray]:
    """Fit a logistic regression with L1 and L2 penalties, and return the intercept and weights.

    ``sample_weights`` is the number of examples each row represents, and targets may be any
    probability. Accelerated proximal gradient descent runs until convergence, which a positive
    ``ridge`` guarantees.
    """
    design_t = design.transposed()
    l2_penalties = np.append(np.full(design.shape[1], ridge), _INTERCEPT_RIDGE)
    l1_penalties = np.append(np.full(design.shape[1], lasso), 0.0)
    sum_squares = design_t._replace(values=design.values**2).times(sample_weights)
    preconditioner = np.append(sum_squares, sample_weights.sum()) / 4 + l2_penalties

    def compute_smooth_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = design.times(params) + params[-1]
        log_loss = sample_weights @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + l2_penalties @ params**2 / 2, logits

    weights = lookahead = np.zeros(len(l2_penalties))
    step_size, momentum_steps = 1.0, 0
    while True:
        loss, logits = compute_smooth_loss(lookahead)
        residuals = sample_weights * (sigmoid(logits) - targets)
        gradient = (
            np.append(design_t.times(residuals), residuals.sum())
            + l2_penalties * lookahead
        )
        while True:
            candidate = lookahead - step_size * gradient / preconditioner
            candidate = np.sign(candidate) * np.maximum(
                np.abs(candidate) - step_size * l1_penalties / preconditioner, 0
            )
            step = candidate - lookahead
            scaled_step = preconditioner * step / step_size
            if (
                compute_smooth_loss(candidate)[0]
                <= loss * (1 + 1e-12) + (gradient + scaled_step / 2) @ step
            ):
                break
            step_size /= 2
        if np.abs(scaled_step / np.sqrt(preconditioner)).max() < _GRADIENT_TOLERANCE:
            return float(candidate[-1]), candidate[:-1]
        momentum_steps = (
            momentum_steps + 1 if scaled_step @ (candidate - weights) > 0 else 0
        )
        weights, lookahead = candidate, candidate + momentum_steps / (
            momentum_steps + 3
        ) * (candidate - weights)
        step_size *= 1.1
