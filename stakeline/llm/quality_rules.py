"""Reject documents that resemble the raw corpus more than a trusted corpus.

Both corpora are modelled as multinomials over hashed unigrams and bigrams, as in data selection via
importance resampling (Xie et al., 2023). A document's log-likelihood ratio is normalized by its
n-gram count and compared with a fixed threshold, so there is no sampling and results are
deterministic. Fitting and evaluation take one scan each, and only per-bucket counts are shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit

from stakeline.llm.frames import add_derived_columns
from stakeline.llm.ragged import GOLDEN_RATIO, Ragged
from stakeline.llm.tasks import (
    Columns,
    map_partitions,
    apply_text_udf,
    iter_text_slices,
    text_as_utf8,
)
from stakeline.llm.text_counts import COUNTS_SCHEMA, count_all
from stakeline.llm.words import split_letters
from stakeline.runtime.skew import join_lookup

BUCKET_BITS = 14
MIN_LOG_RATIO = -0.25
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_BROADCAST_IDS = 1_000_000
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Mean pseudo-count per bucket, used to smooth the trusted distribution towards the raw one.
_PRIOR_PER_BUCKET = 2


def mark_trusted(
    docs: DataFrame, trusted_ids: DataFrame, max_broadcast_ids: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Return each document's ``text`` and whether its id is ``trusted`` (false for null ids).

    The ids are counted first and broadcast if within the limit, to avoid shuffling the text.
    """
    ids = trusted_ids.select("doc_id", lit(True).alias("trusted")).dropna().distinct()
    texts = docs.select("doc_id", "text")
    if ids.count() <= max_broadcast_ids:
        flagged_docs = texts.join(broadcast(ids), "doc_id", "left")
    else:
        flagged_docs = join_lookup(texts, ids, ["doc_id"], "left")
    return flagged_docs.select("text", isnotnull("trusted").alias("trusted"))


def fit_log_ratios(
    flagged_docs: DataFrame, bucket_bits: int = BUCKET_BITS
) -> np.ndarray:
    """Estimate each bucket's log probability ratio between the ``trusted`` texts and all texts.

    Log ratios shrink towards zero with less trusted text, and are exactly zero if there is none.
    """
    texts = flagged_docs.select(
        text_as_utf8().alias("text"), col("trusted").eqNullSafe(True).alias("trusted")
    )
    count_fn = partial(_count_ngrams, bucket_bits=bucket_bits)
    totals = (
        map_partitions(texts, count_fn, "bucket int, raw long, trusted long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted"))
        .toArrow()
    )
    raw_counts, trusted_counts = np.zeros((2, 1 << bucket_bits))
    raw_counts[totals["bucket"].to_numpy()] = totals["raw"].to_numpy()
    trusted_counts[totals["bucket"].to_numpy()] = totals["trusted"].to_numpy()
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    prior = _PRIOR_PER_BUCKET * len(raw_counts)
    return np.log((trusted_counts / raw_probs + prior) / (trusted_counts.sum() + prior))


def evaluate_quality(
    docs: DataFrame, log_ratios: np.ndarray, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add ``BASE_COUNTS``, ``base_failed``, ``kept`` and the mean ``log_ratio`` to every row.

    A text fails the base rules if it has fewer than ten words (including null or empty texts) or
    over 20% of its words are in repeated 5-grams. Other texts are kept if their log ratio is at
    least ``min_log_ratio``. A text with no n-grams has a log ratio of zero. Only the text is read,
    so duplicate rows and rows with a null id are evaluated normally.
    """

    def compute_metrics(texts: Ragged) -> Columns:
        text_indices, buckets = _ngram_buckets(texts, len(log_ratios).bit_length() - 1)
        ngram_counts = np.maximum(np.bincount(text_indices, minlength=len(texts)), 1)
        mean_log_ratios = (
            np.bincount(text_indices, log_ratios[buckets], len(texts)) / ngram_counts
        )
        return count_all(texts) | {"log_ratio": mean_log_ratios}

    def apply_rules(metrics: Column) -> dict[str, Column]:
        word_count = metrics["n_words"]
        is_repetitive = (
            100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * word_count
        )
        base_failed = (word_count < MIN_WORDS) | is_repetitive
        return {name: metrics[name] for name in BASE_COUNTS} | {
            "base_failed": base_failed,
            "kept": ~base_failed & (metrics["log_ratio"] >= min_log_ratio),
            "log_ratio": metrics["log_ratio"],
        }

    metrics = apply_text_udf(
        compute_metrics, f"{COUNTS_SCHEMA}, log_ratio double", text_as_utf8()
    )
    return add_derived_columns(docs, metrics, apply_rules)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], bucket_bits: int
) -> Iterator[Columns]:
    raw_counts, trusted_counts = np.zeros((2, 1 << bucket_bits), np.int64)
    for batch in batches:
        is_trusted = batch["trusted"].to_numpy(zero_copy_only=False)
        for rows, texts in iter_text_slices(batch["text"]):
            text_indices, buckets = _ngram_buckets(texts, bucket_bits)
            raw_counts += np.bincount(buckets, minlength=len(raw_counts))
            trusted_counts += np.bincount(
                buckets[is_trusted[rows][text_indices]], minlength=len(raw_counts)
            )
    used_buckets = np.flatnonzero(raw_counts)
    yield {
        "bucket": used_buckets,
        "raw": raw_counts[used_buckets],
        "trusted": trusted_counts[used_buckets],
    }


def _ngram_buckets(texts: Ragged, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and bucket of each unigram and bigram. Punctuation counts as tokens."""
    tokens = split_letters(texts, keep_marks=True)
    text_indices = tokens.codes.owners()
    unigrams = tokens.hashes()
    is_same_text = text_indices[:-1] == text_indices[1:]
    bigrams = (unigrams[:-1] * GOLDEN_RATIO + unigrams[1:])[is_same_text]
    buckets = np.concatenate([unigrams, bigrams]) >> np.uint64(64 - bucket_bits)
    return np.concatenate([text_indices, text_indices[1:][is_same_text]]), buckets.view(
        np.int64
    )
