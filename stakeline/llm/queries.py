"""Run each corpus operator on a full table in a data directory and return compact result rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
)

from stakeline.llm import (
    bpe,
    corpus,
    neighbours,
    quality_classifier,
    quality_rules,
    repeats,
    simhash,
    token_store,
    toxicity,
    url_filter,
)
from stakeline.llm.tasks import text_as_utf8
from stakeline.runtime.scratch import new_scratch_path
from stakeline.runtime.small_tables import create_small_dataframe

# URL rules as (verdict, host, path) tuples.
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
NUM_NEIGHBOURS = 20
QUERY_ID_STEP = 20
EOS_TOKEN_ID = 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out labels for a fifth of the ids."""
    fit = toxicity.fit_toxicity
    score = toxicity.score_toxicity
    return _fit_and_predict(spark, data_dir, "toxic", _is_in_fold(0, of=5), fit, score)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and its near-duplicate group's minimum id."""
    groups = simhash.near_duplicate_groups(corpus.read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the training mix, and its source's target."""
    docs = corpus.read(spark, data_dir, "documents")
    mixed = corpus.plan_standard_mix(docs, carry=("doc_id", "source")).documents()
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to its domain name."""
    pages = corpus.read(spark, data_dir, "pages").select("page_id", "url")
    rules = create_small_dataframe(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    verdicts = url_filter.apply_url_rules(
        pages, rules, url_filter.suspect_domains(pages)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes in each document that duplicate earlier text, and hash the remainder."""
    with_spans = repeats.add_repeated_spans(corpus.read(spark, data_dir, "documents"))
    removed_bytes = aggregate(
        "spans", lit(0), lambda acc, span: acc + span.end - span.start
    )
    return with_spans.select(
        "doc_id",
        length(text_as_utf8()).cast("long").alias("n_bytes"),
        removed_bytes.cast("long").alias("n_removed"),
        array_size("spans").cast("long").alias("n_spans"),
        sha2(repeats.bytes_outside_spans("spans"), 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each document passes the base rules and resembles those labelled good."""
    docs, labels = (
        corpus.read(spark, data_dir, name) for name in ("documents", "labels")
    )
    return corpus.evaluate_quality_with_labels(docs, labels).select(
        "doc_id", *quality_rules.BASE_COUNTS, "base_failed", "kept", "log_ratio"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = corpus.read(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode_texts(docs, corpus.tokenizer_path(), round_trip=True).select(
        "doc_id",
        array_size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, holding out a third of the ids' labels."""
    fit = quality_classifier.fit_quality_classifier
    score = quality_classifier.score_quality
    return _fit_and_predict(
        spark, data_dir, "quality", _is_in_fold(1, of=3), fit, score
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for embeddings whose id is a multiple of 20."""
    vectors = corpus.read(spark, data_dir, "embeddings")
    queries = vectors.where(col("vec_id") % QUERY_ID_STEP == 0)
    return neighbours.find_nearest_neighbours(vectors, queries, NUM_NEIGHBOURS)


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read each one back through the index."""
    docs = corpus.read(spark, data_dir, "documents")
    store_path = new_scratch_path(spark, "token-store")
    store = token_store.write_token_store(
        docs, store_path, corpus.tokenizer_path(), EOS_TOKEN_ID
    )
    return store.read(store.keys(spark), packed=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _fit_and_predict(
    spark: SparkSession,
    data_dir: str,
    label: str,
    is_held_out: Column,
    fit: Callable,
    score: Callable,
) -> DataFrame:
    docs = corpus.read(spark, data_dir, "documents").select("doc_id", "text")
    labels = corpus.read(spark, data_dir, "labels").select(
        "doc_id", col(label).alias("label")
    )
    return score(docs, fit(docs, labels.where(~is_held_out))).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )
