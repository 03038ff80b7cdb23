"""Corpus pipeline: quality filtering, near and substring deduplication, mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last return the five columns of ``documents`` and drop any extra columns.
Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, length, lit

from stakeline.llm import bpe, corpus, repeats, simhash
from stakeline.llm.corpus import DOCUMENT_COLUMNS
from stakeline.llm.frames import sparing_disk
from stakeline.runtime.scratch import materialize_with_cleanup, temporary_tables
from stakeline.runtime.session import get_or_create_session


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter out documents that fail the quality rules, including null and empty texts."""
    evaluated = corpus.evaluate_quality_with_labels(
        docs, corpus.read(spark, data_dir, "labels")
    )
    return evaluated.where("kept").select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID per SimHash cluster. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove spans of 100+ bytes that duplicate earlier text, preserving all rows and nulls."""
    return _recompute_n_chars(repeats.remove_repeats(docs.select(*DOCUMENT_COLUMNS)))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample whole documents per the source mix, preserving IDs. Drop texts with no words."""
    mix = corpus.plan_standard_mix(docs, carry=DOCUMENT_COLUMNS, whole_documents=True)
    return _recompute_n_chars(mix.copies())


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each text as BPE token IDs (empty for null text) and check that it round-trips."""
    encoded = bpe.encode_texts(docs, corpus.tokenizer_path(), round_trip=True)
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        array_size("ids").cast("long").alias("n_tokens"),
        "ids",
        (col("decoded") == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return corpus.read(spark, data_dir, "documents")
        *upstream, (name, stage) = stages
        # A stage's input and intermediate tables are deleted as soon as its output is written.
        return materialize_with_cleanup(
            lambda: stage(spark, run_stages(upstream), data_dir), name
        )

    with sparing_disk(spark):
        return run_stages(STAGES)


def main() -> None:
    """Run the pipeline over a data folder and save the token ids."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("out", help="new folder for the result as Parquet")
    args = parser.parse_args()
    with temporary_tables():
        run(get_or_create_session("corpus-pipeline"), args.data).write.parquet(args.out)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


if __name__ == "__main__":
    main()
