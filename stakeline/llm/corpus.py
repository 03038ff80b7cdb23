"""Corpus table loading and default settings for the named jobs."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stakeline.errors import MissingInputError
from stakeline.llm import mixing, quality_rules
from stakeline.runtime import files

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
TOKENIZER_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_REPEATS = 2


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    path = f"{data_dir}/{table_name}.parquet"
    if not files.exists(spark, path):
        raise MissingInputError(f"{data_dir} has no {table_name}.parquet.")
    return spark.read.parquet(path)


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path. The directory defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise MissingInputError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    return os.path.join(tokenizer_dir, TOKENIZER_FILE)


def evaluate_quality_with_labels(docs_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Apply the quality rules, using documents labelled ``quality == 1`` as the trusted corpus."""
    flagged_df = quality_rules.mark_trusted(
        docs_df, labels_df.where(col("quality") == 1)
    )
    return quality_rules.evaluate_quality(
        docs_df, quality_rules.fit_log_ratios(flagged_df)
    )


def plan_standard_mix(
    docs_df: DataFrame, carry: tuple[str, ...], whole_documents: bool = False
) -> mixing.Mix:
    """Plan a mix with a word budget of 1.5x the corpus, sampling each document at most twice."""
    weights = mixing.assign_cyclic_weights(docs_df, SOURCE_WEIGHTS)
    return mixing.plan_mix(
        docs_df,
        weights,
        BUDGET_SHARE,
        MAX_REPEATS,
        carry,
        whole_documents=whole_documents,
    )
