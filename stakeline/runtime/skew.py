"""Skew-tolerant joins, ranking and chunked processing, for keys that hold a third of all rows."""

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
)

from stakeline.runtime.scratch import materialize

ROWS_PER_SALT = 256
ROWS_PER_CHUNK = 1_000_000


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based row number in ``rank_col``.

    Spark also applies the ``row_number`` filter before the shuffle, so each map task emits at most
    ``n`` rows for a hot key.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).where(col(rank_col) <= n)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key by ``order_by``. ``dropDuplicates`` would keep an arbitrary one."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table with one or a few rows per key, using null-safe equality.

    Joining an aggregate back this way replaces a window over a potentially skewed key. AQE splits
    a skewed partition only if both sides come directly from a shuffle and nothing downstream relies
    on their partitioning. A plain join to an aggregate reuses the aggregate's partitioning and is
    never split; the null-safe condition forces separate shuffles for the join.
    """
    aliases = {key: f"_table_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner join with salting, to distribute keys with many rows on both sides across tasks.

    These keys have small input but large output, so AQE does not detect the skew. Left rows are
    salted by a hash of ``salt_by``, and right rows are replicated for each salt. The hot keys are
    materialized first, so Spark broadcasts them only if their actual size is small.
    """
    hot_keys_df = materialize(
        left_df.groupBy(*keys)
        .agg(ceil(count("*") / rows_per_salt).cast("int").alias("_salts"))
        .where(col("_salts") > 1),
        "hot-keys",
    )
    num_salts = coalesce("_salts", lit(1))
    salted_left_df = left_df.join(hot_keys_df, list(keys), "left").select(
        *left_df.columns, pmod(F.hash(salt_by), num_salts).alias("_salt")
    )
    replicated_right_df = right_df.join(hot_keys_df, list(keys), "left").select(
        *right_df.columns, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    )
    return salted_left_df.join(replicated_right_df, [*keys, "_salt"]).drop("_salt")


def combine_in_chunks(
    df: DataFrame,
    partition_cols: Sequence[str],
    combine: Callable[[pd.DataFrame], pd.DataFrame],
) -> DataFrame:
    """Apply ``combine`` to bounded chunks of rows, preserving the schema.

    Rows with equal ``partition_cols`` are colocated in a chunk where they fit. Spark splits a large
    key across tasks, so ``combine`` must be correct for any subset of rows. Rows are sorted by all
    columns so that a task retried after executor loss produces identical chunks.
    """

    def combine_table(chunk: pa.Table) -> pa.Table:
        schema = pa.schema(field.with_nullable(True) for field in chunk.schema)
        combined_pdf = combine(chunk.to_pandas(use_threads=False))
        return pa.Table.from_pandas(
            combined_pdf, schema, preserve_index=False, nthreads=1
        )

    return combine_arrow_in_chunks(df, partition_cols, combine_table)


def combine_arrow_in_chunks(
    df: DataFrame,
    partition_cols: Sequence[str],
    combine: Callable[[pa.Table], pa.Table],
) -> DataFrame:
    """Arrow variant of :func:`combine_in_chunks` that avoids a Python object per string or date."""

    def combine_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= ROWS_PER_CHUNK:
                yield from combine(pa.Table.from_batches(chunk)).to_batches(
                    len(chunk[0])
                )
                chunk = []
        if chunk:
            yield from combine(pa.Table.from_batches(chunk)).to_batches(len(chunk[0]))

    rebalanced_df = df.hint("rebalance", *partition_cols).sortWithinPartitions(
        *partition_cols, *df.columns
    )
    return rebalanced_df.mapInArrow(combine_chunks, df.schema.toNullable())


def rank_within_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str,
    count_col: str,
) -> DataFrame:
    """Add a 1-based rank and a row count per key, without shuffling a whole key to one task.

    Rows are range-partitioned, so a hot key spans many partitions. A row's rank is its position
    among the key's rows in its partition plus the key's row count in preceding partitions.
    ``order_by`` must not produce ties.
    """
    indexed_df = materialize(
        materialize(df, "unranked")
        .repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        ),
        "ranked",
    )
    key_window = Window.partitionBy(*keys)
    preceding_count = F.sum("_rows").over(key_window.orderBy("_range")) - col("_rows")
    partition_offsets_df = (
        indexed_df.groupBy(*keys, "_range")
        .agg(F.min("_place").alias("_start"), count("*").alias("_rows"))
        .select(
            *keys,
            "_range",
            (preceding_count - col("_start") + 1).alias("_shift"),
            F.sum("_rows").over(key_window).alias(count_col),
        )
    )
    return join_lookup(indexed_df, partition_offsets_df, [*keys, "_range"]).select(
        *df.columns, (col("_place") + col("_shift")).alias(rank_col), count_col
    )
