"""DataFrame utilities shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from stakeline.runtime.scratch import materialize
from stakeline.runtime.skew import join_lookup

DOCUMENT_KEY_SCHEMA = "struct<unnamed: boolean, id: long, digest: long>"

_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@contextmanager
def sparing_disk(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable zstd compression and eager shuffle file cleanup to reduce disk usage.

    By default, Spark keeps shuffle files until the next garbage collection, so a multi-step job
    needs enough disk space for all of its shuffles at once.
    """
    original_conf = {name: spark.conf.get(name) for name in _LOW_DISK_USAGE_CONF}
    for name, value in _LOW_DISK_USAGE_CONF.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def temp_column_name() -> str:
    """Generate a unique temporary column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def add_derived_columns(
    df: DataFrame, expr: Column, derive: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Evaluate an expensive expression once per row and add the columns ``derive`` builds from it."""
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, expr)
        .withColumns(dict(derive(col(temp_col))))
        .drop(temp_col)
    )


def document_key() -> Column:
    """Build the key that identifies and sorts documents: id (nulls last), then text hash.

    The type matches stored keys exactly, because a cast in a join would reshuffle the texts.
    """
    doc_id = coalesce(col("doc_id").cast("long"), lit(0))
    return struct(isnull("doc_id"), doc_id, xxhash64("text")).cast(DOCUMENT_KEY_SCHEMA)


def materialize_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition by ``order_by`` and materialize with the partition id as ``stratum``."""
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "stratum", spark_partition_id()
    )
    return materialize(partitioned_df, "ranges")


def add_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    attach: DataFrame | None = None,
    **amounts: Column,
) -> DataFrame:
    """Add an exclusive prefix sum per key for each of ``amounts``, named after its keyword.

    The ``stratum`` column must be non-decreasing in ``order_by`` order. Each result is the prefix
    sum within the row's stratum plus the totals of earlier strata, so no task needs more than one
    stratum of a key. ``attach`` is an optional lookup with one row per key, joined to those totals.
    """

    def sum_preceding(amount: Column, window: WindowSpec) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(amount).over(preceding_rows), lit(0))

    group_key = struct(*keys, "stratum").alias("_group")
    key_window = Window.partitionBy(*keys).orderBy("stratum")
    offsets_df = (
        df.groupBy(*keys, "stratum")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *keys,
            group_key,
            *(sum_preceding(col(name), key_window).alias(name) for name in amounts),
        )
    )
    if attach is not None:
        offsets_df = join_lookup(offsets_df, attach, keys, "left")
    stratum_window = Window.partitionBy("_group").orderBy(*order_by)
    return (
        df.select("*", group_key)
        .join(offsets_df.drop(*keys), "_group")
        .withColumns(
            {
                name: col(name) + sum_preceding(amounts[name], stratum_window)
                for name in amounts
            }
        )
        .drop("_group", "stratum")
    )
