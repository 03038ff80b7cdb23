from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, spark_partition_id, when
from support import (
    NO_BROADCAST_SETTINGS,
    TINY_PARTITION_SETTINGS,
    get_executed_plan,
    collect_sorted_rows,
)

from stakeline.errors import SizeLimitExceededError, StakelineError
from stakeline.runtime import scratch, skew
from stakeline.runtime.concurrency import run_jobs_concurrently
from stakeline.runtime.session import with_settings
from stakeline.runtime.skew import (
    combine_in_chunks,
    deduplicate_by_key,
    join_lookup,
    rank_within_key,
    salted_join,
)
from stakeline.runtime.small_tables import collect_bounded, create_small_dataframe
from stakeline.sources.outputs import report


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and some have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 50 != 1, col("id") % 997)
    return spark.range(0, 30_000, numPartitions=8).select("id", key.alias("key"))


def get_storage_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_join_lookup_matches_window_and_enables_skew_join_optimization(
    skewed, settings
):
    settings(NO_BROADCAST_SETTINGS | TINY_PARTITION_SETTINGS)
    counts_df = skewed.groupBy("key").count()
    joined_df = join_lookup(skewed, counts_df, ["key"])
    expected_df = skewed.withColumn("count", count("*").over(Window.partitionBy("key")))
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(expected_df)
    assert "skew=true" in get_executed_plan(joined_df)
    assert "skew=true" not in get_executed_plan(skewed.join(counts_df, "key"))


def test_deduplicate_by_key_drops_rows_before_shuffle(skewed):
    deduplicated_df = deduplicate_by_key(skewed, ["key"], ["id"])
    assert collect_sorted_rows(deduplicated_df, "key", "id") == collect_sorted_rows(
        skewed.groupBy("key").min("id")
    )
    assert "row_number(), 1, Partial" in get_executed_plan(deduplicated_df)


def test_salted_join_matches_plain_join_and_distributes_hot_key(skewed, settings):
    settings(NO_BROADCAST_SETTINGS | TINY_PARTITION_SETTINGS)
    left_df = skewed.where(col("id") < 600)
    right_df = left_df.withColumnRenamed("id", "other")
    joined_df = salted_join(left_df, right_df, ["key"], "id", rows_per_salt=10)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    rows_per_partition = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(rows_per_partition) < sum(rows_per_partition) / 3


def test_rank_within_key_matches_window_when_key_spans_range_partitions(
    skewed, settings
):
    settings(TINY_PARTITION_SETTINGS)
    order_by = [desc(col("id") % 7), "id"]
    key_window = Window.partitionBy("key")
    expected_df = skewed.select(
        "*",
        row_number().over(key_window.orderBy(*order_by)),
        count("*").over(key_window),
    )
    assert collect_sorted_rows(
        rank_within_key(skewed, ["key"], order_by, "rank", "total")
    ) == collect_sorted_rows(expected_df)


def test_chunks_are_bounded_and_independent_of_input_order(
    skewed, settings, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_CHUNK", 1000)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})

    def label_by_chunk(chunk):
        return chunk.assign(key=chunk["id"].min())

    chunked_df, reordered_df = (
        combine_in_chunks(df, ["key"], label_by_chunk)
        for df in (
            skewed,
            scratch.materialize(skewed.orderBy(F.hash("id")), "shuffled"),
        )
    )
    assert collect_sorted_rows(chunked_df) == collect_sorted_rows(reordered_df)
    assert (
        collect_sorted_rows(chunked_df.groupBy("key").count(), "count")
        == [(1000,)] * 30
    )


def test_with_settings_does_not_modify_parent_session(spark, settings):
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    session = with_settings(spark, {"spark.sql.shuffle.partitions": "3"})
    assert session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert [s.conf.get("spark.sql.shuffle.partitions") for s in (spark, session)] == [
        "8",
        "3",
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    assert get_storage_dir(materialized_df).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]


def test_new_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StakelineError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "numbers"
        )


def test_iteration_checkpoint_keeps_only_latest_state(spark):
    checkpoint = scratch.IterationCheckpoint("numbers")
    initial_df = checkpoint.advance(spark.range(2))
    initial_dir = get_storage_dir(initial_df)
    assert collect_sorted_rows(
        checkpoint.advance(initial_df.select((col("id") + 1).alias("id")))
    ) == [(1,), (2,)]
    assert not initial_dir.exists()


def test_temporary_tables_deletes_only_tables_created_in_scope(spark):
    existing_dir = get_storage_dir(scratch.materialize(spark.range(1), "numbers"))
    with scratch.temporary_tables():
        scoped_dir = get_storage_dir(scratch.materialize(spark.range(1), "numbers"))
    assert existing_dir.exists() and not scoped_dir.exists()


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), "numbers", bound=5)) == 5
    with pytest.raises(SizeLimitExceededError, match="at most 5 numbers"):
        collect_bounded(spark.range(6), "numbers", bound=5)


def test_report_writes_all_rows_and_logs_count(spark, tmp_path, caplog):
    invalid_pages_df = create_small_dataframe(spark, zip(range(9)), "page int")
    assert report(invalid_pages_df, str(tmp_path / "pages"), "bad pages") == 9
    assert spark.read.parquet(str(tmp_path / "pages")).count() == 9
    assert "9 bad pages" in caplog.text


def test_temporary_tables_deletes_tables_created_by_concurrent_jobs(spark):
    with scratch.temporary_tables():
        (materialized_df,) = run_jobs_concurrently(
            spark, lambda: scratch.materialize(spark.range(3), "numbers")
        )
        storage_dir = get_storage_dir(materialized_df)
        assert storage_dir.exists()
    assert not storage_dir.exists()
