"""Test the physical plan properties that the jobs need to scale on a cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from support import (
    JAN,
    NO_BROADCAST_SETTINGS,
    TINY_PARTITION_SETTINGS,
    assert_same_rows,
    get_executed_plan,
    read_rows,
    collect_sorted_rows,
)

from stakeline.cli import discover_queries
from stakeline.home_health import ENROLLMENTS, OWNERS
from stakeline.operators import increments
from stakeline.operators.history import History
from stakeline.plans.build import archive_history
from stakeline.runtime.scratch import materialize
from stakeline.sources.tables import read_table

SINGLE_PLAN_QUERIES = [
    "agency_entry_exit",
    "balanced_panel",
    "cohort_diff_in_diff",
    "keyword_sensitivity",
    "measure_period_exposure",
    "order_panel",
    "owner_churn",
    "resolve_sources",
    "snapshot_row_changes",
    "state_owner_concentration",
]


@pytest.fixture
def explained(capsys):
    def capture_plan(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_plan_has_only_equi_joins_and_no_python_udfs(spark, sample, explained, name):
    plan = explained(discover_queries()[name](spark, sample))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_panel_prunes_unused_columns(spark, sample, explained):
    plan = explained(History.from_tables(spark, sample).panel())
    schemas = re.findall(r"ReadSchema: .*", plan)
    assert any("percentage_ownership" in schema for schema in schemas)
    assert not re.search(
        "footnote|owner_name|organization_name|loaded_at", "".join(schemas)
    )


def test_status_panel_matches_full_panel_without_reading_owner_ids(
    spark, messy, explained
):
    history = History.from_tables(spark, messy)
    status_df = history.status_panel()
    panel_df = history.panel().withColumn("has_roster", col("owner_count") > 0)
    assert_same_rows(status_df.collect(), panel_df.select(*status_df.columns).collect())
    assert not re.search(
        "associate_id_owner|percentage_ownership", explained(status_df)
    )


def test_ordering_panel_adds_no_shuffle(spark, sample, explained, settings):
    settings(NO_BROADCAST_SETTINGS)
    history = History.from_tables(spark, sample)
    unordered_df = history.panel()
    ordered_df = history.panel(ordered=True)
    assert explained(ordered_df).count(") Exchange") == explained(unordered_df).count(
        ") Exchange"
    )
    assert (
        ordered_df.collect() == unordered_df.orderBy("ccn", "snapshot_date").collect()
    )


def test_read_after_small_upsert_avoids_shuffle(spark, project, explained):
    table = project.table("numbers", ["id"])
    table.upsert(spark.range(1000).withColumn("value", lit(0)), 0)
    table.upsert(spark.range(3).withColumn("value", lit(1)), 1)
    assert "hashpartitioning" not in explained(table.read())
    assert collect_sorted_rows(table.read().groupBy("value").count()) == [
        (0, 997),
        (1, 3),
    ]


def test_codegen_methods_stay_below_jit_size_limit(spark, sample, explained, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    archive = archive_history(read_table(spark, sample, "archive_rows"))
    for history in (History.from_tables(spark, sample), archive):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", explained(history.panel(), "codegen")
        )
        assert max(map(int, method_sizes)) < 8000


def test_hot_enrollment_key_triggers_skew_join(spark, settings):
    settings(NO_BROADCAST_SETTINGS | TINY_PARTITION_SETTINGS)
    owners_df = spark.range(0, 30_000, numPartitions=8).select(
        col("id").alias("row_ord"),
        lit(JAN).alias("snapshot_date"),
        when(col("id") % 3 == 0, 0)
        .otherwise(col("id") % 997 + 1)
        .alias("enrollment_id"),
        col("id").alias("associate_id_owner"),
    )
    enrollments_df = owners_df.withColumn("ccn", col("enrollment_id"))
    ownership_df = History.from_frames(
        {OWNERS: [owners_df], ENROLLMENTS: [enrollments_df]}
    ).ownership()
    assert "skew=true" in get_executed_plan(ownership_df)
    assert collect_sorted_rows(ownership_df, "ccn", "owner_count")[0] == (
        "000000",
        10_000,
    )


def test_many_to_many_hot_enrollment_key_avoids_join_explosion(spark):
    skewed_df = spark.range(0, 300_000, numPartitions=8).select(
        lit(JAN).alias("snapshot_date"),
        when(col("id") % 3 == 0, "")
        .otherwise(col("id").cast("string"))
        .alias("enrlmt_id"),
        col("id").alias("associate_id_owner"),
        col("id").alias("ccn"),
    )
    ownership_df = History.from_frames(
        {OWNERS: [skewed_df], ENROLLMENTS: [skewed_df]}
    ).ownership()
    assert collect_sorted_rows(ownership_df.groupBy("owner_count").count()) == [
        (1, 200_000),
        (100_000, 100_000),
    ]


def test_incremental_recompute_scans_only_affected_dates(
    spark, sample, explained, monkeypatch
):
    scans = []

    def record_scans(df, label):
        scans.extend(
            node for node in explained(df).split("\n\n") if "_snapshots" in node
        )
        return materialize(df, label)

    monkeypatch.setattr(increments, "materialize", record_scans)
    dates = {row["snapshot_date"] for row in read_rows(sample, "quality_snapshots")}
    history = History.from_tables(spark, sample)
    is_new = col("snapshot_date") == min(dates)
    old_dates, new_dates = (
        increments.snapshot_dates(history.where(predicate))
        for predicate in (~is_new, is_new)
    )
    increments.recompute_affected_rows(history, is_new, old_dates, new_dates)
    pushed_filters = [re.search("PushedFilters: .*", scan).group() for scan in scans]
    assert pushed_filters and all(
        str(min(dates)) in filters for filters in pushed_filters
    )
    assert not any(str(max(dates)) in filters for filters in pushed_filters)


def test_changed_panel_rows_uses_one_shuffle(spark, sample, explained, settings):
    settings(NO_BROADCAST_SETTINGS)
    panel_df = materialize(History.from_tables(spark, sample).panel(), "panel")
    is_latest = col("snapshot_date") == panel_df.agg(F.max("snapshot_date")).first()[0]
    recomputed_df = panel_df.where(is_latest).select(*increments.LEVEL_COLUMNS)
    changed_df = increments.changed_panel_rows(
        panel_df.where(~is_latest), recomputed_df
    )
    assert explained(changed_df).count(") Exchange") == 1
    assert collect_sorted_rows(changed_df) == collect_sorted_rows(
        panel_df.where(is_latest).withColumn("kind", lit("inserted"))
    )
