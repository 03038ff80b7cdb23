"""Test that jobs on a built project share its published panel, vocabulary and auxiliary tables."""

import datetime as dt
import shutil

import pytest
from pyspark.sql.functions import col, lit
from support import (
    JAN,
    assert_same_rows,
    assert_same_table,
    collect_sorted_rows,
    run_sql,
)

from stakeline import cli
from stakeline.analysis import events, sketches
from stakeline.errors import StakelineError
from stakeline.functions.values import load_time_literal
from stakeline.home_health import OWNERS
from stakeline.operators.history import History
from stakeline.plans import build
from stakeline.plans.backfill import import_snapshot_tables
from stakeline.plans.merge import merge_new_loads
from stakeline.plans.project import Project, open_table
from stakeline.plans.status import status
from stakeline.runtime.small_tables import create_small_dataframe
from stakeline.sources.vocabulary import DEFAULT_VOCABULARY, Vocabulary
from stakeline.sql_definitions import build_sql_statement
from stakeline.streaming.alerts import TransitionAlerts
from stakeline.streaming.replay import replay

QUERIES = cli.discover_queries()


@pytest.fixture(scope="module")
def built(spark, sample, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("built") / "project")
    assert cli.main(["import-tables", "--project", root, "--data", sample]) == 0
    assert cli.main(["build", "--project", root]) == 0
    return Project(spark, root)


@pytest.fixture
def copy(built, project):
    shutil.copytree(built.root, project.root)
    return project


@pytest.mark.parametrize(
    "name",
    [
        "filter_transitions",
        "panel_summary",
        "bridge_coverage",
        "direct_stake_audit",
        "snapshot_row_changes",
        "align_measure_periods",
        "performance_score_outcomes",
    ],
)
def test_project_query_matches_sql_on_landed_tables(spark, built, sample, name):
    assert_same_table(
        QUERIES[name](spark, built.root).toArrow(),
        run_sql(build_sql_statement(name), sample),
    )


def test_analyses_read_published_panel_unless_stale(spark, copy, caplog):
    def reads_snapshots(name: str) -> bool:
        return any(
            "/snapshots/" in file
            for file in QUERIES[name](spark, copy.root).inputFiles()
        )

    assert not any(
        map(reads_snapshots, ["event_study", "balanced_panel", "filter_transitions"])
    )
    copy.store.write(
        copy.store.read_latest(OWNERS).withColumn("snapshot_date", lit(JAN))
    )
    assert reads_snapshots("event_study")
    build.read_panel(copy)
    assert "changed since the panel was published" in caplog.text


def test_panel_summary_and_status_are_consistent_after_merge_or_build(
    spark, copy, sample, caplog
):
    def get_verified_row_count() -> int:
        row_count = build.read_panel(copy).count()
        assert (
            dict(collect_sorted_rows(build.read_summary(copy), "metric", "value"))[
                "rows"
            ]
            == row_count
        )
        return row_count

    caplog.set_level("INFO", "stakeline")
    full_row_count = get_verified_row_count()
    is_early = col("loaded_at") < load_time_literal("2023-01-01")
    merge_new_loads(copy, History.from_tables(spark, sample).where(is_early))
    assert 0 < get_verified_row_count() < full_row_count
    status(copy)
    assert "published by a merge and is current" in caplog.text
    build.build_from_store(copy)
    assert get_verified_row_count() == full_row_count


def test_saved_vocabulary_applies_to_build_merge_stream_and_analyses(
    spark, copy, sample
):
    history = History.from_tables(spark, sample)
    baseline_rows = collect_sorted_rows(
        merge_new_loads(copy, history).drop("change_kind")
    )
    copy.save_vocabulary(Vocabulary(["corporation", "investment firm"]))
    study_rows = QUERIES["event_study"](spark, copy.root).collect()

    panel_df = build.build_from_store(copy)
    assert collect_sorted_rows(panel_df) != baseline_rows
    assert_same_rows(
        study_rows, events.event_study(events.transition_outcomes(panel_df)).collect()
    )
    assert collect_sorted_rows(
        merge_new_loads(copy, history).drop("change_kind")
    ) == collect_sorted_rows(panel_df)
    alerts = TransitionAlerts(copy)
    replay(alerts, sample, deliveries=1)
    transitions = collect_sorted_rows(
        panel_df.where("became_financially_owned"), "ccn", "snapshot_date"
    )
    assert (
        collect_sorted_rows(alerts.table.read(), "ccn", "snapshot_date")
        == transitions
        != []
    )

    copy.save_vocabulary(DEFAULT_VOCABULARY)
    with pytest.raises(StakelineError, match="now has others"):
        TransitionAlerts(copy).start()


def test_open_table_reads_stored_periods_and_scores_and_logs_schema_drift(
    spark, project, caplog
):
    def create_snapshot(date: dt.date, **values: str):
        columns_ddl = "".join(f", {name} string" for name in values)
        metadata_ddl = "snapshot_date date, source_dataset_id string, row_ord bigint"
        return create_small_dataframe(
            spark, [(date, "id", 7, *values.values())], metadata_ddl + columns_ddl
        )

    periods_df = create_snapshot(
        JAN, measure_code="quality_star", begins="2024-04-01", end_date="2025-03-31"
    )
    scores_df = create_snapshot(JAN, prvdr_num="1", performance_year="2025", tps="61.5")
    import_snapshot_tables(
        project.store, {"hha_measure_dates": periods_df, "hha_scores": scores_df}
    )
    assert open_table(spark, project.root, "measure_periods").isEmpty()
    assert "No column carries period_start" in caplog.text

    project.save_vocabulary(Vocabulary(aliases={"period_start": ["Begins"]}))
    assert collect_sorted_rows(open_table(spark, project.root, "measure_periods")) == [
        (JAN, "quality_star", None, "2024-04-01", "2025-03-31")
    ]
    assert collect_sorted_rows(
        open_table(spark, project.root, "performance_scores")
    ) == [(7, "1", 2025, "61.5", JAN)]


def test_incremental_run_merges_new_rosters_into_stored_sketches(spark, copy, sample):
    def read_estimates() -> list[tuple]:
        sketches_df = copy.table("owner_sketches", ["state", "calendar_year"]).read()
        return collect_sorted_rows(sketches.approx_distinct_owners(sketches_df))

    full_history = copy.history()
    is_early = col("snapshot_date") < dt.date(2024, 6, 1)
    early_history = History(
        lambda key: full_history.raw(key).where(is_early | lit(key != OWNERS))
    )
    sketches.merge_new_rosters(copy, early_history)
    expected = collect_sorted_rows(QUERIES["approx_distinct_owners"](spark, sample))
    assert read_estimates() != expected
    for _ in range(2):
        assert cli.main(["sketch", "--project", copy.root]) == 0
        assert read_estimates() == expected
