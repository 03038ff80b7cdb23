"""Tests for keyed tables and for streaming jobs across crashes and micro-batch boundaries."""

import datetime as dt
import os
import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit
from support import (
    APR,
    JAN,
    JUL,
    assert_same_table,
    read_rows,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

from stakeline import cli
from stakeline.errors import MissingInputError, StakelineError
from stakeline.operators.history import History
from stakeline.runtime import files
from stakeline.runtime.small_tables import create_small_dataframe
from stakeline.sources import keyed_table
from stakeline.sql_definitions import build_sql_statement
from stakeline.streaming.alerts import TransitionAlerts
from stakeline.streaming.monitor import LoadMonitor
from stakeline.streaming.ownership import OwnershipFeatures
from stakeline.streaming.pages import PageIngest
from stakeline.streaming.ratings import ConformedQuality, CurrentAgencies
from stakeline.streaming.replay import replay


@pytest.fixture
def pairs(spark):
    return lambda **values: create_small_dataframe(
        spark, values.items(), "key string, value int"
    )


def test_upsert_updates_and_deletes_rows_idempotently(project, pairs):
    table = project.table("pairs", ["key"])
    with pytest.raises(MissingInputError):
        table.read()
    table.upsert(pairs(a=1, b=1, c=1), 0)
    table.upsert(pairs(a=2, d=2), 2, withdrawn=pairs(b=0), note={"through": "April"})
    table.upsert(pairs(a=9), 2)
    assert collect_sorted_rows(table.read()) == [("a", 2), ("c", 1), ("d", 2)]
    assert collect_sorted_rows(table.read(pairs(b=0, c=0).select("key"))) == [("c", 1)]
    assert collect_sorted_rows(
        table.improvements(pairs(a=2, b=5, c=0, d=3), "value")
    ) == [("b", 5), ("c", 0)]
    assert table.note() == {"through": "April"}
    with pytest.raises(StakelineError, match="cannot go back"):
        table.upsert(pairs(a=0), 1)


def get_version_dirs(df) -> set[str]:
    return {re.search(r"version=.*(?=/)", file).group() for file in df.inputFiles()}


def test_compacts_only_frequently_updated_partitions(project, pairs, monkeypatch):
    def make_dated_pairs(date: dt.date, **values: int):
        return pairs(**values).withColumn("date", lit(date))

    monkeypatch.setattr(keyed_table, "MAX_FOLDERS_PER_PART", 2)
    table = project.table("pairs", ["key", "date"])
    table.upsert(
        make_dated_pairs(JAN, a=0, b=0, c=0).union(make_dated_pairs(APR, z=0)), 0
    )
    table.upsert(make_dated_pairs(JAN, a=1), 1)
    table.upsert(make_dated_pairs(JAN, d=2), 2, withdrawn=make_dated_pairs(JAN, b=0))
    table.upsert(make_dated_pairs(JAN, d=3), 3)
    assert collect_sorted_rows(table.read(), "key", "value") == [
        ("a", 1),
        ("c", 0),
        ("d", 3),
        ("z", 0),
    ]
    assert collect_sorted_rows(table.written_by(2)) == [("d", 2, JAN)]
    january_dirs = {f"version=2/compacted/part={JAN}", f"version=3/part={JAN}"}
    assert get_version_dirs(table.read()) == january_dirs | {f"version=0/part={APR}"}
    assert (
        get_version_dirs(table.improvements(make_dated_pairs(JAN, a=0), "value", [JAN]))
        == january_dirs
    )


def test_writer_deletes_only_its_own_expired_versions(project, pairs, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_FOLDERS_PER_PART", 1)
    monkeypatch.setattr(keyed_table, "VERSIONS_KEPT", 2)
    project.table("pairs", ["key"]).upsert(pairs(a=0), 0)
    table = project.table("pairs", ["key"])
    for version in (1, 2, 3):
        table.upsert(pairs(a=version), version)
    remaining_files = (
        file.relative_to(table.folder) for file in Path(table.folder).rglob("*.parquet")
    )
    assert {file.parts[0] for file in remaining_files} == {
        "version=0",
        "version=2",
        "version=3",
    }
    assert collect_sorted_rows(table.read()) == [("a", 3)]


@pytest.mark.parametrize(
    ("name", "job_type", "failing_table"),
    [
        ("stream_page_ingest", PageIngest, "page_records"),
        ("stream_conform_quality", ConformedQuality, "conformed_quality"),
        ("stream_current_agencies", CurrentAgencies, "current_agencies"),
        ("stream_ownership_features", OwnershipFeatures, "ownership_features"),
        ("stream_transition_alerts", TransitionAlerts, "transition_alerts"),
        ("stream_load_monitor", LoadMonitor, "daily_loads"),
    ],
)
def test_writes_exactly_once_despite_crashes_before_and_after_commit(
    spark, messy, project, monkeypatch, name, job_type, failing_table
):
    pending_crashes = {
        f"{failing_table}/version=1/": "before",
        f"{failing_table}/version=2/": "after",
    }
    original_write_marker = files.write_marker

    def write_marker_with_crash(session, path, content):
        crash_point = pending_crashes.pop(
            next((fragment for fragment in pending_crashes if fragment in path), None),
            None,
        )
        if crash_point != "before":
            original_write_marker(session, path, content)
        if crash_point:
            raise OSError("made-up crash")

    def start_with_retry():
        query = job_type.start(job)
        try:
            query.awaitTermination()
        except StreamingQueryException:
            query = job_type.start(job)
        return query

    if job_type is OwnershipFeatures:
        job = OwnershipFeatures(
            project, History.from_tables(spark, messy).enrollments()
        )
    else:
        job = job_type(project)
    monkeypatch.setattr(files, "write_marker", write_marker_with_crash)
    monkeypatch.setattr(job, "start", start_with_retry)
    replay(job, messy, deliveries=4)

    assert not pending_crashes
    result_df = job.pull_totals() if job_type is PageIngest else job.table.read()
    assert_same_table(result_df.toArrow(), run_sql(build_sql_statement(name), messy))
    if job_type is PageIngest:
        bodies_by_page_id = {
            page["page_id"]: page["body"] for page in read_rows(messy, "api_pages")
        }
        quarantined_rows = collect_sorted_rows(job.quarantine.read(), "page_id", "body")
        assert quarantined_rows and all(
            bodies_by_page_id[page_id] == body for page_id, body in quarantined_rows
        )


def test_late_data_creates_updates_and_retracts_alert(spark, project, tmp_path):
    def make_quality_row(date: dt.date) -> dict:
        return {
            "row_ord": 0,
            "snapshot_date": date,
            "cms_certification_number_ccn": "1",
        }

    def make_financial_owner_row(date: dt.date) -> dict:
        return {
            "snapshot_date": date,
            "enrollment_id": "E1",
            "type_owner": "Private Equity",
        }

    def make_enrollment_row(date: dt.date, ccn: str) -> dict:
        return {"snapshot_date": date, "enrollment_id": "E1", "ccn": ccn}

    job = TransitionAlerts(project)

    def ingest_and_collect_alerts(**rows_by_table: list[dict]) -> list[tuple]:
        batch_dir = write_tables(tmp_path / "delivery", **rows_by_table)
        for name in job.inputs:
            batch_df = spark.read.parquet(f"{batch_dir}/{name}.parquet")
            batch_df.write.parquet(project.inbox(name), "append")
        job.start().awaitTermination()
        return collect_sorted_rows(job.table.read(), "snapshot_date", "previous_date")

    assert not ingest_and_collect_alerts(
        quality_snapshots=[make_quality_row(JAN), make_quality_row(JUL)],
        owner_snapshots=[make_financial_owner_row(JUL)],
    )
    assert ingest_and_collect_alerts(
        enrollment_snapshots=[make_enrollment_row(JAN, "1")]
    ) == [(JUL, JAN)]
    assert ingest_and_collect_alerts(quality_snapshots=[make_quality_row(APR)]) == [
        (JUL, APR)
    ]
    assert ingest_and_collect_alerts(
        owner_snapshots=[make_financial_owner_row(APR)]
    ) == [(APR, JAN)]
    assert not ingest_and_collect_alerts(
        enrollment_snapshots=[make_enrollment_row(dt.date(2027, 1, 1), "2")]
    )


def test_job_rejects_existing_table_without_checkpoint(spark, sample, project):
    job = ConformedQuality(project)
    job.table.upsert(
        create_small_dataframe(spark, [("1", JAN)], "ccn string, snapshot_date date"), 0
    )
    with pytest.raises(StakelineError, match="progress"):
        replay(job, sample)


def test_cli_stream_ingests_files_regardless_of_age(spark, sample, project, capsys):
    command = ["stream", "conformed_quality", "--project", project.root]
    assert cli.main(command) == 1
    assert "does not exist yet" in capsys.readouterr().err

    quality_df = spark.read.parquet(f"{sample}/quality_snapshots.parquet")
    for batch_index, age_in_days in enumerate([0, 700]):
        batch_dir = Path(project.inbox("quality_snapshots"), str(batch_index))
        quality_df.where(f"row_ord % 2 = {batch_index}").write.parquet(str(batch_dir))
        for file in batch_dir.iterdir():
            os.utime(file, (0, file.stat().st_mtime - age_in_days * 86_400))
        assert cli.main(command) == 0
    result_df = ConformedQuality(project).table.read()
    assert_same_table(
        result_df.toArrow(),
        run_sql(build_sql_statement("stream_conform_quality"), sample),
    )


def test_owner_update_rewrites_enrollment_and_aggregates_across_agency(
    spark, project, tmp_path
):
    def ingest_owners(*enrollment_owner_pairs: tuple[str, str]) -> None:
        common_fields = {"snapshot_date": JAN, "type_owner": "Private Equity"}
        rows = [
            common_fields
            | {"enrollment_id": enrollment_id, "associate_id_owner": owner_id}
            for enrollment_id, owner_id in enrollment_owner_pairs
        ]
        batch_dir = write_tables(tmp_path / "delivery", owner_snapshots=rows)
        batch_df = spark.read.parquet(f"{batch_dir}/owner_snapshots.parquet")
        batch_df.write.parquet(project.inbox("owner_snapshots"), "append")
        job.start().awaitTermination()

    enrollment_rows = [(JAN, "E1", "1"), (JAN, "E2", "1"), (JAN, "E3", "2")]
    schema = "snapshot_date date, enrollment_id string, ccn string"
    job = OwnershipFeatures(
        project, create_small_dataframe(spark, enrollment_rows, schema)
    )
    ingest_owners(("E1", "a"), ("E1", "b"), ("E2", "b"), ("E2", "c"), ("E3", "d"))
    ingest_owners(("E1", "a"))
    written_rows = collect_sorted_rows(
        job.owners.written_by(1), "enrollment_id", "owner_id", "financial_rows"
    )
    assert written_rows == [("E1", "a", 2), ("E1", "b", 1)]
    owner_counts = collect_sorted_rows(
        job.table.read(), "ccn", "owner_count", "financial_owner_count"
    )
    assert owner_counts == [("1", 3, 5), ("2", 1, 1)]
