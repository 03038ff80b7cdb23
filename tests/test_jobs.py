"""End-to-end job tests against independently computed results, plus CLI tests."""

import datetime as dt
import json
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from support import (
    assert_same_rows,
    run_sql_definition,
    read_rows,
    collect_sorted_rows,
    write_tables,
)

from stakeline import cli
from stakeline.analysis import events
from stakeline.errors import MissingInputError, SchemaDriftError
from stakeline.functions.text import snake_case_name
from stakeline.functions.values import load_time_literal
from stakeline.operators.history import History
from stakeline.operators.queries import scan_data_pages, scan_result_pages
from stakeline.plans import build, queries
from stakeline.plans.merge import merge_new_loads
from stakeline.plans.quarantine import quarantine_quality_rows
from stakeline.runtime import files
from stakeline.sources.tables import SNAPSHOT_TABLES, read_table

TABLE_COLUMNS = {
    "quality_star": "quality_of_patient_care_star_rating",
    "survey_star": "hhcahps_survey_summary_star_rating",
    "declared_ownership_type": "type_of_ownership",
    "owner_id": "associate_id_owner",
    "owner_type": "type_owner",
    "pct": "percentage_ownership",
}


def get_expected_panel(data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql_definition("build_panel", data_dir)]


def to_snapshot_rows(
    data_dir: str, source: str, date: dt.date, records: list[dict]
) -> list | None:
    """Map a release's records to its snapshot schema, or return None if a required field is missing."""
    columns = {
        snake_case_name(header): header for record in records for header in record
    }
    rows = [{"row_ord": n, "snapshot_date": date} for n in range(len(records))]
    for field in run_sql_definition("field_aliases", data_dir):
        if field["source_key"] != source:
            continue
        header = next(
            (columns[alias] for alias in field["aliases"] if alias in columns), None
        )
        if header is None and field["is_required"]:
            return None
        for row, record in zip(rows, records):
            needs_surrogate_id = header is None and field["field_name"] == "owner_id"
            value = str(row["row_ord"]) if needs_surrogate_id else record.get(header)
            row[TABLE_COLUMNS.get(field["field_name"], field["field_name"])] = value
    return [row | {"cms_certification_number_ccn": row.get("ccn")} for row in rows]


def get_records_by_page(data_dir: str) -> dict[int, dict[int, dict]]:
    records = defaultdict(lambda: defaultdict(dict))
    for field in run_sql_definition("scan_pages", data_dir):
        records[field["page_id"]][field["row_ord"]][field["raw_header"]] = field[
            "raw_value"
        ]
    return records


def test_archive_build_includes_only_usable_releases(spark, data_dir, tmp_path, caplog):
    releases = defaultdict(list)
    for row in sorted(
        read_rows(data_dir, "archive_rows"), key=lambda row: row["row_ord"]
    ):
        cells = [
            cell
            for cell in row["cells"] or []
            if cell and cell["raw_header"] is not None
        ]
        record = {cell["raw_header"]: cell["raw_value"] for cell in reversed(cells)}
        releases[row["source_key"], row["snapshot_date"]].append(record)
    tables = defaultdict(list)
    for release in run_sql_definition("schema_drift_report", data_dir):
        key = release["source_key"], release["snapshot_date"]
        if release["is_usable"] and key[0] in SNAPSHOT_TABLES:
            tables[SNAPSHOT_TABLES[key[0]]] += to_snapshot_rows(
                data_dir, *key, releases[key]
            )

    panel = queries.build_from_archive(spark, data_dir)
    assert_same_rows(
        panel.collect(), get_expected_panel(write_tables(tmp_path, **tables))
    )
    assert "is unusable" in caplog.text and "'StarRating'" in caplog.text


def test_strict_archive_build_raises_on_schema_drift_before_writing(
    spark, sample, project
):
    with pytest.raises(SchemaDriftError, match="Headers seen"):
        build.build_from_archive(
            project, read_table(spark, sample, "archive_rows"), strict=True
        )
    assert not build.is_built(project)


def test_refresh_builds_panel_from_existing_and_pulled_snapshots(
    spark, data_dir, tmp_path
):
    tables = {name: read_rows(data_dir, name) for name in SNAPSHOT_TABLES.values()}
    records = get_records_by_page(data_dir)
    pages = sorted(
        run_sql_definition("limit_pages", data_dir),
        key=lambda page: page["page_offset"],
    )
    statuses = []
    for snapshot in run_sql_definition("pull_snapshots", data_dir):
        source, date, status = (
            snapshot["source_key"],
            snapshot["snapshot_date"],
            snapshot["status"],
        )
        if status == "written" and source in SNAPSHOT_TABLES:
            pulled_records = [
                record
                for page in pages
                if page["in_scan"]
                and (page["dataset_id"], page["pull_date"])
                == (snapshot["dataset_id"], date)
                for _, record in sorted(records[page["page_id"]].items())
            ]
            if rows := to_snapshot_rows(data_dir, source, date, pulled_records):
                name = SNAPSHOT_TABLES[source]
                tables[name] = rows + [
                    row for row in tables[name] if row["snapshot_date"] != date
                ]
            else:
                status = "rejected"
        statuses.append((source, date, status))

    refreshed = queries.run_refresh(spark, data_dir)
    assert_same_rows(
        refreshed.collect(), get_expected_panel(write_tables(tmp_path, **tables))
    )
    manifest = queries.ingest_sources(spark, data_dir)
    assert_same_rows(
        collect_sorted_rows(manifest, "source_key", "snapshot_date", "status"), statuses
    )


def test_json_records_match_long_format_fields(spark, data_dir):
    scanned = (
        scan_result_pages(spark, data_dir)
        .union(scan_data_pages(spark, data_dir))
        .collect()
    )
    expected = get_records_by_page(data_dir)
    assert all(
        json.loads(row.record) == expected[row.page_id][row.row_ord] for row in scanned
    )
    pages = run_sql_definition("limit_pages", data_dir)
    assert len(scanned) == sum(page["record_count"] or 0 for page in pages)


def test_incremental_merge_labels_inserted_updated_and_unchanged_rows(
    spark, data_dir, tmp_path
):
    cutoff = dt.datetime.fromisoformat(queries.FIRST_PUBLISHED)
    previous_tables = {
        name: [row for row in read_rows(data_dir, name) if row["loaded_at"] < cutoff]
        for name in SNAPSHOT_TABLES.values()
    }
    previous_rows = {
        row[:2]: row
        for row in get_expected_panel(write_tables(tmp_path, **previous_tables))
    }

    def classify_change(row: tuple) -> str:
        if row[:2] not in previous_rows:
            return "inserted"
        return "unchanged" if previous_rows[row[:2]] == row else "updated"

    expected = [(*row, classify_change(row)) for row in get_expected_panel(data_dir)]
    assert {row[-1] for row in expected} == {"inserted", "updated", "unchanged"}
    assert_same_rows(queries.merge_panel_increment(spark, data_dir).collect(), expected)


def test_merge_recovers_from_crash_and_is_idempotent(
    spark, messy, project, monkeypatch
):
    history = History.from_tables(spark, messy)
    for cutoff in ("2000-01-01", "2024-05-01", "2025-06-01"):
        merge_new_loads(
            project, history.where(col("loaded_at") < load_time_literal(cutoff))
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "write_marker", lambda *_: 1 / 0)
        merge_new_loads(project, history)
    merged = merge_new_loads(project, history).drop("change_kind")
    assert_same_rows(merged.collect(), get_expected_panel(messy))

    paths_before = set(Path(project.root, "tables").rglob("*"))
    assert set(
        collect_sorted_rows(merge_new_loads(project, history), "change_kind")
    ) == {("unchanged",)}
    assert set(Path(project.root, "tables").rglob("*")) == paths_before
    summary = [
        tuple(row.values()) for row in run_sql_definition("panel_summary", messy)
    ]
    assert_same_rows(build.read_summary(project).collect(), summary)


def test_build_overwrites_output_with_sorted_panel_and_single_summary_file(
    spark, sample, project, caplog
):
    build.build(project, History.from_tables(spark, sample, ["hha_quality"]))
    assert "zero-filled" in caplog.text
    build.build(project, History.from_tables(spark, sample))

    parts = [
        pq.read_table(part) for part in sorted(Path(project.panel).glob("*.parquet"))
    ]
    keys = [
        (row["ccn"], row["snapshot_date"]) for part in parts for row in part.to_pylist()
    ]
    assert keys == sorted(row[:2] for row in get_expected_panel(sample))
    (summary_file,) = Path(project.summary).glob("*.csv")
    lines = [
        f"{row['metric']},{row['value']}"
        for row in run_sql_definition("panel_summary", sample)
    ]
    assert summary_file.read_text().splitlines() == ["metric,value", *lines]


def test_read_panel_raises_after_failed_write(project):
    Path(project.panel, "_temporary").mkdir(parents=True)
    with pytest.raises(MissingInputError, match="Run the build stage first"):
        build.read_panel(project)


def test_dropped_rows_are_quarantined_with_their_raw_values(spark, messy, project):
    raw = read_table(spark, messy, "quality_snapshots")
    quarantine_quality_rows(project, raw)
    retained_ords = {
        row["row_ord"] for row in run_sql_definition("dedupe_keep_first", messy)
    }
    quarantined = spark.read.parquet(project.report("quarantined_quality_rows"))
    assert collect_sorted_rows(quarantined, *raw.columns) == collect_sorted_rows(
        raw.where(~col("row_ord").isin(retained_ords))
    )


def test_cli_runs_stages_individually_or_end_to_end(spark, sample, project, capsys):
    def run_cli(command: str, *options: str) -> int:
        return cli.main([command, "--project", project.root, *options])

    assert run_cli("pull", "--data", sample) == run_cli("build") == 1
    assert "Run the discover stage first" in capsys.readouterr().err
    assert run_cli("discover", "--data", sample, "--strict") == 1

    for command in ("import-tables", "discover", "pull"):
        assert run_cli(command, "--data", sample) == 0
    assert run_cli("build") == run_cli("status") == 0
    assert "financially_owned_share" in capsys.readouterr().out
    panel_before = collect_sorted_rows(build.read_panel(project))
    paths_before = set(Path(project.store.root).rglob("*"))

    assert run_cli("refresh", "--data", sample) == 0
    assert collect_sorted_rows(build.read_panel(project)) == panel_before
    assert set(Path(project.store.root).rglob("*")) == paths_before

    assert run_cli("profile") == 0
    assert "distinct_count" in capsys.readouterr().out
    study_from_store = cli.discover_queries()["event_study"](spark, project.root)
    study_from_panel = events.event_study(
        events.transition_outcomes(build.read_panel(project))
    )
    assert_same_rows(study_from_store.collect(), study_from_panel.collect())


def test_cli_runs_query_by_name(spark, sample, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(["query", "top_acquirers", "--data", sample, "--out", output_path])
        == 0
    )
    assert spark.read.parquet(output_path).count() == len(
        run_sql_definition("top_acquirers", sample)
    )
    assert cli.main(["query", "no_such_query", "--data", sample]) == 1


def test_cli_reports_missing_table_without_traceback(spark, tmp_path, capsys):
    assert cli.main(["query", "conform_quality", "--data", str(tmp_path)]) == 1
    assert "has no quality_snapshots.parquet" in capsys.readouterr().err
