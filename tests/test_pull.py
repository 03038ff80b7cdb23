"""Test page decoding and snapshot storage. All response bodies, valid or not, are synthetic."""

import json
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, element_at, raise_error, when
from support import APR, JAN, assert_same_table, collect_sorted_rows, run_sql

from stakeline.errors import MissingInputError
from stakeline.home_health import PANEL_FIELDS, QUALITY
from stakeline.operators import paging
from stakeline.operators.history import History
from stakeline.plans.backfill import import_snapshot_files
from stakeline.plans.build import build_from_store
from stakeline.plans.pull import plan_pull, pull
from stakeline.plans.status import status
from stakeline.runtime import files
from stakeline.runtime.small_tables import create_small_dataframe
from stakeline.sources.catalogs import scan_catalogs
from stakeline.sources.pages import count_records, decode_pages
from stakeline.sources.tables import SCHEMAS, read_table
from stakeline.sql_definitions import build_sql_statement


def results(*records: dict) -> str:
    return json.dumps({"results": records})


def rated(*ccns: int) -> str:
    return results(*({"CCN": ccn, "Star Rating": "3"} for ccn in ccns))


@pytest.fixture
def pages(spark):
    def create_pages(*responses: tuple):
        rows = [
            (index, "pdc", "id", date, offset, 2, None, body)
            for index, (date, offset, body) in enumerate(responses)
        ]
        return create_small_dataframe(spark, rows, SCHEMAS["api_pages"])

    return create_pages


@pytest.fixture
def resolved(spark, project):
    """Return a project with the quality source resolved for January and April."""
    rows = [(date, QUALITY, "pdc", "id") for date in (JAN, APR)]
    schema = "pull_date date, source_key string, portal string, dataset_id string"
    create_small_dataframe(spark, rows, schema).write.parquet(project.resolved_sources)
    return project


def read_stored_keys(project) -> list[tuple]:
    quality_df = (
        History.from_store(project.store)
        .raw(QUALITY)
        .orderBy("snapshot_date", "row_ord")
    )
    return [(row.snapshot_date, int(row.ccn)) for row in quality_df.collect()]


def get_snapshot_file_mtimes(project, date="*") -> dict:
    part_files = Path(project.store.root).glob(
        f"source_key=*/snapshot_date={date}/*.parquet"
    )
    return {part_file: part_file.stat().st_mtime_ns for part_file in part_files}


def test_scan_preserves_value_text_and_keeps_last_duplicate_key(pages):
    body = """{"results": [{"a": 1, "s": " x\\u00e9 ", "a": 2.5, "id": 1234567890.0, "no": null,
                           "nested": {"k": [true, 1], "tiny": 0.0001}, "t": ":12345678.5"}]}"""
    fields_df = paging.scan_pages(pages((JAN, 0, body)))
    assert dict(collect_sorted_rows(fields_df, "raw_header", "raw_value")) == {
        "a": "2.5",
        "s": " xé ",
        "id": "1234567890.0",
        "no": None,
        "nested": '{"k":[true,1],"tiny":0.0001}',
        "t": ":12345678.5",
    }


def test_scan_preserves_numeric_literals_exactly(pages):
    numbers = [
        "1234567.123456789012345",
        "33.333333333333333333",
        "4.50",
        "1e3",
        "-0",
        "-1.0E+2",
    ]
    values = [*numbers, f"[{','.join(numbers)}]"]
    record = ", ".join(f'"{index}": {value}' for index, value in enumerate(values))
    fields_df = paging.scan_pages(
        pages((JAN, 0, f'{{"results": [{{{record}, "t": "[1.50,"}}]}}'))
    )
    assert [
        value for _, value in collect_sorted_rows(fields_df, "raw_header", "raw_value")
    ] == [*values, "[1.50,"]


def test_body_with_extra_closing_brackets_is_treated_as_malformed(spark, pages):
    pages_df = pages(
        (JAN, 0, '{"results":[{"a":"1"}]}],"x":[1'), (JAN, 2, '{}],"found":[{}')
    )
    for parse in (decode_pages, count_records):
        assert collect_sorted_rows(parse(pages_df), "record_count") == [
            (None,),
            (None,),
        ]
    documents = [(1, "pdc", JAN, '[{"title":"a"}]],"x":[1')]
    assert scan_catalogs(
        create_small_dataframe(spark, documents, SCHEMAS["catalog_docs"])
    ).isEmpty()


def test_decoded_records_are_not_shuffled(spark, sample, capsys):
    paging.scan_pages(read_table(spark, sample, "api_pages")).explain("formatted")
    exchanges = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert len(exchanges) == 1 and "records#" not in exchanges[0]


def test_multi_megabyte_page_is_fully_decoded(pages):
    records = [{"note": 'say "hi": ' * 20, "id": 1e9 + n + 0.5} for n in range(10_000)]
    body = results({"long": "\\" * 500_000}, *[{"n": 1}] * 50_000, *records)
    last_record = element_at("records", -1)
    decoded_df = decode_pages(pages((JAN, 0, body))).select("record_count", last_record)
    assert tuple(decoded_df.first()) == (60_001, records[-1] | {"id": "1000009999.5"})


def test_pagination_stops_at_first_short_page_and_preserves_source_order(
    resolved, pages
):
    pages_df = pages(
        (JAN, 4, rated(9, 9)), (JAN, 2, rated(3)), (JAN, 0, "<"), (JAN, 0, rated(1, 2))
    )
    manifest_df = pull(resolved, pages_df)
    assert collect_sorted_rows(
        manifest_df, "snapshot_date", "status", "row_count", "column_count"
    ) == [
        (JAN, "written", 3, 2),
        (APR, "missing", 0, 0),
    ]
    assert read_stored_keys(resolved) == [(JAN, 1), (JAN, 2), (JAN, 3)]


def test_overlapping_pages_are_ordered_by_offset_then_position(resolved, pages):
    pull(resolved, pages((JAN, 0, rated(1, 2, 3)), (JAN, 1, rated(4))))
    assert [key for _, key in read_stored_keys(resolved)] == [1, 2, 3, 4]


def test_full_pull_overwrites_capped_pull(resolved, pages, caplog):
    pages_df = pages((JAN, 0, rated(1, 2)), (JAN, 2, rated(3, 4)))
    pull(resolved, pages_df, max_pages=1)
    assert len(read_stored_keys(resolved)) == 2
    pull(resolved, pages_df, max_pages=0)
    assert len(read_stored_keys(resolved)) == 4
    assert "may be cut off" in caplog.text


def test_capped_pull_overwrites_complete_snapshot_only_with_replace_complete(
    resolved, pages
):
    pages_df = pages(
        (JAN, 0, rated(1, 2)), (JAN, 2, rated(3)), (APR, 0, rated(4)), (APR, 2, rated())
    )
    pull(resolved, pages_df)
    original_mtimes = get_snapshot_file_mtimes(resolved)
    manifest_df = pull(resolved, pages_df, max_pages=1)
    assert collect_sorted_rows(manifest_df, "snapshot_date", "status") == [
        (JAN, "kept"),
        (APR, "written"),
    ]
    assert get_snapshot_file_mtimes(resolved) == original_mtimes
    pull(resolved, pages_df, max_pages=1, replace_complete=True)
    assert read_stored_keys(resolved) == [(JAN, 1), (JAN, 2), (APR, 4)]
    assert [snapshot.origin.is_cut for snapshot in resolved.store.snapshots()] == [
        True,
        False,
    ]


def test_pull_build_and_status_warn_about_truncated_snapshot(resolved, pages, caplog):
    pages_df = pages((JAN, 0, rated(1, 2)), (JAN, 2, rated(3)))
    for job in (
        lambda project: pull(project, pages_df, max_pages=1),
        build_from_store,
        status,
    ):
        caplog.clear()
        job(resolved)
        assert f"{QUALITY} of {JAN} is cut short" in caplog.text


def test_only_new_pages_within_page_limit_are_decoded(resolved, pages):
    jan_pages = [(JAN, 0, rated(1, 2)), (JAN, 2, rated(3))]
    assert plan_pull(resolved, pages(*jan_pages), max_pages=1).records.count() == 2
    first_manifest = collect_sorted_rows(pull(resolved, pages(*jan_pages)))
    assert plan_pull(resolved, pages(*jan_pages)).records.isEmpty()
    assert collect_sorted_rows(pull(resolved, pages(*jan_pages))) == first_manifest
    assert (
        plan_pull(resolved, pages(*jan_pages, (APR, 0, rated(4)))).records.count() == 1
    )


def test_second_pull_overwrites_only_changed_date_partition(resolved, pages):
    pull(resolved, pages((JAN, 0, rated(1)), (APR, 0, rated(2))))
    jan_mtimes = get_snapshot_file_mtimes(resolved, JAN)
    pull(
        resolved,
        pages(
            (JAN, 0, rated(1)), (APR, 0, results({"PRVDR_NUM": 3, "star_rating": 1}))
        ),
    )
    assert read_stored_keys(resolved) == [(JAN, 1), (APR, 3)]
    assert get_snapshot_file_mtimes(resolved, JAN) == jan_mtimes


@pytest.mark.parametrize(
    ("body", "status"),
    [
        ('{"results": [{"CCN": "cut', "failed"),
        (results({"CCN": 1, "Star Rating": 1}, {"ccn": 2}), "failed"),
        ('{"count": 0}', "empty"),
        (results({"CCN": 1, "Stars": 1}), "rejected"),
    ],
)
def test_invalid_or_empty_pull_preserves_stored_snapshot(resolved, pages, body, status):
    pull(resolved, pages((JAN, 0, rated(7))))
    manifest_df = pull(resolved, pages((JAN, 0, body)), fields=PANEL_FIELDS)
    assert collect_sorted_rows(manifest_df, "snapshot_date", "status", "row_count")[
        0
    ] == (JAN, status, 0)
    assert read_stored_keys(resolved) == [(JAN, 7)]


def test_uncommitted_snapshot_is_hidden_and_retry_skips_committed_one(
    resolved, pages, monkeypatch
):
    apr_records = [{"PRVDR_NUM": key, "star_rating": 1} for key in (2, 3, 4)]
    pages_df = pages(
        (JAN, 0, rated(1)),
        (APR, 0, results(*apr_records[:2])),
        (APR, 2, results(apr_records[2])),
    )
    write_marker = files.write_marker

    def fail_on_april_marker(session, path, content):
        if str(APR) in path:
            raise OSError("made-up crash")
        write_marker(session, path, content)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(files, "write_marker", fail_on_april_marker)
        pull(resolved, pages_df)
    for part_file in get_snapshot_file_mtimes(resolved, APR):
        part_file.write_bytes(part_file.read_bytes()[:100])
    jan_mtimes = get_snapshot_file_mtimes(resolved, JAN)
    assert get_snapshot_file_mtimes(resolved, APR) and read_stored_keys(resolved) == [
        (JAN, 1)
    ]

    pull(resolved, pages_df)
    assert read_stored_keys(resolved) == [(JAN, 1), (APR, 2), (APR, 3), (APR, 4)]
    assert get_snapshot_file_mtimes(resolved, JAN) == jan_mtimes


def test_mid_write_failure_leaves_store_unchanged(resolved, pages):
    pull(resolved, pages((JAN, 0, rated(1, 2, 3))))
    original_mtimes = get_snapshot_file_mtimes(resolved)
    quality_df = resolved.store.read_latest(QUALITY).repartition(3)
    failing_expr = when(col("ccn") == "3", raise_error("lost executor")).otherwise(
        col("ccn")
    )
    with pytest.raises(PySparkException, match="lost executor"):
        resolved.store.write(quality_df.withColumn("ccn", failing_expr))
    assert (
        get_snapshot_file_mtimes(resolved) == original_mtimes
        and len(read_stored_keys(resolved)) == 3
    )


def test_read_latest_scans_only_latest_partition(resolved, pages):
    assert resolved.store.read_latest(QUALITY) is None
    pull(resolved, pages((APR, 0, rated(2)), (JAN, 0, rated(1))))
    assert all(
        str(APR) in file for file in resolved.store.read_latest(QUALITY).inputFiles()
    )


def test_pull_requires_resolved_sources(project, pages):
    with pytest.raises(MissingInputError, match="Run the discover stage first"):
        pull(project, pages())


def test_single_file_snapshot_import_preserves_row_order(project, tmp_path):
    jan_data = {"CCN": [7001.0, 7001.0, 2.0], "Star Rating": [None, 4.0, 3.5]}
    apr_data = {
        "prvdr_num": ["7001"],
        "star_rating": ["2"],
        "snapshot_date": [str(APR)],
    }
    pq.write_table(pa.table(jan_data), tmp_path / f"{QUALITY}__{JAN}.parquet")
    pq.write_table(pa.table(apr_data), tmp_path / f"{QUALITY}__{APR}.parquet")
    assert import_snapshot_files(project.store, str(tmp_path)) == 2
    assert collect_sorted_rows(
        History.from_store(project.store).ratings(), "ccn", "quality_star"
    ) == [
        ("000002", 3.5),
        ("007001", 2.0),
        ("007001", None),
    ]


@pytest.mark.parametrize("offsets_per_block", [1, 25])
def test_completeness_audit_detects_gaps_across_offset_blocks(
    spark, messy, offsets_per_block
):
    index_df = paging.page_index(read_table(spark, messy, "api_pages"))
    audit_df = paging.page_completeness_audit(
        paging.limit_pages(index_df), offsets_per_block
    )
    assert_same_table(
        audit_df.toArrow(),
        run_sql(build_sql_statement("page_completeness_audit"), messy),
    )
