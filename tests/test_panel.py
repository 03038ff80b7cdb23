"""Test the panel's business rules on small DataFrames that use the published source headers."""

import random

import pytest
from pyspark.sql.functions import count, count_distinct
from support import APR, JAN, JUL, OCT, quarter, collect_sorted_rows

from stakeline.errors import SchemaDriftError
from stakeline.home_health import ENROLLMENTS, OWNERS, PANEL_FIELDS, QUALITY
from stakeline.operators import linkage
from stakeline.operators.conform import attach_entity_key
from stakeline.operators.headers import (
    normalize_headers,
    select_by_alias,
    union_snapshots,
)
from stakeline.operators.history import History
from stakeline.operators.panel import filter_transitions, order_panel, panel_summary
from stakeline.runtime.small_tables import create_small_dataframe

PERSON, FIRM = "INDIVIDUAL", "INVESTMENT FIRM"
HEADERS = {
    QUALITY: ["CMS Certification Number (CCN)", "Quality of Patient Care Star Rating"],
    OWNERS: [
        "ENROLLMENT ID",
        "ASSOCIATE ID - OWNER",
        "TYPE - OWNER",
        "PERCENTAGE OWNERSHIP",
    ],
    ENROLLMENTS: ["ENROLLMENT ID", "CCN"],
}


@pytest.fixture
def release(spark):
    def create_release(headers: list[str], rows: list[tuple]):
        columns_ddl = "".join(f", `{header}` string" for header in headers)
        indexed_rows = [(index, *row) for index, row in enumerate(rows)]
        return create_small_dataframe(
            spark, indexed_rows, f"row_ord bigint, snapshot_date date{columns_ddl}"
        )

    return create_release


@pytest.fixture
def history(release):
    def create_history(
        quality, owners=None, enrollments=((JAN, "E1", "1"),)
    ) -> History:
        sources = {QUALITY: quality, OWNERS: owners, ENROLLMENTS: enrollments}
        return History.from_frames(
            {
                key: [release(HEADERS[key], rows)]
                for key, rows in sources.items()
                if rows
            }
        )

    return create_history


def test_acquisition_is_flagged_as_transition_with_deltas(history):
    panel_df = history(
        [(JAN, "017001", "4.5"), (APR, "17001.0", "3.5")],
        [
            (JAN, "E1", "A", PERSON, "100"),
            (APR, "E1", "A", PERSON, "40"),
            (APR, " E1", "B", FIRM, "60"),
        ],
        [(JAN, "E1", "017001"), (APR, "E1 ", "17001")],
    ).panel()
    detail_columns = [
        "provider_name",
        "state",
        "survey_star",
        "declared_ownership_type",
    ]
    assert collect_sorted_rows(panel_df.drop(*detail_columns)) == [
        ("017001", JAN, 4.5, 1, 0, False, 100.0, None, None, None, None, False),
        ("017001", APR, 3.5, 2, 1, True, 60.0, 4.5, -1.0, 1, 1, True),
    ]


def test_panel_without_owners_keeps_schema_and_fills_zeros(history):
    ratings = [(JAN, "1", "4"), (APR, "1", "3")]
    quality_only_df = history(ratings).panel()
    assert (
        quality_only_df.dtypes
        == history(ratings, [(JAN, "E1", "A", FIRM, "")]).panel().dtypes
    )
    assert (
        collect_sorted_rows(quality_only_df, "owner_count", "any_financial_owner")
        == [(0, False)] * 2
    )


def test_deduplication_keeps_first_row_even_if_unrated(history):
    ratings_df = history(
        [(JAN, "7001", "-"), (JAN, "007001", "4"), (JAN, "na", "5")]
    ).ratings()
    assert collect_sorted_rows(ratings_df, "ccn", "quality_star") == [("007001", None)]


def test_from_frames_accepts_string_dates_and_missing_order_column(spark):
    rows = [
        ("7001", 2.0, str(JAN)),
        ("007001", 4.0, str(JAN)),
        ("7001.0", 3.0, str(APR)),
    ]
    quality_df = create_small_dataframe(
        spark, rows, "CCN string, `Star Rating` double, snapshot_date string"
    )
    panel_df = History.from_frames({QUALITY: [quality_df]}).panel()
    assert collect_sorted_rows(panel_df, "snapshot_date", "quality_star_delta") == [
        (JAN, None),
        (APR, 1.0),
    ]


def test_owners_are_counted_by_id_and_financial_owners_by_row(history):
    owners = [(JAN, "E1", "A", FIRM, "50%")] * 3 + [(JAN, "E1", None, PERSON, None)] * 2
    unmatched_owners = [(JAN, None, "B", FIRM, "1"), (JAN, "e1", "C", FIRM, "1")]
    enrollments = [(JAN, "E1", "1"), (JAN, "E1", "1.0"), (JAN, None, "1")]
    assert collect_sorted_rows(
        history(None, owners + unmatched_owners, enrollments).ownership()
    ) == [("000001", JAN, 2, 3, True, None)]


def test_bridge_falls_back_to_latest_enrollments_and_as_of_prevents_lookahead(history):
    snapshots = history(
        None, [(APR, "E1", "A", FIRM, "")], [(JAN, "E1", "1"), (JUL, "E1", "2")]
    )
    assert collect_sorted_rows(snapshots.bridged(), "ccn", "bridge_date") == [
        ("000002", JUL)
    ]
    assert collect_sorted_rows(snapshots.bridged(as_of=True), "ccn", "bridge_date") == [
        ("000001", JAN)
    ]


@pytest.mark.parametrize("as_of", [False, True])
def test_measures_for_high_fanout_enrollments_match_plain_join(history, as_of):
    choice = random.Random(5).choice
    enrollment_ids = [
        "",
        "",
        "",
        " ",
        "N/A",
        "N/A",
        None,
        *(f"E{n}" for n in range(30)),
    ]
    owner_ids = [None, *map(str, range(40))]
    owners = [
        (
            choice([JAN, APR, JUL]),
            choice(enrollment_ids),
            choice(owner_ids),
            choice([FIRM, PERSON]),
            choice(["", "7"]),
        )
        for _ in range(400)
    ]
    enrollments = [
        (choice([JAN, JUL]), choice(enrollment_ids), str(choice(range(150))))
        for _ in range(600)
    ]
    snapshots = history(None, owners, enrollments)
    ownership_df = snapshots.ownership(as_of)
    assert any("pool-members" in file for file in ownership_df.inputFiles())
    group_keys = ownership_df.columns[: -len(linkage.OWNERSHIP_MEASURES)]
    assert collect_sorted_rows(ownership_df) == collect_sorted_rows(
        linkage.ownership_rollup(snapshots.bridged(as_of), group_keys)
    )


@pytest.mark.parametrize("as_of", [False, True])
def test_undated_enrollments_join_to_every_roster(release, as_of):
    owners_df = release(
        HEADERS[OWNERS], [(JAN, "E1", "A", PERSON, ""), (APR, "E1", "B", FIRM, "")]
    )
    enrollments_df = release(HEADERS[ENROLLMENTS], [(None, "E1", "1")]).drop(
        "snapshot_date"
    )
    ownership_df = History.from_frames(
        {OWNERS: [owners_df], ENROLLMENTS: [enrollments_df]}
    ).ownership(as_of)
    assert collect_sorted_rows(
        ownership_df, "snapshot_date", "any_financial_owner"
    ) == [(JAN, False), (APR, True)]


def test_deltas_skip_missing_dates_but_not_suppressed_ratings(history):
    ratings = [
        (JAN, "1", "4"),
        (APR, "1", "*"),
        (JUL, "1", "3"),
        (JAN, "2", "4"),
        (OCT, "2", "3"),
    ]
    panel_df = order_panel(history(ratings).panel().repartition(3))
    assert [row.quality_star_delta for row in panel_df.collect()] == [
        None,
        None,
        None,
        None,
        -1.0,
    ]


def test_filter_transitions_keeps_and_flags_uncertain_transitions(history):
    owner_types = [FIRM, PERSON, FIRM, None, FIRM]
    owners = [
        (quarter(n), "E1", "A", owner_type, "")
        for n, owner_type in enumerate(owner_types)
        if owner_type
    ]
    panel_df = history([(quarter(n), "1", "3") for n in range(5)], owners).panel()
    columns = ["snapshot_date", "after_missing_roster", "was_flagged_before"]
    assert collect_sorted_rows(filter_transitions(panel_df), *columns) == [
        (quarter(2), False, True),
        (quarter(4), True, True),
    ]


def test_summary_rounds_half_to_even_and_preserves_null_mean(history):
    unrated = [(JAN, str(n), "-") for n in range(1, 33)]
    panel_df = history(unrated, [(JAN, "E1", "A", FIRM, "")]).panel()
    assert [row.value for row in panel_summary(panel_df).collect()] == [
        32,
        1,
        32,
        1,
        0.0312,
        None,
        0,
    ]


def test_aliases_resolve_per_release_without_coalescing_nulls(release):
    older_df = release(["prvdr_num", "star_rating"], [(JAN, "1", "2")])
    newer_df = release(
        ["star_rating", "quality_of_patient_care_star_rating", "ccn"],
        [(APR, "5", None, "1")],
    )
    union_df = union_snapshots([older_df, newer_df], PANEL_FIELDS[QUALITY])
    assert collect_sorted_rows(union_df, "snapshot_date", "quality_star") == [
        (JAN, "2"),
        (APR, None),
    ]


def test_each_row_is_a_distinct_owner_when_owner_id_column_is_missing(release):
    selected_df = select_by_alias(
        release(["enrlmt_id"], [(JAN, "E1")] * 3), PANEL_FIELDS[OWNERS]
    )
    assert selected_df.select(
        count_distinct("owner_id"), count("owner_type")
    ).first() == (3, 0)


def test_schema_drift_errors_report_field_and_actual_headers(release):
    with pytest.raises(SchemaDriftError, match="quality_star.*starrating"):
        select_by_alias(release(["ccn", "starrating"], []), PANEL_FIELDS[QUALITY])
    with pytest.raises(SchemaDriftError, match="normalize to a_b.*A-B"):
        normalize_headers(release(["A-B", "a b"], []))
    with pytest.raises(SchemaDriftError, match="carries ccn"):
        attach_entity_key(release(["Name"], []))


def test_attach_entity_key_normalizes_float_identifiers(spark):
    rows = [(7001.0, "a"), (12345678.0, "b"), (float("nan"), "c"), (None, "d")]
    df = create_small_dataframe(
        spark, rows, "`Provider Number` double, `Some Note` string"
    )
    assert collect_sorted_rows(attach_entity_key(df), "ccn", "some_note") == [
        ("007001", "a"),
        ("12345678", "b"),
    ]
