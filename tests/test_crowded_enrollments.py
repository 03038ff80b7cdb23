"""Tests that jobs avoiding the roster-to-agency join fan-out match the fully expanded results."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, stddev
from support import (
    JAN,
    assert_same_rows,
    assert_same_table,
    quarter,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

from stakeline.analysis import events, rosters
from stakeline.cli import discover_queries
from stakeline.network import chains, communities
from stakeline.operators import pools
from stakeline.operators.history import History
from stakeline.operators.pools import PooledRosters
from stakeline.runtime.concurrency import map_concurrently
from stakeline.sql_definitions import build_sql_statement


@pytest.fixture(autouse=True)
def never_copy(monkeypatch):
    """Force pooling of every multi-agency enrollment in every batch, regardless of link count."""
    monkeypatch.setattr(pools, "MAX_ROSTER_COPIES", 1)


@pytest.fixture(scope="module")
def tangled(spark, tmp_path_factory):
    """Write tables in which agencies join and leave shared enrollments over time.

    Owners of the shared enrollments also appear on the agencies' own enrollments.
    """
    rng = random.Random(2)
    owners = []
    links = []
    ratings = []
    for date in map(quarter, range(7)):
        base_row = {"snapshot_date": date, "row_ord": 0}
        for ccn in map(str, range(1, 25)):
            rating = {"quality_of_patient_care_star_rating": rng.choice("345*")}
            rating |= {
                "cms_certification_number_ccn": ccn,
                "state": rng.choice(["QA", "QB", ""]),
            }
            ratings.append(base_row | rating)
            for enrollment in rng.sample([ccn, ccn, "", "N/A", "none", "other"], 2):
                links.append(
                    base_row
                    | {"enrollment_id": enrollment, "ccn": ccn, "associate_id": ccn}
                )
        for enrollment in (
            [""] * 8 + ["N/A"] * 4 + [str(rng.randint(1, 24)) for _ in range(80)]
        ):
            owner = {
                "enrollment_id": enrollment,
                "associate_id_owner": rng.choice(
                    [None, *map(str, range(18, 30)), *enrollment]
                ),
                "type_owner": (
                    "Private equity" if date > quarter(1) and rng.random() < 0.3 else ""
                ),
                "role_code_owner": rng.choice(["10", "10", "20"]),
                "percentage_ownership": rng.choice([None, "5", "10", "25", "60"]),
            }
            owners.append(base_row | owner)
        owners += [
            base_row | {"enrollment_id": "", "associate_id_owner": owner_id}
            for owner_id in "xyz"
        ]
        owners.append(base_row | {"enrollment_id": "none"})
    tables = {"owner_snapshots": owners, "enrollment_snapshots": links}
    return write_tables(
        tmp_path_factory.mktemp("tangled"), quality_snapshots=ratings, **tables
    )


@pytest.mark.parametrize(
    "name",
    [
        "build_panel",
        "stream_ownership_features",
        "control_changes",
        "state_owner_concentration",
        "bridge_owners",
    ],
)
def test_query_matches_sql_definition(spark, crowded, name):
    result = discover_queries()[name](spark, crowded)
    assert_same_table(result.toArrow(), run_sql(build_sql_statement(name), crowded))


def test_incremental_panel_merge_matches_full_rebuild(spark, crowded):
    merged = discover_queries()["merge_panel_increment"](spark, crowded).drop(
        "change_kind"
    )
    assert_same_table(
        merged.toArrow(), run_sql(build_sql_statement("build_panel"), crowded)
    )


def test_connecting_rows_reduce_row_count_and_preserve_chains(spark, crowded):
    history = History.from_tables(spark, crowded)
    reduced = chains.connecting_rows(history.rosters(), history.enrollments())
    expanded = history.bridged()
    assert reduced.count() < expanded.count() / 2
    for find_chains in (chains.chain_members, chains.chains_by_owner_name):
        assert collect_sorted_rows(find_chains(reduced)) == collect_sorted_rows(
            find_chains(expanded)
        )


def test_communities_are_independent_of_pooling_threshold(spark, tangled, monkeypatch):
    variants = [
        PooledRosters.without_pools(History.from_tables(spark, tangled).bridged())
    ]
    for max_copies in (1, 8):
        monkeypatch.setattr(pools, "MAX_ROSTER_COPIES", max_copies)
        variants.append(History.from_tables(spark, tangled).pooled())
    expected, *pooled_results = map_concurrently(
        spark,
        lambda variant: set(communities.ownership_communities(variant).collect()),
        variants,
    )
    assert len(expected) > 100
    assert [len(rows ^ expected) for rows in pooled_results] == [0, 0]


def test_placeholder_enrollment_does_not_merge_distinct_communities(spark, tmp_path):
    base_row = {"snapshot_date": JAN, "row_ord": 0}
    owners = [
        base_row | {"enrollment_id": "N/A", "associate_id_owner": owner}
        for owner in "xyz"
    ]
    links = []
    for i in range(1000):
        ccn, officer = str(100_000 + i), f"officer {i // 5}"
        owners.append(base_row | {"enrollment_id": ccn, "associate_id_owner": officer})
        links += [
            base_row | {"enrollment_id": enrollment, "ccn": ccn}
            for enrollment in (ccn, "N/A")
        ]
    data_dir = write_tables(
        tmp_path, owner_snapshots=owners, enrollment_snapshots=links
    )
    actual = communities.ownership_communities(
        History.from_tables(spark, data_dir).pooled()
    )
    assert actual.select("community_id").distinct().count() == 200
    expected = [(str(100_000 + n), str(100_000 + n - n % 5), 5) for n in range(1000)]
    assert_same_rows(
        collect_sorted_rows(actual, "ccn", "community_id", "community_size"), expected
    )


def test_pooled_deals_are_attributed_to_each_investor(spark, tangled):
    history = History.from_tables(spark, tangled)
    deals = history.ratings().select(
        "ccn", "snapshot_date", col("quality_star").alias("effect")
    )
    buyers = (
        history.bridged()
        .where("is_financial")
        .select("ccn", "snapshot_date", "owner_id")
    )
    expected = (
        buyers.dropna()
        .distinct()
        .join(deals, ["ccn", "snapshot_date"])
        .groupBy("owner_id")
    )
    mean_and_stderr = avg("effect"), stddev("effect") / sqrt(count("effect"))
    expected = expected.agg(
        count("*"), F.max("snapshot_date"), count("effect"), *mean_and_stderr
    )
    matched = deals.withColumnRenamed("snapshot_date", "event_date")
    actual = events.acquirer_track_records(matched, history.rosters(), history.links())
    assert_same_rows(actual.collect(), expected.collect())
