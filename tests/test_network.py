"""Test graph queries against in-memory reference implementations and on worst-case graphs."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from support import (
    JAN,
    assert_same_rows,
    get_data_dir,
    run_sql_definition,
    read_rows,
    collect_sorted_rows,
)

from stakeline.network import communities, pairs, queries
from stakeline.network.components import with_component
from stakeline.operators.pools import PooledRosters
from stakeline.runtime import skew
from stakeline.runtime.scratch import IterationCheckpoint
from stakeline.runtime.small_tables import create_small_dataframe


def find_connected_components(memberships: list[tuple]) -> dict:
    """Map each member to its connected component, given (member, group) pairs."""
    components = {member: {member} for member, _ in memberships}
    first_member = {}
    for member, group in memberships:
        if group is not None:
            merged = (
                components[member] | components[first_member.setdefault(group, member)]
            )
            components.update(dict.fromkeys(merged, merged))
    return components


def get_bridged_rows_by_date(data_dir: str) -> dict:
    raw_rows = {row["row_ord"]: row for row in read_rows(data_dir, "owner_snapshots")}
    name_keys = {
        row["owner_name"]: row["name_key"]
        for row in run_sql_definition("owner_name_keys", data_dir)
    }
    rows_by_date = defaultdict(list)
    for row in run_sql_definition("bridge_owners", data_dir):
        source = raw_rows[row["row_ord"]]
        details = {
            "name_key": name_keys.get(source["owner_name"]),
            "role": source["role_code_owner"],
        }
        rows_by_date[row["snapshot_date"]].append(row | details)
    return dict(sorted(rows_by_date.items()))


def find_chains(rows: list[dict], link_column: str = "owner_id") -> dict:
    return find_connected_components([(row["ccn"], row[link_column]) for row in rows])


def get_represented_agencies(data_dir: str) -> dict:
    normalized_ccns = {
        row["raw_ccn"]: row["ccn"]
        for row in run_sql_definition("identifier_spellings", data_dir)
    }
    agencies = defaultdict(set)
    for row in read_rows(data_dir, "enrollment_snapshots"):
        if row["associate_id"] is not None and row["ccn"] in normalized_ccns:
            agencies[row["snapshot_date"], row["associate_id"]].add(
                normalized_ccns[row["ccn"]]
            )
    return agencies


@pytest.fixture
def passes(monkeypatch):
    """Record one entry per iteration of any checkpointed loop."""
    calls, advance = [], IterationCheckpoint.advance
    monkeypatch.setattr(
        IterationCheckpoint, "advance", lambda *args: calls.append(1) or advance(*args)
    )
    return calls


@pytest.fixture
def scatter(monkeypatch, settings):
    """Return a chunk size setter, used to simulate a graph too large for one task."""

    def set_chunk_size(num_rows: int) -> None:
        monkeypatch.setattr(skew, "ROWS_PER_CHUNK", num_rows)
        settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(num_rows)})

    return set_chunk_size


@pytest.fixture
def holding_tables(spark):
    """Build bridged rows and enrollments from (agency, owner, pct) tuples. The owner ``fund`` is
    flagged as financial, and each agency's CCN is also its company ID."""

    def create_tables(stakes: list[tuple]):
        rows = [
            (ccn, JAN, owner, "10", float(pct), owner == "fund")
            for ccn, owner, pct in stakes
        ]
        bridged_df = create_small_dataframe(
            spark,
            rows,
            "ccn string, snapshot_date date, owner_id string, role_code string, pct double, "
            "is_financial boolean",
        )
        companies_df = bridged_df.select(
            "snapshot_date", "ccn", col("ccn").alias("company_id")
        )
        return PooledRosters.without_pools(bridged_df), companies_df

    return create_tables


@pytest.mark.parametrize("chunk", [10_000, 20])
def test_owner_chains(spark, data_dir, scatter, chunk):
    scatter(chunk)
    expected = []
    for date, rows in get_bridged_rows_by_date(data_dir).items():
        financial_ccns = {row["ccn"] for row in rows if row["is_financial"]}
        expected += [
            (date, ccn, min(chain), len(chain), len(chain & financial_ccns))
            for ccn, chain in find_chains(rows).items()
        ]
    assert_same_rows(queries.owner_chains(spark, data_dir).collect(), expected)


def test_chains_by_owner_name(spark, data_dir):
    expected = []
    for date, rows in get_bridged_rows_by_date(data_dir).items():
        owner_id_chains = find_chains(rows)
        for ccn, chain in find_chains(rows, "name_key").items():
            chain_ids = {min(owner_id_chains[member]) for member in chain}
            is_same = chain == owner_id_chains[ccn]
            expected.append(
                (date, ccn, min(chain), len(chain), len(chain_ids), is_same)
            )
    assert_same_rows(queries.chains_by_owner_name(spark, data_dir).collect(), expected)


def test_chain_growth(spark, data_dir):
    snapshots = [
        (date, find_chains(rows))
        for date, rows in get_bridged_rows_by_date(data_dir).items()
    ]
    expected = []
    for (_, previous), (date, current) in zip(snapshots, snapshots[1:]):
        for chain in {frozenset(chain) for chain in current.values() if len(chain) > 1}:
            sources = Counter(min(previous[ccn]) for ccn in chain if ccn in previous)
            main_id = min(
                sources, key=lambda source: (-sources[source], source), default=None
            )
            counts = (
                sources[main_id],
                sources.total() - sources[main_id],
                len(chain) - sources.total(),
            )
            expected.append(
                (date, min(chain), len(chain), len(sources), main_id, *counts)
            )
    assert_same_rows(queries.chain_growth(spark, data_dir).collect(), expected)


def test_owner_identities(spark, data_dir):
    name_keys = {
        row["owner_name"]: row["name_key"]
        for row in run_sql_definition("owner_name_keys", data_dir)
    }
    id_name_pairs = {
        (row["associate_id_owner"], name_keys.get(row["owner_name"]))
        for row in read_rows(data_dir, "owner_snapshots")
        if row["associate_id_owner"] is not None
    }
    expected = [
        (
            owner,
            min(ids),
            len(ids),
            len({key for other, key in id_name_pairs if other in ids} - {None}),
        )
        for owner, ids in find_connected_components(list(id_name_pairs)).items()
    ]
    assert_same_rows(queries.owner_identities(spark, data_dir).collect(), expected)


@pytest.mark.parametrize(("chunk", "least", "most"), [(10_000, 1, 1), (10, 4, 14)])
def test_long_shuffled_path_converges_to_one_component_in_few_iterations(
    spark, passes, scatter, chunk, least, most
):
    scatter(chunk)
    members = random.Random(0).sample(range(1000), 1000)
    links = [
        (member, index + offset)
        for index, member in enumerate(members)
        for offset in (0, 1)
    ]
    memberships_df = create_small_dataframe(
        spark, [*links, (-1, None), (-2, None)], "member int, link int"
    )
    labelled_df = with_component(
        memberships_df.select("member"), memberships_df, [], "member", "link"
    )
    assert set(collect_sorted_rows(labelled_df, "component")) == {(0,), (-1,), (-2,)}
    assert least <= len(passes) <= most


def test_members_are_compared_by_code_point_without_truncation(spark):
    links = [
        ("a\0b", 1),
        ("z", 1),
        ("a\0c", 2),
        ("y", 2),
        ("\U00020000", 3),
        ("\uffee", 3),
    ]
    memberships_df = create_small_dataframe(spark, links, "member string, link int")
    labelled_df = with_component(memberships_df, memberships_df, [], "member", "link")
    assert set(collect_sorted_rows(labelled_df, "link", "component")) == {
        (1, "a\0b"),
        (2, "a\0c"),
        (3, "\uffee"),
    }


def test_communities_recover_roll_ups_under_a_national_owner(holding_tables):
    agencies = [
        (group, f"{group}-{n}") for group in range(12) for n in range(3 + group % 5)
    ]
    stakes = [
        (ccn, f"officer {group}/{officer}", 0)
        for group, ccn in agencies
        for officer in range(2)
    ]
    stakes += [(ccn, "national", 0) for _, ccn in agencies]
    stakes += [("0-0", "bridge", 0), ("1-0", "bridge", 0)]
    stakes += [("solo", "national", 0), ("off", None, 0)]
    result_df = communities.ownership_communities(holding_tables(stakes)[0])
    expected = [(ccn, f"{group}-0", 3 + group % 5) for group, ccn in agencies]
    expected += [("solo", "solo", 1), ("off", "off", 1)]
    assert_same_rows(
        collect_sorted_rows(result_df, "ccn", "community_id", "community_size"),
        expected,
    )
    assert (
        result_df.where(col("community_size") > 1).agg(F.min("cohesion")).first()[0]
        > 0.5
    )


def test_communities_converge_split_largest_chain_and_never_span_chains(
    spark, monkeypatch, passes
):
    def assert_converged_and_describe(agencies, edges, describe=communities._describe):
        assert communities.better_offers(edges, communities.MIN_DENSITY).isEmpty()
        return describe(agencies, edges)

    monkeypatch.setattr(communities, "_describe", assert_converged_and_describe)
    data_dir = get_data_dir("sf0.01")
    chains = {
        date: find_chains(rows)
        for date, rows in get_bridged_rows_by_date(data_dir).items()
    }
    actual = queries.ownership_communities(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (d, c) for d in chains for c in chains[d]
    )
    assert all(row.community_id in chains[row.snapshot_date][row.ccn] for row in actual)
    max_chain_size = max(
        len(chain) for by_ccn in chains.values() for chain in by_ccn.values()
    )
    non_singletons = [row for row in actual if row.community_size > 1]
    assert max(row.community_size for row in non_singletons) < max_chain_size / 3
    assert sum(row.cohesion for row in non_singletons) / len(non_singletons) > 0.6
    assert len(passes) <= 24


def find_similar_set_pairs(sets: dict, threshold: Fraction) -> list[tuple]:
    jaccard_scores = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    }
    return [
        (*pair, float(score))
        for pair, score in jaccard_scores.items()
        if score >= threshold
    ]


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(7, 10), Fraction(9, 10)]
)
@pytest.mark.parametrize("width", [1, 2, 3])
def test_similar_owner_names_matches_brute_force_across_lengths(
    spark, monkeypatch, threshold, width
):
    monkeypatch.setattr(pairs, "NAMES_PER_SIGNATURE_WIDTH", [0] * (width - 1))
    rng = random.Random(0)
    stems = [
        "".join(rng.choices("abcdefg\U00020000", k=length)) for length in range(3, 80)
    ]
    suffixes = ("", "x", "yz")
    names = {
        stem[start:] + suffix
        for stem in stems
        for start in (0, 1, 4, 12)
        for suffix in suffixes
    }
    trigrams = {
        n: {n[i : i + 3] for i in range(len(n) - 2)} for n in names if len(n) >= 3
    }
    rosters_df = create_small_dataframe(spark, zip(names), "owner_name string")
    result_df = pairs.similar_owner_names(rosters_df, threshold)
    assert_same_rows(result_df.collect(), find_similar_set_pairs(trigrams, threshold))


def test_similar_rosters_matches_brute_force_including_high_degree_owners(spark):
    rng = random.Random(0)
    rosters = {
        f"{n:03}": {str(int(rng.paretovariate(0.6))) for _ in range(rng.randint(1, 14))}
        for n in range(200)
    }
    rows = [(ccn, JAN, owner) for ccn, owners in rosters.items() for owner in owners]
    holdings_df = create_small_dataframe(
        spark, rows, "ccn string, snapshot_date date, owner_id string"
    )
    expected = find_similar_set_pairs(
        {c: o for c, o in rosters.items() if len(o) >= 3}, Fraction(1, 2)
    )
    assert len(expected) > 100
    result_df = pairs.similar_rosters(PooledRosters.without_pools(holdings_df))
    assert_same_rows(
        collect_sorted_rows(result_df, "ccn_a", "ccn_b", "similarity"), expected
    )
