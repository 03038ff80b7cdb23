"""Tests that community detection optimizations reduce work without changing results."""

import random

from support import JAN, collect_sorted_rows

from stakeline.network import communities
from stakeline.operators.pools import PooledRosters
from stakeline.runtime.scratch import materialize
from stakeline.runtime.small_tables import create_small_dataframe


def make_rosters(spark, holdings: list[tuple]) -> PooledRosters:
    schema = "ccn string, snapshot_date date, owner_id string, pct double, is_financial boolean"
    rows = [(f"{ccn:03}", JAN, owner, 0.0, False) for ccn, owner in holdings]
    return PooledRosters.without_pools(create_small_dataframe(spark, rows, schema))


def test_prunes_bids_for_agencies_that_cannot_change_community(spark, monkeypatch):
    def materialize_and_count_bids(df, label):
        materialized = materialize(df, label)
        if label == "community-bids":
            bid_counts.append(materialized.count())
        return materialized

    bid_counts = []
    monkeypatch.setattr(communities, "materialize", materialize_and_count_bids)
    holdings = [
        (n, owner)
        for n in range(60)
        for owner in (f"a{n // 3}", f"b{n // 3}", "national")
    ]
    result = communities.ownership_communities(make_rosters(spark, holdings))
    assert collect_sorted_rows(result, "community_size") == [(3,)] * 60
    assert bid_counts[0] > 0 and bid_counts[-1] == 0


def test_communities_are_independent_of_local_portfolio_threshold(spark, monkeypatch):
    rng, results = random.Random(0), []
    rosters = make_rosters(
        spark, [(n, str(rng.randrange(14))) for n in range(24) for _ in range(2)]
    )
    for threshold in (3, 1000):
        monkeypatch.setattr(communities, "MAX_LOCAL_PORTFOLIO", threshold)
        results.append(collect_sorted_rows(communities.ownership_communities(rosters)))
    assert len(results[0]) == 24 and results[0] == results[1]
