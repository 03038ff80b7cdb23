"""Tests for incremental and approximate analyses that the SQL definitions do not fully specify."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, when
from support import (
    JAN,
    assert_same_table,
    get_data_dir,
    run_sql_definition,
    collect_sorted_rows,
    run_sql,
)

from stakeline.analysis import queries, sketches, tenure
from stakeline.analysis.rosters import holdings
from stakeline.errors import StakelineError
from stakeline.operators.history import History
from stakeline.runtime.scratch import materialize
from stakeline.sql_definitions import build_sql_statement


@pytest.fixture(params=["larger", "messy"])
def varied_dir(request, messy):
    return messy if request.param == "messy" else get_data_dir("sf0.01")


def test_incremental_roster_merges_match_full_tenure_history(spark, messy, project):
    holdings_df = materialize(
        holdings(History.from_tables(spark, messy).bridged()), "holdings"
    )
    dates = sorted(
        {date for (date,) in collect_sorted_rows(holdings_df, "snapshot_date")}
    )
    table = project.table("tenure", tenure.TENURE_KEY)
    tenure.write_tenure_history(table, holdings_df, through=dates[3])
    for date in [*dates[4:], dates[-1]]:
        tenure.merge_roster(table, holdings_df, date)
    assert_same_table(
        table.read().toArrow(),
        run_sql(build_sql_statement("owner_tenure_history"), messy),
    )
    with pytest.raises(StakelineError, match="cannot go back"):
        tenure.merge_roster(table, holdings_df, dates[-1] - dt.timedelta(days=1))


def test_approx_distinct_owners_are_within_five_percent_at_every_grain(
    spark, varied_dir
):
    labels = run_sql_definition("panel_labels", varied_dir)
    states = {(row["ccn"], row["snapshot_date"]): row["state_label"] for row in labels}
    owners_by_group = defaultdict(list)
    for row in run_sql_definition("bridge_owners", varied_dir):
        state = states.get((row["ccn"], row["snapshot_date"]), "UNKNOWN")
        year = row["snapshot_date"].year
        group_keys = [
            ("state_year", state, year),
            ("state", state, 0),
            ("year", "ALL", year),
        ]
        for group_key in [*group_keys, ("all", "ALL", 0)] * (
            row["owner_id"] is not None
        ):
            owners_by_group[group_key].append(row["owner_id"])

    estimates = queries.approx_distinct_owners(spark, varied_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(owners_by_group)
    for row in estimates:
        assert row.roster_rows == len(owners_by_group[row[:3]])
        assert row.approx_owners == pytest.approx(
            len(set(owners_by_group[row[:3]])), rel=0.05, abs=2
        )


def test_appended_sketches_match_full_recompute(spark, sample):
    history = History.from_tables(spark, sample)
    is_early = col("snapshot_date") < dt.date(2024, 6, 1)
    early_sketches, late_sketches, full_sketches = (
        sketches.owner_sketches(
            history.rosters().where(predicate), history.links(), history.ratings()
        )
        for predicate in (is_early, ~is_early, lit(True))
    )
    actual = sketches.approx_distinct_owners(early_sketches.union(late_sketches))
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        sketches.approx_distinct_owners(full_sketches)
    )


def test_stake_quantiles_are_observed_values_within_rank_error(spark, varied_dir):
    stakes = defaultdict(list)
    for row in run_sql_definition("conform_owners", varied_dir):
        if row["pct"] is not None and 0 <= row["pct"] <= 100:
            stakes[row["snapshot_date"], row["is_financial"]].append(row["pct"])

    estimates = queries.approx_stake_quantiles(spark, varied_dir).collect()
    assert len(estimates) == len(stakes) * len(sketches.PERCENTILE_POINTS)
    for row in estimates:
        group, quantile = stakes[row[:2]], row.percentile_point / 100
        assert row.stake_count == len(group) and row.approx_pct in group
        assert (
            sum(pct < row.approx_pct for pct in group)
            <= (quantile + 0.01) * len(group) + 1
        )
        assert (
            sum(pct <= row.approx_pct for pct in group)
            >= (quantile - 0.01) * len(group) - 1
        )


def test_detects_heavy_hitters_at_threshold_in_long_tailed_data(spark):
    row_id = col("id")
    owner = (
        when(row_id % 1000 == 1, "spread thin")
        .when(row_id % 3 == 0, "national")
        .when(row_id < 500, "in one file")
        .otherwise(row_id.cast("string"))
    )
    rosters = spark.range(0, 300_000, numPartitions=7).select(
        owner.alias("owner_id"), lit(JAN)
    )
    exact_counts = rosters.groupBy("owner_id").count().where(col("count") >= 300)
    actual = collect_sorted_rows(sketches.approx_heavy_owners(rosters))
    assert len(actual) == 3 and actual == collect_sorted_rows(
        exact_counts.withColumn("total", lit(300_000))
    )
