"""Approximate roster statistics computed from fixed-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    struct,
    xxhash64,
    year,
)

from stakeline.functions.text import category_label
from stakeline.operators.calendars import AGENCY_DATE, list_dates
from stakeline.operators.history import History
from stakeline.operators.linkage import ROSTER
from stakeline.plans.project import Project
from stakeline.runtime.skew import join_lookup

# 2^14 buckets give HyperLogLog a standard error of 0.8%.
SKETCH_BUCKETS_LOG2 = 14
PERCENTILE_POINTS = [10, 25, 50, 75, 90, 99]
HEAVY_HITTER_MIN_SHARE = 0.001


def owner_sketches(
    rosters: DataFrame, links: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of owner ids and an exact row count per state and year.

    Each roster row is joined once per state, weighted by its number of linked agencies there.
    """
    agency_counts = (
        join_lookup(links, ratings.select(*AGENCY_DATE, "state"), AGENCY_DATE, "left")
        .groupBy(*ROSTER, category_label("state").alias("state"))
        .agg(count("*").alias("agencies"))
    )
    return (
        join_lookup(rosters.select(*ROSTER, "owner_id").dropna(), agency_counts, ROSTER)
        .groupBy("state", year("snapshot_date").alias("calendar_year"))
        .agg(
            F.sum("agencies").alias("roster_rows"),
            hll_sketch_agg(xxhash64("owner_id"), SKETCH_BUCKETS_LOG2).alias("owners"),
        )
    )


def merge_new_rosters(project: Project, history: History) -> DataFrame:
    """Merge rosters with unprocessed dates into the project's sketches and return the sketches.

    Processed dates are committed together with the sketches, so each roster is merged exactly once
    and later changes to it are ignored. Previously merged rosters are neither read nor required.
    """
    table = project.table("owner_sketches", ["state", "calendar_year"], small=True)
    versions = table.versions()
    merged_dates = table.note().get("dates", [])
    new_dates = [
        date for date in list_dates(history.rosters()) if str(date) not in merged_dates
    ]
    if new_dates or not versions:
        inputs = history.rosters(), history.links(), history.ratings()
        is_new = col("snapshot_date").isin(new_dates)
        updates = owner_sketches(*(df.where(is_new) for df in inputs))
        if versions:
            existing = table.read().where(
                col("calendar_year").isin([date.year for date in new_dates])
            )
            updates = (
                updates.unionByName(existing)
                .groupBy(*table.keys)
                .agg(
                    F.sum("roster_rows").alias("roster_rows"),
                    hll_union_agg("owners").alias("owners"),
                )
            )
        table.upsert(
            updates,
            len(versions),
            note={"dates": sorted([*merged_dates, *map(str, new_dates)])},
        )
    return table.read()


def approx_distinct_owners(sketches: DataFrame) -> DataFrame:
    """Estimate distinct owners per state and year, per state, per year and overall.

    The input may have several sketches per state and year, so new sketches can simply be appended.
    """
    grain = get(lit(["state_year", "state", "year", "all"]), grouping_id().cast("int"))
    return (
        sketches.cube("state", "calendar_year")
        .agg(
            grain.alias("grain"),
            F.sum("roster_rows").alias("roster_rows"),
            hll_sketch_estimate(hll_union_agg("owners")).alias("approx_owners"),
        )
        .select("grain", "state", "calendar_year", "roster_rows", "approx_owners")
        .fillna({"state": "ALL", "calendar_year": 0})
    )


def approx_stake_quantiles(rosters: DataFrame) -> DataFrame:
    """Estimate stake percentiles by date and financial flag, with a rank error of at most 0.01%."""
    quantiles = [percent / 100 for percent in PERCENTILE_POINTS]
    return (
        rosters.where(col("pct").between(0, 100))
        .groupBy("snapshot_date", "is_financial")
        .agg(
            count("*").alias("stake_count"),
            percentile_approx("pct", quantiles).alias("pcts"),
        )
        .select("*", posexplode("pcts").alias("position", "approx_pct"))
        .select(
            "snapshot_date",
            "is_financial",
            get(lit(PERCENTILE_POINTS), "position").alias("percentile_point"),
            "stake_count",
            "approx_pct",
        )
    )


def approx_heavy_owners(
    rosters: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Return the owners with at least ``min_share`` of all roster rows that have an owner id.

    A frequent-items sketch with ``2 / min_share`` counters finds a superset of the heavy hitters,
    and a second pass counts only those candidates. The long tail of owners is never shuffled.
    """
    owners = rosters.select("owner_id").where(col("owner_id").isNotNull())
    candidates = owners.freqItems(["owner_id"], min_share / 2).select(
        explode("owner_id_freqItems").alias("candidate")
    )
    counts = (
        owners.join(broadcast(candidates), col("owner_id") == col("candidate"), "left")
        .groupBy(col("candidate").alias("owner_id"))
        .agg(count("*").alias("approx_rows"))
    )
    return (
        counts.agg(
            collect_list(struct("owner_id", "approx_rows")).alias("owners"),
            F.sum("approx_rows").alias("total_rows"),
        )
        .select(inline("owners"), "total_rows")
        .where(
            isnotnull("owner_id")
            & (col("approx_rows") / col("total_rows") >= min_share)
        )
    )
