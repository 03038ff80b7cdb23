"""Link owners to agencies.

Rosters reference only an enrollment, so the enrollment snapshot is the bridge table to agencies.
Names differ too much between the two systems to be join keys. All inputs must be conformed.
"""

import datetime as dt
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    broadcast,
    col,
    count,
    count_if,
    explode,
    isnull,
    when,
)

from stakeline.operators.calendars import AGENCY_DATE, date_set
from stakeline.operators.pools import PooledRosters, pool_rosters
from stakeline.runtime.skew import join_lookup, salted_join
from stakeline.runtime.small_tables import create_small_dataframe

LINK = ["bridge_date", "enrollment_id"]
ROSTER = ["snapshot_date", "enrollment_id"]
OWNERSHIP_MEASURES = [
    "owner_count",
    "financial_owner_count",
    "any_financial_owner",
    "max_owner_pct",
]


def pair_snapshots(
    rosters: DataFrame, enrollments: DataFrame, as_of: bool = False
) -> DataFrame:
    """Map each roster date to a ``bridge_date``, or null if no enrollment snapshot qualifies.

    A roster with no same-date enrollment snapshot falls back to the latest one, even if it is
    newer. ``as_of`` uses the latest one on or before the roster date, so history stays stable.
    """
    date = col("snapshot_date")
    dates = rosters.select(date.alias("roster")).unionByName(
        enrollments.select(date.alias("bridge")), allowMissingColumns=True
    )
    if as_of:
        bridge_date = array_max(
            F.filter("bridges", lambda candidate: candidate <= date)
        )
    else:
        has_exact_match = array_contains("bridges", date)
        bridge_date = when(has_exact_match, date).otherwise(array_max("bridges"))
    return (
        dates.agg(
            date_set("roster").alias("rosters"), date_set("bridge").alias("bridges")
        )
        .select(explode("rosters").alias("snapshot_date"), "bridges")
        .select(date, bridge_date.alias("bridge_date"))
    )


def pair_dates(
    rosters: Iterable[dt.date], bridges: Collection[dt.date]
) -> dict[dt.date, dt.date]:
    """Pair dates like :func:`pair_snapshots`, on the driver, so incremental jobs can plan scans."""
    return {
        date: date if date in bridges else max(bridges) for date in rosters if bridges
    }


def paired_enrollments(
    enrollments: DataFrame, pairing: Mapping[dt.date, dt.date]
) -> DataFrame:
    """Join enrollment rows with a non-null ``ccn`` to their :func:`pair_dates` roster dates."""
    schema = "snapshot_date date, bridge_date date"
    dates = create_small_dataframe(enrollments.sparkSession, pairing.items(), schema)
    return (
        enrollments.withColumnRenamed("snapshot_date", "bridge_date")
        .where(col("bridge_date").isin(*pairing.values()) & col("ccn").isNotNull())
        .join(broadcast(dates), "bridge_date")
    )


def bridge_rows(enrollments: DataFrame) -> DataFrame:
    """Return enrollment-to-agency links by ``bridge_date``. Drops null keys, keeps duplicates."""
    links = enrollments.select(
        col("snapshot_date").alias("bridge_date"), "enrollment_id", "ccn"
    )
    return links.where("enrollment_id IS NOT NULL AND ccn IS NOT NULL")


def distinct_bridge(enrollments: DataFrame) -> DataFrame:
    """Deduplicate enrollment-to-agency links so that duplicate rows do not fan out in joins."""
    return bridge_rows(enrollments).distinct()


def link_multiplicity(links: DataFrame) -> DataFrame:
    """Add each link's cardinality: agencies per enrollment and enrollments per agency."""
    agency_key = ["bridge_date", "ccn"]
    agency_counts = links.groupBy(*LINK).agg(count("*").alias("agencies_of_enrollment"))
    enrollment_counts = links.groupBy(*agency_key).agg(
        count("*").alias("enrollments_of_agency")
    )
    return join_lookup(
        join_lookup(links, agency_counts, LINK), enrollment_counts, agency_key
    )


def link_rosters(rosters: DataFrame, pairing: DataFrame, links: DataFrame) -> DataFrame:
    """Join one row per roster to every agency linked to its enrollment on the paired date.

    All dates are linked in one join. The links grow with the data, so they get no broadcast hint.
    """
    return rosters.join(broadcast(pairing), "snapshot_date").join(links, LINK)


def bridge_owners(
    rosters: DataFrame, enrollments: DataFrame, as_of: bool = False
) -> DataFrame:
    """Add ``ccn`` and ``bridge_date`` to roster rows. Unmatched rows are dropped."""
    paired = rosters.join(
        broadcast(pair_snapshots(rosters, enrollments, as_of)), "snapshot_date"
    )
    return salted_join(distinct_bridge(enrollments), paired, LINK, "ccn")


def pooled_owners(rosters: DataFrame, enrollments: DataFrame) -> PooledRosters:
    """Return the :func:`bridge_owners` rows, with widely shared rosters stored once per pool."""
    paired = rosters.join(
        broadcast(pair_snapshots(rosters, enrollments)), "snapshot_date"
    )
    return pool_rosters(paired, bridge_rows(enrollments))


def roster_links(rosters: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Return the distinct enrollment-to-agency links for each roster date.

    These let a job pre-aggregate rosters before joining them to agencies.
    """
    pairing = broadcast(pair_snapshots(rosters, enrollments))
    return (
        distinct_bridge(enrollments).join(pairing, "bridge_date").select(*ROSTER, "ccn")
    )


def ownership_status(rosters: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Compute ``any_financial_owner`` for each agency and date that has a roster.

    Owners are not counted, so each roster is pre-aggregated to one row before the first shuffle.
    """
    roster_flags = rosters.groupBy(*ROSTER).agg(
        F.max("is_financial").alias("is_financial")
    )
    return (
        link_rosters(
            roster_flags, pair_snapshots(rosters, enrollments), bridge_rows(enrollments)
        )
        .groupBy(*AGENCY_DATE)
        .agg(F.max("is_financial").alias("any_financial_owner"))
    )


def ownership_features(
    rosters: DataFrame, enrollments: DataFrame, as_of: bool = False
) -> DataFrame:
    """Compute ownership measures per agency and roster date, plus ``bridge_date`` if ``as_of``."""
    pairing = pair_snapshots(rosters, enrollments, as_of)
    paired = rosters.join(broadcast(pairing), "snapshot_date")
    keys = [*AGENCY_DATE, "bridge_date"] if as_of else AGENCY_DATE
    return agency_ownership(as_owner_totals(paired), bridge_rows(enrollments), keys)


def agency_ownership(
    totals: DataFrame, links: DataFrame, keys: Sequence[str] = tuple(AGENCY_DATE)
) -> DataFrame:
    """Compute each agency's :func:`ownership_rollup` from the owner totals of its enrollments.

    ``links`` has ``ccn`` and the enrollment key columns of ``totals``. Both may contain duplicates.
    """
    flagged_rows = F.sum("financial_rows").alias("financial_rows")
    pct = F.max("pct").alias("pct")
    date_aggs = [F.max(key).alias(key) for key in keys if key not in AGENCY_DATE]
    owners = pool_rosters(totals, links).per_owner(flagged_rows, pct, *date_aggs)
    not_in_pool = isnull("shared").cast("bigint").alias("owners")
    return (
        owners.own_beside_shared()
        .select(*keys, not_in_pool, "financial_rows", "pct")
        .unionByName(
            owners.inherited(count("*").alias("owners"), flagged_rows, pct, *date_aggs)
        )
        .groupBy(*keys)
        .agg(F.sum("owners").alias("owner_count"), *_stake_measures())
    )


def ownership_rollup(
    bridged: DataFrame, keys: Sequence[str] = tuple(AGENCY_DATE)
) -> DataFrame:
    """Aggregate ownership measures per agency and date.

    ``owner_count`` counts distinct IDs, with all null IDs counted as one additional owner.
    ``financial_owner_count`` counts flagged rows, so an owner with two roles counts twice.
    """
    totals = owner_totals(bridged, keys)
    return totals.groupBy(*keys).agg(
        count("*").alias("owner_count"), *_stake_measures()
    )


def owner_totals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the flagged row count and maximum stake per owner.

    These are the mergeable partial aggregates for :func:`ownership_rollup`.
    """
    return df.groupBy(*keys, "owner_id").agg(
        count_if("is_financial").alias("financial_rows"), F.max("pct").alias("pct")
    )


def as_owner_totals(df: DataFrame) -> DataFrame:
    """Convert each roster row to a single-row :func:`owner_totals` aggregate, without a shuffle."""
    return df.withColumn("financial_rows", col("is_financial").cast("bigint"))


def merge_owner_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge :func:`owner_totals` computed over disjoint sets of rows."""
    return totals.groupBy(*keys, "owner_id").agg(
        F.sum("financial_rows").alias("financial_rows"), F.max("pct").alias("pct")
    )


def _stake_measures() -> list[Column]:
    return [
        F.sum("financial_rows").alias("financial_owner_count"),
        (F.sum("financial_rows") > 0).alias("any_financial_owner"),
        F.max("pct").alias("max_owner_pct"),
    ]
