"""Find chains of agencies that share owners, and resolve owners that appear under multiple ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    min_by,
    struct,
    when,
)

from stakeline.functions.text import name_key
from stakeline.network.components import with_component
from stakeline.operators.calendars import AGENCY_DATE, agency_history, with_waves
from stakeline.operators.linkage import pooled_owners
from stakeline.operators.pools import POOL
from stakeline.runtime.scratch import materialize
from stakeline.runtime.skew import join_lookup

_CHAIN = ["snapshot_date", "chain_id"]


def connecting_rows(rosters: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Return a reduced set of bridged rows that preserves agency connectivity and financial flags.

    Only the pool member with the lowest CCN gets the pool's shared rows. The others get one row
    with an owner id and name taken from those rows, which links them to that agency.
    """
    pooled = pooled_owners(rosters, enrollments)
    representatives = pooled.members.groupBy(*POOL).agg(F.min("ccn").alias("ccn"))
    pool_links = pooled.inherited(
        F.min("owner_id").alias("owner_id"),
        min_by("owner_name", name_key("owner_name")).alias("owner_name"),
        F.max("is_financial").alias("is_financial"),
    )
    owner_rows = pooled.own.unionByName(
        join_lookup(pooled.shared, representatives, POOL).drop("pool")
    )
    return owner_rows.select(*pool_links.columns).union(pool_links)


def chain_members(bridged: DataFrame) -> DataFrame:
    """Assign each agency a ``chain_id`` per date: the lowest CCN reachable through owner ids."""
    holdings = materialize(
        bridged.groupBy(*AGENCY_DATE, "owner_id").agg(
            F.max("is_financial").alias("is_financial")
        ),
        "holdings",
    )
    agencies = holdings.groupBy(*AGENCY_DATE).agg(
        F.max("is_financial").alias("is_financial")
    )
    labelled = with_component(agencies, holdings, ["snapshot_date"], "ccn", "owner_id")
    return materialize(labelled.withColumnRenamed("component", "chain_id"), "chains")


def owner_chains(members: DataFrame) -> DataFrame:
    """Add each chain's size and count of financially owned agencies to :func:`chain_members`."""
    chains = members.groupBy(*_CHAIN).agg(
        count("*").alias("chain_size"),
        count_if("is_financial").alias("financial_agencies"),
    )
    return join_lookup(
        members.select("snapshot_date", "ccn", "chain_id"), chains, _CHAIN
    )


def chain_growth(members: DataFrame) -> DataFrame:
    """Count each chain's retained, absorbed and new agencies since the previous roster date.

    The previous chain that contributes the most agencies is the predecessor. Agencies from other
    chains count as absorbed.
    """
    history_window = agency_history()
    was_present = lag("snapshot_date").over(history_window) == col("previous_date")
    source_id = col("source_id")
    agency_count = col("count")
    existing_count = when(source_id.isNotNull(), agency_count).otherwise(0)
    return (
        with_waves(members)
        .withColumn(
            "source_id", when(was_present, lag("chain_id").over(history_window))
        )
        .where(col("previous_date").isNotNull())
        .groupBy(*_CHAIN, source_id)
        .count()
        .groupBy(*_CHAIN)
        .agg(
            F.sum(agency_count).alias("chain_size"),
            count(source_id).alias("source_chains"),
            min_by(
                source_id, when(source_id.isNotNull(), struct(-agency_count, source_id))
            ).alias("predecessor_id"),
            F.max(existing_count).alias("kept_agencies"),
            (F.sum(existing_count) - F.max(existing_count)).alias("absorbed_agencies"),
            F.sum(agency_count - existing_count).alias("new_agencies"),
        )
        .where(col("chain_size") > 1)
    )


def chains_by_owner_name(bridged: DataFrame) -> DataFrame:
    """Build chains by normalized owner name and flag whether they match the id-based chains.

    Both clusterings run as scopes of one connected components search, so they share its iterations.
    """
    links = bridged.select(
        *AGENCY_DATE, "owner_id", name_key("owner_name").alias("name")
    )
    memberships = materialize(
        links.distinct().unpivot(AGENCY_DATE, ["owner_id", "name"], "basis", "link"),
        "memberships",
    )
    scope = ["snapshot_date", "basis"]
    agencies = memberships.select(*scope, "ccn").distinct()
    assignments = materialize(
        with_component(agencies, memberships, scope, "ccn", "link")
        .groupBy("snapshot_date", "ccn")
        .pivot("basis", ["name", "owner_id"])
        .agg(F.max("component"))
        .withColumnsRenamed({"name": "name_chain_id", "owner_id": "chain_id"}),
        "chains",
    )
    name_chain_keys = ["snapshot_date", "name_chain_id"]
    overlaps = assignments.groupBy(*name_chain_keys, "chain_id").agg(
        count("*").alias("shared")
    )
    id_chains = assignments.groupBy(*_CHAIN).agg(count("*").alias("chain_size"))
    is_same_chain = (count("*") == 1) & (F.max("shared") == F.max("chain_size"))
    name_chains = (
        join_lookup(overlaps, id_chains, _CHAIN)
        .groupBy(*name_chain_keys)
        .agg(
            F.sum("shared").alias("name_chain_size"),
            count("*").alias("id_chains"),
            is_same_chain.alias("same_as_id_chain"),
        )
    )
    return join_lookup(assignments.drop("chain_id"), name_chains, name_chain_keys)


def owner_identities(rosters: DataFrame) -> DataFrame:
    """Group the owner ids that are connected by shared normalized names, across all dates."""
    names = materialize(
        rosters.where(col("owner_id").isNotNull())
        .select("owner_id", "owner_name")
        .distinct()
        .select("owner_id", name_key("owner_name").alias("name_key")),
        "owner-names",
    )
    labelled = with_component(
        names, names, [], "owner_id", "name_key"
    ).withColumnRenamed("component", "identity_id")
    identities = labelled.groupBy("identity_id").agg(
        count_distinct("owner_id").alias("id_count"),
        count_distinct("name_key").alias("name_count"),
    )
    owners = labelled.select("owner_id", "identity_id").distinct()
    return join_lookup(owners, identities, ["identity_id"])
