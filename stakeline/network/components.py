"""Connected components of members that are linked by belonging to the same group."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from stakeline.network.kernels import merge_edges
from stakeline.runtime.scratch import IterationCheckpoint
from stakeline.runtime.skew import combine_arrow_in_chunks, join_lookup


def with_component(
    members: DataFrame,
    memberships: DataFrame,
    scope: Sequence[str],
    member_col: str,
    group_col: str,
) -> DataFrame:
    """Add a ``component`` column to ``members``: the lowest connected member id within the scope.

    Each group links its members to its lowest id, which takes one edge per member, not per pair.
    Each task first merges its local edges. Large-star and small-star steps (Kiveris et al., 2014)
    then turn every component into a star in a polylogarithmic number of iterations, without adding
    edges. Null groups are ignored.
    """
    valid_memberships = memberships.where(col(group_col).isNotNull())
    group_roots = (
        valid_memberships.groupBy(*scope, group_col)
        .agg(F.min(member_col).alias("low"), count("*").alias("size"))
        .where(col("size") > 1)
    )
    initial_edges = (
        join_lookup(valid_memberships, group_roots, [*scope, group_col])
        .select(*scope, col(member_col).alias("high"), "low")
        .where(col("high") != col("low"))
    )
    merged = combine_arrow_in_chunks(
        initial_edges, scope or ["high"], partial(merge_edges, scope=scope)
    )

    checkpoint = IterationCheckpoint("component-edges")
    edges = checkpoint.advance(merged.distinct())
    while not _is_star_forest(edges, scope):
        edges = checkpoint.advance(_small_star(_large_star(edges, scope), scope))

    roots = edges.withColumnsRenamed({"high": member_col, "low": "component"})
    labelled = join_lookup(members, roots, [*scope, member_col], "left")
    return labelled.withColumn("component", coalesce("component", member_col))


def _lowest_neighbours(
    edges: DataFrame, scope: Sequence[str], node_col: str
) -> DataFrame:
    return edges.groupBy(*scope, col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each node's higher neighbours to its lowest neighbour."""
    return (
        join_lookup(
            edges, _lowest_neighbours(edges, scope, "low"), [*scope, "low"], "left"
        )
        .select(*scope, "high", coalesce("lowest", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest of them."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        join_lookup(edges, _lowest_neighbours(edges, scope, "high"), [*scope, "high"])
        .select(*scope, new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame, scope: Sequence[str]) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    return (
        edges.unpivot(list(scope), ["high", "low"], "end", "node")
        .groupBy(*scope, "node")
        .agg((F.max(col("end") == "high") & (count("*") > 1)).alias("is_inner"))
        .where("is_inner")
        .isEmpty()
    )
