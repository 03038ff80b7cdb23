"""Community detection by label propagation within the giant component that national owners create.

An owner of n agencies links each pair of them with an edge weight of 1 / (n - 1), as in Newman's
collaboration networks, and up to twice that if it holds stakes in them. A shared officer therefore
gives a strong edge and a national operator a weak one, but no owner is excluded. Labels propagate
through the owners, so agency-to-agency edges are never materialized.

Every agency has its own label, so pools affect only performance, not results. Owners that appear on
the rosters of the same set of pools form a *circle*. A circle's agencies are counted once per
label, and that count is adjusted for the agencies that each of its owners holds directly.

Most owners have few agencies. The edges of these *local* owners are scored with window functions in
a single shuffle. All other owners use aggregations, which are robust to skew from national owners.
Candidate labels are then evaluated only for agencies with more weight toward other labels than
their own, and only the owners of agencies that move are rescored.

Every iteration increases the total intra-community edge weight, which guarantees convergence.
"""

from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from stakeline.operators.calendars import AGENCY_DATE, list_dates
from stakeline.operators.pools import POOL, PooledRosters, set_digest
from stakeline.runtime.scratch import IterationCheckpoint, materialize
from stakeline.runtime.skew import deduplicate_by_key, join_lookup, top_n_per_key

MIN_DENSITY = 0.05
# Maximum number of agencies for a local owner. Like pools, this affects performance, not results.
MAX_LOCAL_PORTFOLIO = 1000

_OWNER = ["snapshot_date", "owner_id"]
_CIRCLE = ["snapshot_date", "circle"]
_COMMUNITY = ["snapshot_date", "label"]
_CANDIDATE_KEYS = ["snapshot_date", "offer"]


@dataclass(frozen=True)
class CommunityGraph:
    """Bipartite graph of multi-agency owners and their labelled agencies.

    ``labelled`` has one row per agency and owner not covered by the agency's pool, plus one row
    with a null owner per pool member. ``pooled_owners`` maps each pool owner to its ``circle``, and
    ``circles`` has one row per circle and pool with totals over the circle's owners.

    :meth:`weighed` adds to each owner row the owner's agency count in that community (``present``),
    its candidate label (``offer``), and the edge weight toward that label (``pull``).
    """

    labelled: DataFrame
    pooled_owners: DataFrame
    circles: DataFrame

    @cached_property
    def members(self) -> DataFrame:
        """The ``pool`` and ``label`` of each agency that is in a pool."""
        return self.labelled.where(isnull("owner_id")).select(
            *AGENCY_DATE, "pool", "label"
        )

    @cached_property
    def circle_presence(self) -> DataFrame:
        """The number of agencies (``present``) in each circle's pools, per community."""
        per_label = self._seats.groupBy(*_CIRCLE, "weight", "label")
        return per_label.agg(F.sum("seats").alias("present"))

    @cached_property
    def presence(self) -> DataFrame:
        """Each non-local owner's agency count (``present``) per community with a direct holding."""
        direct_counts = self._widely_held.groupBy(
            *_OWNER, "circle", "weight", "label"
        ).count()
        inherited = self.circle_presence.drop("weight")
        return join_lookup(
            direct_counts, inherited, [*_CIRCLE, "label"], "left"
        ).withColumn("present", col("count") + coalesce("present", lit(0)))

    def weighed(self) -> DataFrame:
        """Return ``labelled`` with ``present``, ``offer`` and ``pull`` for the current labels."""
        owner_window = Window.partitionBy(*_OWNER)
        label_window = Window.partitionBy(*_OWNER, "label")
        most_common = F.min(struct((-col("present")).alias("rarity"), "label"))
        local_edges = (
            self.labelled.where("is_local")
            .repartition(*_OWNER)
            .withColumn("present", count("*").over(label_window))
            .withColumn("top", most_common.over(owner_window))
            .withColumns(
                {
                    "offer": col("top.label"),
                    "pull": _total_edge_weight(-col("top.rarity")),
                }
            )
            .drop("top")
        )
        label_counts = self.presence.select(*_OWNER, "label", "present")
        with_counts = join_lookup(self._widely_held, label_counts, [*_OWNER, "label"])
        nonlocal_edges = join_lookup(
            with_counts, _most_common_owner_labels(self).drop("circle"), _OWNER
        )
        return local_edges.unionByName(nonlocal_edges).unionByName(
            self.members, allowMissingColumns=True
        )

    def direct_holds(self) -> DataFrame:
        """Return each direct edge with ``hold``, its weight toward the agency's own community."""
        return self._direct.withColumn("hold", _total_edge_weight(col("present") - 1))

    def pool_holds(self) -> DataFrame:
        """Return each pool member with ``hold`` and ``reach`` summed over its pool's owners."""
        circle_label_keys = [*_CIRCLE, "label"]
        inherited = self.circle_presence.withColumn(
            "hold", _total_edge_weight(col("present") - 1)
        )
        direct_counts = self.presence.where(isnotnull("circle"))
        circle_weights = (
            inherited.select(*circle_label_keys, "hold")
            .union(
                direct_counts.select(
                    *circle_label_keys, _total_edge_weight(col("count"))
                )
            )
            .groupBy(*circle_label_keys)
            .agg(*_sums("hold"))
        )
        by_pool_label = join_lookup(
            self._seats, circle_weights, circle_label_keys
        ).groupBy(*POOL, "label")
        return join_lookup(
            self.members, by_pool_label.agg(*_sums("hold", "reach")), [*POOL, "label"]
        )

    @cached_property
    def _direct(self) -> DataFrame:
        return self.labelled.where(isnotnull("owner_id"))

    @cached_property
    def _widely_held(self) -> DataFrame:
        return self._direct.where(~col("is_local"))

    @cached_property
    def _seats(self) -> DataFrame:
        member_counts = self.members.groupBy(*POOL, "label").agg(
            count("*").alias("seats")
        )
        return join_lookup(member_counts, self.circles, POOL)


def ownership_communities(
    pooled: PooledRosters, min_density: float = MIN_DENSITY
) -> DataFrame:
    """Assign every agency on every roster date to one community, possibly a singleton.

    An agency's score in a community is its total edge weight to the members, minus ``min_density``
    per member. It moves to a candidate community if both weight and score improve and the score is
    non-negative, until no agency has such a move. Lower the density for larger, sparser groups.

    ``community_id`` is the lowest member CCN, ``anchor_owner_id`` is the shared owner of the most
    members, and ``cohesion`` is the fraction of the agency's edge weight inside the community, or
    null if it shares no owner with any agency.
    """
    agencies, ties = _init_singleton_communities(pooled)
    label_checkpoint = IterationCheckpoint("community-labels")
    move_checkpoint = IterationCheckpoint("community-offers")
    ties = replace(ties, labelled=label_checkpoint.advance(ties.weighed()))
    moves = move_checkpoint.advance_by(partial(_select_next_moves, ties, min_density))
    while active_dates := list_dates(moves):
        ties = replace(
            ties,
            labelled=label_checkpoint.advance_by(partial(_apply_moves, ties, moves)),
        )
        active_edges = ties.labelled.where(col("snapshot_date").isin(*active_dates))
        active_graph = replace(ties, labelled=active_edges)
        moves = move_checkpoint.advance_by(
            partial(_select_next_moves, active_graph, min_density)
        )
    return _describe(agencies, ties)


def better_offers(ties: CommunityGraph, min_density: float) -> DataFrame:
    """Return each agency's best candidate label (``offer``) and ``gain``, if it strictly improves.

    Each owner proposes the most common label among its agencies. The graph must already be scored
    with :meth:`CommunityGraph.weighed`.
    """
    direct_candidates = materialize(
        _score_direct_candidates(ties, min_density), "community-bids"
    )
    circle_candidates = (
        _most_common_owner_labels(ties)
        .where(isnotnull("circle"))
        .groupBy(*_CIRCLE, "offer")
    )
    pool_candidates = (
        join_lookup(circle_candidates.agg(*_sums("pull")), ties.circles, _CIRCLE)
        .groupBy(*POOL, "offer")
        .agg(*_sums("pull"))
    )
    sizes = materialize(
        _community_sizes(ties, direct_candidates, pool_candidates), "community-sizes"
    )
    candidate_sizes = sizes.withColumnRenamed("label", "offer")
    direct_candidates, pool_candidates = (
        join_lookup(df, candidate_sizes, _CANDIDATE_KEYS)
        for df in (direct_candidates, pool_candidates)
    )
    score = col("pull") - min_density * col("members")

    # Leave one digit of precision unused so Spark adds the decimals without rounding.
    direct_weight, pool_weight = (
        coalesce(name, lit(0)).cast("decimal(37, 12)") for name in ("pull", "more")
    )
    pool_contributions = pool_candidates.select(
        *POOL, "offer", col("pull").alias("more")
    )
    direct_candidates = join_lookup(
        direct_candidates, pool_contributions, [*POOL, "offer"], "left"
    )
    # A candidate with no direct-owner weight can win only if it is the pool's best apart from the
    # agency's current label, so the top two per pool are enough.
    top_candidates = top_n_per_key(
        pool_candidates, POOL, [score.desc(), "offer"], 2, "place"
    ).drop("place")

    is_eligible = (col("offer") != col("label")) & (score >= 0)
    sort_key = struct((-score).alias("deficit"), "offer", "pull")
    best_candidates = (
        direct_candidates.withColumn("pull", direct_weight + pool_weight)
        .unionByName(
            join_lookup(ties.members, top_candidates, POOL), allowMissingColumns=True
        )
        .unionByName(ties.pool_holds(), allowMissingColumns=True)
        .groupBy(*AGENCY_DATE, "label")
        .agg(F.min(when(is_eligible, sort_key)).alias("best"), *_sums("hold"))
        .withColumn("gain", col("best.pull") - col("hold"))
        .where(col("gain") > 0)
    )
    current_score = col("hold") - min_density * (col("members") - 1)
    return (
        join_lookup(best_candidates, sizes, _COMMUNITY)
        .where(-col("best.deficit") > current_score)
        .select(*AGENCY_DATE, "label", "best.offer", "gain")
    )


def _select_next_moves(ties: CommunityGraph, min_density: float) -> DataFrame:
    return _drop_conflicting_moves(
        materialize(better_offers(ties, min_density), "better-offers")
    )


def _apply_moves(ties: CommunityGraph, moves: DataFrame) -> DataFrame:
    """Relabel moved agencies and rescore edges, skipping unpooled owners with no moved agency."""
    moved_edges = join_lookup(
        ties.labelled.where(isnotnull("owner_id")), moves, AGENCY_DATE, "left_semi"
    )
    affected_owners = materialize(
        moved_edges.select(*_OWNER).distinct(), "stirred-owners"
    )
    is_pooled = isnull("owner_id") | isnotnull("circle")
    unpooled, pooled = (
        ties.labelled.where(condition) for condition in (~is_pooled, is_pooled)
    )
    stale = join_lookup(unpooled, affected_owners, _OWNER, "left_semi").unionByName(
        pooled
    )
    relabelled = join_lookup(
        stale.drop("present", "offer", "pull"), moves, AGENCY_DATE, "left"
    )
    relabelled = relabelled.withColumn("label", coalesce("offer", "label")).drop(
        "offer"
    )
    rescored = replace(ties, labelled=materialize(relabelled, "moved-ties")).weighed()
    return rescored.unionByName(
        join_lookup(unpooled, affected_owners, _OWNER, "left_anti")
    )


def _score_direct_candidates(ties: CommunityGraph, min_density: float) -> DataFrame:
    """Sum direct owners' ``pull`` and ``hold`` per candidate label for agencies that could improve.

    An agency outside a pool is pruned unless its total weight toward other labels exceeds the
    weight toward its own and is at least ``min_density``, the penalty for one member.
    """
    edges = ties.direct_holds()
    external_weight = F.sum(when(col("offer") != col("label"), col("pull")))
    has_enough_weight = (external_weight > F.sum("hold")) & (
        external_weight.cast("double") >= min_density
    )
    may_gain = has_enough_weight | (count("pool") > 0)
    active_agencies = (
        edges.groupBy(*AGENCY_DATE).agg(may_gain.alias("may_gain")).where("may_gain")
    )
    # Materialize so Spark knows the size and, when it is small, avoids shuffling the edges.
    active_agencies = materialize(
        active_agencies.select(*AGENCY_DATE), "restless-agencies"
    )
    return (
        join_lookup(edges, active_agencies, AGENCY_DATE, "left_semi")
        .groupBy(*AGENCY_DATE, "pool", "label", "offer")
        .agg(*_sums("pull", "hold"))
    )


def _community_sizes(
    ties: CommunityGraph, direct_candidates: DataFrame, pool_candidates: DataFrame
) -> DataFrame:
    """Count the ``members`` of each community that is the source or target of a candidate move."""
    labels = (
        direct_candidates.select(
            "snapshot_date", explode(array("label", "offer")).alias("label")
        )
        .union(ties.members.select(*_COMMUNITY))
        .union(pool_candidates.select(*_CANDIDATE_KEYS))
    )
    member_rows = join_lookup(ties.labelled, labels.distinct(), _COMMUNITY, "left_semi")
    return member_rows.groupBy(*_COMMUNITY).agg(count_distinct("ccn").alias("members"))


def _most_common_owner_labels(ties: CommunityGraph) -> DataFrame:
    """Return each non-local owner's most common label (``offer``) and its weight (``pull``).

    This is either the label of a directly held agency or the most common in the owner's circle.
    """
    order = [desc("present"), "label"]
    circle_labels = deduplicate_by_key(
        ties.circle_presence.drop("weight"), _CIRCLE, order
    )
    inherited = join_lookup(ties.pooled_owners.drop("reach"), circle_labels, _CIRCLE)
    return deduplicate_by_key(
        ties.presence.drop("count").unionByName(inherited), _OWNER, order
    ).select(
        *_OWNER,
        "circle",
        col("label").alias("offer"),
        _total_edge_weight(col("present")).alias("pull"),
    )


def _drop_conflicting_moves(moves: DataFrame) -> DataFrame:
    """Keep moves that can be applied together, so no community both loses and gains members.

    Neighbours moving simultaneously could swap labels forever. To prevent this, members may leave a
    community only if their total gain exceeds that of the agencies that would join it. At least one
    move always remains, because gains cannot strictly increase all the way around a cycle.
    """
    gain = col("gain")
    tiebreaker = xxhash64("label") > xxhash64("offer")
    outgoing = moves.select(*_COMMUNITY, gain, tiebreaker.alias("descends"))
    source_communities = (
        outgoing.union(moves.select("snapshot_date", "offer", -gain, lit(False)))
        .groupBy(*_COMMUNITY)
        .agg(
            ((F.sum(gain) > 0) | ((F.sum(gain) == 0) & F.max("descends"))).alias(
                "sends"
            )
        )
        .where("sends")
    )
    moves = join_lookup(moves, source_communities, _COMMUNITY, "left_semi")
    blocked_targets = source_communities.withColumnRenamed("label", "offer")
    moves = join_lookup(moves, blocked_targets, _CANDIDATE_KEYS, "left_anti")
    return moves.select(*AGENCY_DATE, "offer")


def _init_singleton_communities(
    pooled: PooledRosters,
) -> tuple[DataFrame, CommunityGraph]:
    """Return all agencies and the initial graph, with each agency in its own community.

    An owner's ``reach`` is the total edge weight it adds from one of its agencies to all others.
    """
    stake = when(col("pct").between(0, 100), col("pct") / 100).otherwise(0)
    is_financial = F.max("is_financial").alias("is_financial")
    owners = pooled.per_owner(
        F.max(stake).cast("decimal(7, 6)").alias("stake"), is_financial
    )
    inherited = owners.inherited(is_financial)
    holdings = owners.own_beside_shared().unionByName(
        inherited, allowMissingColumns=True
    )
    holdings = materialize(holdings, "holdings")
    direct_holdings = holdings.where(isnotnull("owner_id"))
    shared_holdings = owners.identified().shared

    # An owner linked to an agency both directly and via its pool counts once, at the larger stake.
    is_direct_only = isnull("shared")
    excess_stake = greatest(col("stake") - coalesce("shared.stake", lit(0)), lit(0))
    with_pool_sizes = join_lookup(
        shared_holdings, owners.members.groupBy(*POOL).count(), POOL
    )
    portfolio_size = col("portfolio")
    weight = try_divide(
        1 + col("stakes").cast("double") / portfolio_size, portfolio_size - 1
    )
    # Decimal weights sum exactly, so tied candidates stay tied under any partitioning.
    weights = (
        direct_holdings.select(
            *_OWNER,
            is_direct_only.cast("long").alias("portfolio"),
            excess_stake.alias("stakes"),
        )
        .union(with_pool_sizes.select(*_OWNER, "count", col("count") * col("stake")))
        .groupBy(*_OWNER)
        .agg(*_sums("portfolio", "stakes"))
        .where(portfolio_size > 1)
        .withColumn("weight", weight.cast("decimal(13, 12)"))
        .select(
            *_OWNER,
            "weight",
            _total_edge_weight(portfolio_size - 1).alias("reach"),
            portfolio_size,
        )
    )

    # Materializing an empty table would stop the optimizer from pruning the steps that read it.
    maybe_materialize = (lambda df, _: df) if pooled.members.isEmpty() else materialize
    owner_circles = shared_holdings.groupBy(*_OWNER).agg(
        set_digest(["pool"]).alias("circle")
    )
    pooled_owners = maybe_materialize(
        join_lookup(owner_circles, weights.drop("portfolio"), _OWNER), "pooled-owners"
    )
    totals = pooled_owners.groupBy(*_CIRCLE).agg(
        F.min("owner_id").alias("owner_id"), *_sums("weight", "reach")
    )
    circles = maybe_materialize(
        join_lookup(shared_holdings.select(*POOL, "owner_id"), totals, _OWNER),
        "circles",
    )

    direct_edges = join_lookup(
        direct_holdings.where(is_direct_only).select(*AGENCY_DATE, "pool", "owner_id"),
        weights,
        _OWNER,
    )
    labelled = (
        join_lookup(
            direct_edges, pooled_owners.select(*_OWNER, "circle"), _OWNER, "left"
        )
        .withColumn(
            "is_local", isnull("circle") & (portfolio_size <= MAX_LOCAL_PORTFOLIO)
        )
        .drop("portfolio")
        .unionByName(owners.members, allowMissingColumns=True)
        .withColumn("label", col("ccn"))
    )
    labelled = materialize(labelled, "ties")
    return holdings.groupBy(*AGENCY_DATE).agg(is_financial), CommunityGraph(
        labelled, pooled_owners, circles
    )


def _total_edge_weight(agencies: Column) -> Column:
    """Multiply ``weight`` by an agency count.

    The count is cast to int because with a long, Spark would round the product for a circle.
    """
    return col("weight") * agencies.cast("int")


def _sums(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _describe(agencies: DataFrame, ties: CommunityGraph) -> DataFrame:
    internal_weight, total_weight = (
        F.sum(name).cast("double") for name in ("hold", "reach")
    )
    cohesion = (
        ties.direct_holds()
        .unionByName(ties.pool_holds(), allowMissingColumns=True)
        .groupBy(*AGENCY_DATE, "label")
        .agg(try_divide(internal_weight, total_weight).alias("cohesion"))
    )
    members = join_lookup(agencies, cohesion, AGENCY_DATE, "left")
    members = materialize(
        members.withColumn("label", coalesce("label", "ccn")), "communities"
    )
    # Among a circle's owners that hold no member directly, only the lowest id can be the anchor.
    min_owner_ids = ties.circles.select(*_CIRCLE, "owner_id").distinct()
    count_cols = [*_OWNER, "label", "present"]
    inherited = join_lookup(ties.circle_presence, min_owner_ids, _CIRCLE)
    label_counts = (
        ties.direct_holds().select(*count_cols).union(inherited.select(*count_cols))
    )
    anchors = deduplicate_by_key(
        label_counts.where(col("present") > 1),
        _COMMUNITY,
        [desc("present"), "owner_id"],
    )
    communities = (
        members.groupBy(*_COMMUNITY)
        .agg(
            F.min("ccn").alias("community_id"),
            count("*").alias("community_size"),
            count_if("is_financial").alias("financial_agencies"),
        )
        .join(anchors, _COMMUNITY, "left")
    )
    return join_lookup(members, communities, _COMMUNITY).select(
        "snapshot_date",
        "ccn",
        "community_id",
        "community_size",
        "financial_agencies",
        col("owner_id").alias("anchor_owner_id"),
        coalesce("present", lit(0)).alias("anchor_agencies"),
        "cohesion",
    )
