"""Join rosters to agencies while avoiding fan-out from widely shared rosters.

A blank or placeholder enrollment ID can link a third of all owners to a third of all agencies, and
a plain join would produce their Cartesian product. Agencies with the same set of these hot keys
form a *pool*, which stores those rosters once. All other rosters are joined to their agencies as
usual. Analyses aggregate each pool once, then adjust for each member's agency-level rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    isnotnull,
    lit,
    struct,
    xxhash64,
)

from stakeline.operators.calendars import AGENCY_DATE
from stakeline.runtime.scratch import materialize
from stakeline.runtime.skew import join_lookup, salted_join
from stakeline.runtime.small_tables import create_small_dataframe

POOL = ["pool", "snapshot_date"]

# Up to this many agencies per enrollment, replicating the roster is cheaper than pooling it.
MAX_ROSTER_COPIES = 16


@dataclass(frozen=True)
class PooledRosters:
    """Roster rows split into agency-level (``own``) and pool-level (``shared``) rows.

    An agency's rows for a date are its ``own`` rows plus its pool's ``shared`` rows, if any.
    ``members`` maps each pooled agency and date to its ``pool``.
    """

    own: DataFrame
    shared: DataFrame
    members: DataFrame

    @classmethod
    def without_pools(cls, bridged: DataFrame) -> PooledRosters:
        """Wrap rows that already have a ``ccn``. The optimizer prunes all pool operations."""
        spark = bridged.sparkSession
        schema = bridged.withColumnRenamed("ccn", "pool").schema.toNullable()
        members = create_small_dataframe(
            spark, [], "ccn string, snapshot_date date, pool string"
        )
        return cls(bridged, create_small_dataframe(spark, [], schema.toDDL()), members)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> PooledRosters:
        """Apply a row-wise transformation to both ``own`` and ``shared``."""
        return replace(self, own=func(self.own), shared=func(self.shared))

    def identified(self) -> PooledRosters:
        """Keep only rows with a non-null ``owner_id``."""
        return self.transform(lambda df: df.where(isnotnull("owner_id")))

    def per_owner(self, *aggregates: Column) -> PooledRosters:
        """Aggregate to one row per owner and date within each agency and each pool."""
        return replace(
            self,
            own=self.own.groupBy(*AGENCY_DATE, "owner_id").agg(*aggregates),
            shared=self.shared.groupBy(*POOL, "owner_id").agg(*aggregates),
        )

    def own_beside_shared(self) -> DataFrame:
        """Left join each ``own`` row to its ``pool`` and that pool's row for the same owner.

        Call after :meth:`per_owner`. ``shared`` is a struct, null if the owner is not in the pool.
        """
        owner_key = [*POOL, "owner_id"]
        measures = struct(*self.shared.drop(*owner_key).columns).alias("shared")
        with_pool = join_lookup(self.own, self.members, AGENCY_DATE, "left")
        return join_lookup(
            with_pool, self.shared.select(*owner_key, measures), owner_key, "left"
        )

    def members_with_rows(self) -> DataFrame:
        """Return the members whose pool still has rows after any filters."""
        return join_lookup(
            self.members, self.shared.select(*POOL).distinct(), POOL, "left_semi"
        )

    def inherited(self, *aggregates: Column) -> DataFrame:
        """Aggregate each pool's rows and join the result to its members."""
        totals = self.shared.groupBy(*POOL).agg(*aggregates)
        return join_lookup(self.members, totals, POOL).drop("pool")

    def echoes(self) -> DataFrame:
        """Return each member's ``shared`` rows for owners also in its ``own`` rows on any date."""
        owners = join_lookup(
            self.own.select("ccn", "owner_id").distinct(), self.members, ["ccn"]
        )
        return join_lookup(owners, self.shared, [*POOL, "owner_id"]).drop("pool")

    def copied_to(self, agencies: DataFrame) -> PooledRosters:
        """Remove the given agency-date keys from their pools, copying shared rows into ``own``."""
        removed = join_lookup(
            self.members, agencies.select(*AGENCY_DATE), AGENCY_DATE, "left_semi"
        )
        return replace(
            self,
            own=self.own.unionByName(
                join_lookup(self.shared, removed, POOL).drop("pool")
            ),
            members=join_lookup(
                self.members, removed.drop("pool"), AGENCY_DATE, "left_anti"
            ),
        )


def pool_rosters(rosters: DataFrame, links: DataFrame) -> PooledRosters:
    """Join dated roster rows to agencies, pooling those with a hot enrollment key.

    ``links`` has a date, an ``enrollment_id`` and a ``ccn``, and may contain duplicates. The first
    two columns are the join key.
    """
    join_key = links.drop("ccn").columns

    def find_hot_keys(df: DataFrame) -> DataFrame:
        link_counts = df.groupBy(*join_key).count()
        return link_counts.where(col("count") > MAX_ROSTER_COPIES).select(*join_key)

    if find_hot_keys(links).isEmpty():
        return PooledRosters.without_pools(rosters.join(links.distinct(), join_key))

    links = materialize(links.distinct(), "links")
    hot_keys = materialize(find_hot_keys(links), "crowded-enrollments")
    hot_links = links.join(hot_keys, join_key, "left_semi")
    agency_key = links.drop("enrollment_id").columns
    pool_id = set_digest(join_key).alias("pool")
    pools = materialize(hot_links.groupBy(*agency_key).agg(pool_id), "pools")
    pool_links = (
        join_lookup(hot_links, pools, agency_key).select(*join_key, "pool").distinct()
    )
    shared = salted_join(
        materialize(pool_links, "pool-links"), rosters, join_key, "pool"
    )
    members = join_lookup(
        pools.select("ccn", "pool"), shared.select(*POOL).distinct(), ["pool"]
    )
    return PooledRosters(
        own=rosters.join(links.join(hot_keys, join_key, "left_anti"), join_key),
        shared=shared,
        members=materialize(members.select(*AGENCY_DATE, "pool"), "pool-members"),
    )


def set_digest(columns: list[str]) -> Column:
    """Aggregate distinct rows into an order-independent 128-bit hash, without collecting them."""
    hashes = (F.hex(bit_xor(xxhash64(lit(seed), *columns))) for seed in range(2))
    return concat_ws("-", *hashes)
