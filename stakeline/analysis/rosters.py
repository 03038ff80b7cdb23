"""Agency ownership metrics and ownership changes between consecutive roster snapshots.

The data can be heavily skewed by a national owner or an agency with a very large roster. Windows
and arrays therefore span only the dates of one agency, never an owner's agencies or a full roster.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_min,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    md5,
    min_by,
    nullif,
    posexplode,
    sort_array,
    struct,
    to_json,
    try_divide,
    unix_date,
    upper,
    when,
)

from stakeline.functions.evaluation import evaluate_once
from stakeline.functions.text import category_label, name_key, strip
from stakeline.functions.values import parse_date
from stakeline.operators.calendars import AGENCY_DATE, agency_history, date_set
from stakeline.operators.linkage import ROSTER
from stakeline.operators.pools import POOL, PooledRosters
from stakeline.runtime.scratch import materialize
from stakeline.runtime.skew import deduplicate_by_key, join_lookup, top_n_per_key

TOP_ACQUIRERS = 10

_PREVIOUS_POOL_KEY = ["pool_before", "date_before"]
_POOL_TRANSITION_KEY = [*POOL, *_PREVIOUS_POOL_KEY]


def holdings(linked_rosters: DataFrame) -> DataFrame:
    """Aggregate roles and enrollments to one row per agency, date and non-null owner id.

    ``majority_pct`` is the owner's largest stake in the range (50, 100], or null if there is none.
    """
    identified = linked_rosters.where(col("owner_id").isNotNull())
    return identified.groupBy(*AGENCY_DATE, "owner_id").agg(*_stake_aggregations())


def stays(linked_rosters: DataFrame) -> DataFrame:
    """Return tenures: the ``dates`` and ``financial_dates`` per agency and non-null owner id."""
    financial_date = when(col("is_financial"), col("snapshot_date"))
    return (
        linked_rosters.where(col("owner_id").isNotNull())
        .groupBy("ccn", "owner_id")
        .agg(
            date_set().alias("dates"), date_set(financial_date).alias("financial_dates")
        )
    )


def add_run_start_dates(
    tenures: DataFrame, extra_rosters: DataFrame | None = None
) -> DataFrame:
    """Add the agency's ``roster_dates`` and the start date of each consecutive run (``arrivals``).

    An agency's roster dates are the union of its dates in ``tenures`` and ``extra_rosters``.
    """
    materialized = materialize(tenures, "stays")
    rosters = materialized.select("ccn", "dates").distinct()
    rosters = rosters.select("ccn", explode("dates").alias("snapshot_date"))
    if extra_rosters is not None:
        rosters = rosters.union(extra_rosters.select(*AGENCY_DATE))
    agency_dates = rosters.groupBy("ccn").agg(date_set().alias("roster_dates"))

    def is_run_start(date: Column, index: Column) -> Column:
        was_present = array_contains("dates", get("roster_dates", index - 1))
        return array_contains("dates", date) & ((index == 0) | ~was_present)

    run_starts = F.filter("roster_dates", is_run_start)
    return join_lookup(materialized, agency_dates, ["ccn"]).withColumn(
        "arrivals", run_starts
    )


def get_majority_owners(rosters: DataFrame, links: DataFrame) -> DataFrame:
    """Return the majority owner and its ``pct`` for each agency and date that has one.

    Only a roster's top owner can be an agency's top owner, so other rows are dropped before joining.
    """
    stake_order = [desc("pct"), "owner_id"]
    majorities = (
        rosters.where(_is_majority()).select(*ROSTER, "owner_id", "pct").dropna()
    )
    top_owners = join_lookup(
        links, deduplicate_by_key(majorities, ROSTER, stake_order), ROSTER
    )
    return deduplicate_by_key(
        top_owners.drop("enrollment_id"), AGENCY_DATE, stake_order
    )


def owner_churn(pooled: PooledRosters) -> DataFrame:
    """Count the owners who joined, left and stayed since each agency's previous roster.

    Grouping owners by the date they were previously seen identifies retained owners without a
    roster self-join. Shared owners are counted once per distinct pool transition.
    """
    identified = pooled.identified()
    is_financial = array_contains("financial_dates", col("snapshot_date"))
    own_counts = (
        _build_weighted_tenures(identified)
        .select("*", posexplode("dates").alias("place", "snapshot_date"))
        .groupBy(*AGENCY_DATE, get("dates", col("place") - 1).alias("last_seen"))
        .agg(
            F.sum("weight").alias("owners"),
            F.sum(col("weight") * is_financial.cast("int")).alias("financial"),
        )
    )
    transitions = _add_previous_pool(identified.members_with_rows())
    last_seen = when(col("was_shared"), col("date_before")).alias("last_seen")
    shared_counts = (
        _join_shared_owners(
            identified, transitions.select(*_POOL_TRANSITION_KEY).distinct()
        )
        .groupBy(*_POOL_TRANSITION_KEY, last_seen)
        .agg(count("*").alias("owners"), count_if("is_financial").alias("financial"))
    )

    window = Window.partitionBy("ccn").orderBy(unix_date("snapshot_date"))
    previous_date = F.max("snapshot_date").over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_retained = col("last_seen").eqNullSafe(col("previous_date"))
    roster_counts = (
        own_counts.union(
            join_lookup(transitions, shared_counts, _POOL_TRANSITION_KEY).select(
                *own_counts.columns
            )
        )
        .withColumn("previous_date", previous_date)
        .groupBy(*AGENCY_DATE, "previous_date")
        .agg(
            F.sum("owners").alias("owners"),
            F.sum(when(is_retained, col("owners")).otherwise(0)).alias("owners_stayed"),
            F.sum(when(is_retained, 0).otherwise(col("financial"))).alias(
                "financial_joined"
            ),
        )
    )
    changed_count = col("owners_joined") + col("owners_left")
    return (
        roster_counts.select(
            *AGENCY_DATE,
            "previous_date",
            (col("owners") - col("owners_stayed")).alias("owners_joined"),
            (lag("owners").over(agency_history()) - col("owners_stayed")).alias(
                "owners_left"
            ),
            "owners_stayed",
            "financial_joined",
        )
        .where(col("previous_date").isNotNull())
        .withColumn(
            "churn_rate", changed_count / (changed_count + col("owners_stayed"))
        )
    )


def control_changes(rosters: DataFrame, links: DataFrame) -> DataFrame:
    """Return the dates on which an agency's majority owner differs from its last known one."""
    agency_window = agency_history()
    join_keys = [*ROSTER, "owner_id"]
    financial_owners = (
        rosters.where("is_financial").select(*join_keys, "is_financial").distinct()
    )
    majority_links = join_lookup(
        links, get_majority_owners(rosters, links), AGENCY_DATE
    )
    return (
        join_lookup(majority_links, financial_owners, join_keys, "left")
        .groupBy(*AGENCY_DATE, "owner_id", "pct")
        .agg((count("is_financial") > 0).alias("is_financial"))
        .select(
            *AGENCY_DATE,
            lag("snapshot_date").over(agency_window).alias("previous_date"),
            lag("owner_id").over(agency_window).alias("seller_id"),
            col("owner_id").alias("buyer_id"),
            col("pct").alias("buyer_pct"),
            lag("is_financial").over(agency_window).alias("seller_financial"),
            col("is_financial").alias("buyer_financial"),
        )
        .where(col("seller_id") != col("buyer_id"))
    )


def owner_portfolios(pooled: PooledRosters, ratings: DataFrame) -> DataFrame:
    """Compute the agency count, state count and mean rating of each owner's portfolio per date.

    Shared owners are joined to per-state pool totals to avoid fanning out to a row per member.
    """
    stakes = pooled.identified().per_owner(*_stake_aggregations())
    state = nullif(upper(strip("state")), lit(""))
    agency_details = ratings.select(*AGENCY_DATE, state.alias("state"), "quality_star")
    is_unshared = isnull("shared")
    has_majority = isnotnull("majority_pct")
    own_totals = join_lookup(
        stakes.own_beside_shared(), agency_details, AGENCY_DATE, "left"
    ).select(
        "owner_id",
        "snapshot_date",
        "is_financial",
        "state",
        is_unshared.cast("bigint").alias("agencies"),
        (has_majority & isnull("shared.majority_pct"))
        .cast("bigint")
        .alias("majorities"),
        (is_unshared & isnotnull("quality_star")).cast("bigint").alias("rated"),
        when(is_unshared, col("quality_star")).alias("stars"),
    )
    pool_totals = (
        join_lookup(stakes.members, agency_details, AGENCY_DATE, "left")
        .groupBy(*POOL, "state")
        .agg(
            count("*").alias("agencies"),
            count("quality_star").alias("rated"),
            F.sum("quality_star").alias("stars"),
        )
    )
    majority_count = has_majority.cast("bigint") * col("agencies")
    shared_totals = join_lookup(stakes.shared, pool_totals, POOL).withColumn(
        "majorities", majority_count
    )
    return (
        own_totals.union(shared_totals.select(*own_totals.columns))
        .groupBy("owner_id", "snapshot_date")
        .agg(
            F.sum("agencies").alias("agencies"),
            F.sum("majorities").alias("majority_agencies"),
            F.max("is_financial").alias("is_financial"),
            count_distinct("state").alias("states"),
            F.sum("rated").alias("rated_agencies"),
            try_divide(F.sum("stars"), F.sum("rated")).alias("mean_quality_star"),
        )
    )


def top_acquirers(pooled: PooledRosters, top_n: int = TOP_ACQUIRERS) -> DataFrame:
    """Return the financial owners that newly appeared on the most agencies' rosters each year."""
    identified = pooled.identified()
    acquisition_dates = F.filter(
        "arrivals", lambda date: date > array_min("roster_dates")
    )
    own_acquisitions = (
        add_run_start_dates(
            _build_weighted_tenures(identified), identified.members_with_rows()
        )
        .where(F.size("financial_dates") > 0)
        .select(
            "owner_id", "weight", array_intersect(acquisition_dates, "financial_dates")
        )
    )
    year = F.year("gain_date")
    is_first_of_year = ~F.year(get("gains", col("place") - 1)).eqNullSafe(year)
    yearly_totals = (
        _aggregate_shared_acquisitions(identified)
        .union(own_acquisitions)
        .select("*", posexplode("gains").alias("place", "gain_date"))
        .groupBy("owner_id", "gain_date")
        .agg(
            F.sum("weight").alias("gained"),
            F.sum(col("weight") * is_first_of_year.cast("int")).alias("first_of_year"),
        )
        .groupBy(year.alias("calendar_year"), "owner_id")
        .agg(
            F.sum("first_of_year").alias("agencies_gained"),
            F.min(when(col("gained") > 0, col("gain_date"))).alias("first_gain_date"),
        )
        .where(col("agencies_gained") > 0)
    )
    order = [desc("agencies_gained"), "owner_id"]
    return top_n_per_key(
        yearly_totals, ["calendar_year"], order, top_n, "acquirer_rank"
    ).select(
        "calendar_year",
        "acquirer_rank",
        "owner_id",
        "agencies_gained",
        "first_gain_date",
    )


def state_owner_concentration(
    majority_owners: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Compute the largest share, four-firm concentration ratio and HHI per state and date.

    ``majority_owners`` comes from :func:`get_majority_owners`; an agency without one is its own
    group. Groups are counted by size, so a market of n agencies has under sqrt(2n) rows to rank.
    """
    market_keys = ["snapshot_date", "state"]
    size, groups = col("size"), col("groups")
    is_independent = col("owner_id").isNull()
    larger_groups = (
        F.sum(groups).over(Window.partitionBy(*market_keys).orderBy(size.desc()))
        - groups
    )
    agencies = F.sum(size * groups)
    return (
        ratings.join(majority_owners, AGENCY_DATE, "left")
        .groupBy("snapshot_date", category_label("state").alias("state"), "owner_id")
        .count()
        .groupBy(
            *market_keys, when(is_independent, 1).otherwise(col("count")).alias("size")
        )
        .agg(F.sum(when(is_independent, col("count")).otherwise(1)).alias("groups"))
        .withColumn("in_top_four", greatest(least(groups, 4 - larger_groups), lit(0)))
        .groupBy(*market_keys)
        .agg(
            agencies.alias("agencies"),
            F.sum(groups).alias("control_groups"),
            (F.max(size) / agencies).alias("largest_share"),
            (F.sum(size * col("in_top_four")) / agencies).alias("top_four_share"),
            (10_000 * F.sum(F.pow(size, 2) * groups) / F.pow(agencies, 2)).alias("hhi"),
        )
    )


def roster_reporting_lag(rosters: DataFrame) -> DataFrame:
    """Compute the exact median and p90 lag from a new owner's association date to its first roster.

    Percentiles come from a histogram of whole days, whose size is bounded by the date range.
    """
    start_date = parse_date("association_date")
    owner_snapshots = (
        rosters.dropna(subset=["enrollment_id", "owner_id"])
        .groupBy("enrollment_id", "owner_id", "snapshot_date")
        .agg(
            F.max("is_financial").alias("is_financial"),
            F.min(start_date).alias("began_on"),
        )
    )
    first_seen = materialize(
        deduplicate_by_key(
            owner_snapshots, ["enrollment_id", "owner_id"], ["snapshot_date"]
        ).drop("owner_id"),
        "owner-debuts",
    )
    first_rosters = first_seen.groupBy("enrollment_id").agg(
        F.min("snapshot_date").alias("opened_on")
    )
    group_keys = ["snapshot_date", "is_financial"]
    window = Window.partitionBy(*group_keys)
    lag_count = F.sum(when(col("lag").isNotNull(), col("count")))

    def percentile(percent: int) -> Column:
        return F.min(
            when(100 * col("up_to_here") >= percent * col("dated"), col("lag"))
        )

    return (
        join_lookup(first_seen, first_rosters, ["enrollment_id"])
        .where(col("snapshot_date") > col("opened_on"))
        .groupBy(*group_keys, datediff("snapshot_date", "began_on").alias("lag"))
        .count()
        .withColumns(
            {
                "up_to_here": lag_count.over(window.orderBy("lag")),
                "dated": lag_count.over(window),
            }
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("arrivals"),
            F.sum(when(col("lag").isNull(), col("count")).otherwise(0)).alias(
                "undated"
            ),
            percentile(50).alias("median_lag_days"),
            percentile(90).alias("p90_lag_days"),
        )
    )


def owner_name_variants(rosters: DataFrame) -> DataFrame:
    """Count the spellings and owner ids per normalized name, and find its most common spelling."""
    has_name = col("owner_name").isNotNull()
    frequency_order = struct(-col("rows"), "owner_name")
    return (
        rosters.groupBy("owner_name", "owner_id")
        .count()
        .withColumn("name_key", evaluate_once(name_key("owner_name")))
        .where(col("name_key").isNotNull())
        .groupingSets(
            [("name_key", "owner_name"), ("name_key", "owner_id")],
            "name_key",
            "owner_name",
            "owner_id",
        )
        .agg(F.sum("count").alias("rows"))
        .groupBy("name_key")
        .agg(
            F.sum(when(has_name, col("rows"))).alias("roster_rows"),
            count("owner_name").alias("spellings"),
            count("owner_id").alias("owner_ids"),
            min_by("owner_name", when(has_name, frequency_order)).alias(
                "usual_spelling"
            ),
        )
    )


def _build_weighted_tenures(pooled: PooledRosters) -> DataFrame:
    """Build the tenures to add to the shared-owner counts, each with a ``weight`` of 1 or -1.

    If an owner is in both an agency's own rows and its pool, the full tenure is added and the
    shared part is subtracted to avoid double counting.
    """
    overlap = pooled.per_owner(F.max("is_financial").alias("is_financial")).echoes()
    full_tenures = stays(pooled.own.select(*overlap.columns).union(overlap))
    return full_tenures.withColumn("weight", lit(1)).union(
        stays(overlap).withColumn("weight", lit(-1))
    )


def _add_previous_pool(rosters: DataFrame) -> DataFrame:
    lagged_columns = (lag(column).over(agency_history()) for column in POOL)
    return rosters.withColumns(
        dict(zip(_PREVIOUS_POOL_KEY, lagged_columns, strict=True))
    )


def _join_shared_owners(pooled: PooledRosters, transitions: DataFrame) -> DataFrame:
    """Join transitions to their pool's owners; ``was_shared`` flags those in the previous pool."""
    owners = pooled.per_owner(F.max("is_financial").alias("is_financial")).shared
    join_keys = [*_PREVIOUS_POOL_KEY, "owner_id"]
    previous_owners = owners.select(*POOL, "owner_id", lit(True)).toDF(
        *join_keys, "was_shared"
    )
    return join_lookup(
        join_lookup(owners, transitions, POOL), previous_owners, join_keys, "left"
    ).fillna(False, "was_shared")


def _aggregate_shared_acquisitions(pooled: PooledRosters) -> DataFrame:
    """Return shared owners' yearly acquisition dates (``gains``) and agency counts (``weight``).

    Agencies with the same sequence of pool transitions in a year are grouped together.
    """
    members = pooled.members_with_rows()
    own_rows = join_lookup(
        pooled.own, members.select("ccn").distinct(), ["ccn"], "left_semi"
    )
    rosters = (
        members.unionByName(own_rows.select(*AGENCY_DATE), allowMissingColumns=True)
        .groupBy(*AGENCY_DATE)
        .agg(F.max("pool").alias("pool"))
    )
    yearly_transitions = (
        _add_previous_pool(rosters)
        .dropna(subset=["pool", "date_before"])
        .groupBy("ccn", F.year("snapshot_date"))
        .agg(sort_array(collect_list(struct(*_POOL_TRANSITION_KEY))).alias("steps"))
        .groupBy("steps")
        .agg(count("*").alias("weight"))
        .select(md5(to_json("steps")).alias("course"), "weight", inline("steps"))
    )
    return (
        _join_shared_owners(pooled, yearly_transitions)
        .where(col("is_financial") & ~col("was_shared"))
        .groupBy("course", "owner_id", "weight")
        .agg(date_set().alias("gains"))
        .drop("course")
    )


def _stake_aggregations() -> list[Column]:
    return [
        F.max("pct").alias("pct"),
        F.max(when(_is_majority(), col("pct"))).alias("majority_pct"),
        F.max("is_financial").alias("is_financial"),
    ]


def _is_majority() -> Column:
    return (col("pct") > 50) & (col("pct") <= 100)
