"""Event studies and difference-in-differences estimates of rating changes around acquisitions.

*Waves* are the panel's ordered snapshot dates. An agency's *event* is its first row with a
financial owner, provided an earlier roster showed none; a missing roster does not qualify. A
*control* is an agency that has at least one roster and never has a financial owner.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from stakeline.functions.values import is_finite
from stakeline.home_health import RATINGS
from stakeline.operators.calendars import AGENCY_DATE, agency_history, with_waves
from stakeline.operators.panel import has_roster
from stakeline.operators.pools import POOL, pool_rosters
from stakeline.runtime.scratch import materialize
from stakeline.runtime.skew import join_lookup

FOLLOW_UP_WAVES = 4
CHANGE_COLUMN_BY_RATING = {
    "quality_star": "quality_change",
    "survey_star": "survey_change",
}


def add_event_columns(panel: DataFrame) -> DataFrame:
    """Add ``wave`` and ``is_control``, plus ``event_date`` and ``relative_wave`` if acquired."""

    def min_where(condition: Column, column: str) -> Column:
        return F.min(when(condition, col(column))).over(Window.partitionBy("ccn"))

    is_financial = col("any_financial_owner")
    first_roster = min_where(has_roster(panel), "wave")
    first_financial = min_where(is_financial, "wave")
    is_acquired = first_roster < first_financial
    return with_waves(panel).withColumns(
        {
            "is_control": first_roster.isNotNull() & first_financial.isNull(),
            "event_date": when(is_acquired, min_where(is_financial, "snapshot_date")),
            "relative_wave": when(is_acquired, col("wave") - first_financial),
        }
    )


def unpivot_outcomes(name: str, value_fn: Callable[[str], Column] = col) -> Column:
    """Return a generator that unpivots the ratings into ``outcome`` and ``name`` columns."""
    rows = (
        struct(lit(rating).alias("outcome"), value_fn(rating).alias(name))
        for rating in RATINGS
    )
    return inline(array(*rows))


def transition_outcomes(panel: DataFrame) -> DataFrame:
    """Return all rows for acquired agencies, with rating changes from the last pre-event wave."""

    def change_from_baseline(rating: str) -> Column:
        baseline = F.max(when(_is_baseline(), col(rating))).over(
            Window.partitionBy("ccn")
        )
        return (col(rating) - baseline).alias(CHANGE_COLUMN_BY_RATING[rating])

    acquired = add_event_columns(panel).where(col("event_date").isNotNull())
    return acquired.select(
        *AGENCY_DATE,
        "event_date",
        "relative_wave",
        *RATINGS,
        *map(change_from_baseline, RATINGS),
    )


def get_rating_changes(outcomes: DataFrame) -> DataFrame:
    """Return non-null :func:`transition_outcomes` changes by ``outcome`` and ``relative_wave``."""
    changes = unpivot_outcomes(
        "change", lambda rating: col(CHANGE_COLUMN_BY_RATING[rating])
    )
    return outcomes.select("relative_wave", changes).where(col("change").isNotNull())


def event_study(outcomes: DataFrame) -> DataFrame:
    """Compute the mean rating change of acquired agencies by outcome and relative wave."""
    return (
        get_rating_changes(outcomes)
        .groupBy("outcome", "relative_wave")
        .agg(
            count("*").alias("agencies"),
            avg("change").alias("mean_change"),
            _standard_error("change"),
            (count_if(col("change") < 0) / count("*")).alias("declined_share"),
        )
    )


def divestiture_study(panel: DataFrame) -> DataFrame:
    """Run :func:`event_study` around each agency's first roster after all financial owners exit.

    If ownership drives the ratings, they should revert once it ends. A missing roster is not a
    divestiture. Agencies that were financially owned from the start are included.
    """
    is_financial = col("any_financial_owner")
    is_divested = (
        has_roster(panel) & ~is_financial & F.max(is_financial).over(agency_history())
    )
    return event_study(
        transition_outcomes(panel.withColumn("any_financial_owner", is_divested))
    )


def cohort_diff_in_diff(panel: DataFrame) -> DataFrame:
    """Compute each cohort's change from baseline minus the controls' change over the same dates."""
    return _compare_cohorts(_compute_cohort_changes(add_event_columns(panel))).drop(
        "relative_wave"
    )


def pooled_cohort_effects(panel: DataFrame) -> DataFrame:
    """Pool cohort effects by relative wave (Callaway and Sant'Anna, 2021).

    Cohorts are weighted by agency count and compared only with controls, so earlier acquisitions
    cannot bias later ones. Standard errors are clustered by agency because controls are reused
    across cohorts.
    """
    finite_ratings = (
        when(is_finite(rating), col(rating)).alias(rating) for rating in RATINGS
    )
    event_panel = add_event_columns(panel).select(
        *AGENCY_DATE,
        "next_date",
        "wave",
        "relative_wave",
        "is_control",
        *finite_ratings,
    )
    changes = _compute_cohort_changes(materialize(event_panel, "waves"))

    event_time_keys = ["outcome", "relative_wave"]
    event_time_window = Window.partitionBy(*event_time_keys)
    weight = col("treated_agencies") / col("agencies")
    cohorts = materialize(
        _compare_cohorts(changes)
        .where(col("control_agencies") > 0)
        .withColumn("cohorts", count("*").over(event_time_window))
        .withColumn("agencies", F.sum("treated_agencies").over(event_time_window))
        .withColumn("effect", F.sum(weight * col("effect")).over(event_time_window)),
        "cohort-effects",
    )

    excess_change = col("change") - col("control_change")
    influence = when(
        col("is_control"), -weight * excess_change / col("control_agencies")
    ).otherwise((excess_change - col("effect")) / col("agencies"))
    estimate_cols = [*event_time_keys, "cohorts", "agencies", "effect"]
    return (
        changes.join(broadcast(cohorts), [*event_time_keys, "event_date"])
        .groupBy(*estimate_cols, "ccn")
        .agg(F.sum(influence).alias("influence"))
        .groupBy(*estimate_cols)
        .agg(sqrt(F.sum(F.pow("influence", 2))).alias("std_error"))
    )


def matched_controls(
    panel: DataFrame, follow_up_waves: int = FOLLOW_UP_WAVES
) -> DataFrame:
    """Compare each acquired agency's change with controls matched on state, type and baseline.

    Controls are aggregated per stratum before the join, so cost is linear in stratum size.
    """
    stratum_keys = ["wave", "state", "declared_ownership_type", "quality_star"]
    offset = follow_up_waves + 1
    follow_up_window = (
        Window.partitionBy("ccn").orderBy("wave").rangeBetween(offset, offset)
    )
    baselines = materialize(
        add_event_columns(panel)
        .withColumn(
            "change", F.max("quality_star").over(follow_up_window) - col("quality_star")
        )
        .where(col("quality_star").isNotNull() & (col("is_control") | _is_baseline()))
        .select("ccn", "event_date", "is_control", "change", *stratum_keys),
        "baselines",
    )
    controls = (
        baselines.where("is_control")
        .groupBy(*stratum_keys)
        .agg(count("change").alias("controls"), avg("change").alias("control_change"))
    )
    return join_lookup(
        baselines.where(~col("is_control")), controls, stratum_keys, "left"
    ).select(
        "ccn",
        "event_date",
        col("quality_star").alias("baseline_star"),
        col("change").alias("own_change"),
        coalesce("controls", lit(0)).alias("control_agencies"),
        "control_change",
        (col("change") - col("control_change")).alias("effect"),
    )


def acquirer_track_records(
    matched: DataFrame, rosters: DataFrame, links: DataFrame
) -> DataFrame:
    """Summarize the matched-control effects of each financial owner's acquisitions.

    An acquisition is attributed to every financial owner on its event-date roster. Only
    acquisitions are joined to rosters, and they are pre-aggregated per pool before the owner join.
    """
    effect = col("effect")
    deals = matched.select("ccn", "event_date", when(is_finite(effect), effect))
    deals = materialize(deals.toDF(*AGENCY_DATE, "effect"), "deals")
    deal_links = links.join(deals, AGENCY_DATE, "left_semi")
    acquirers = pool_rosters(rosters.where("is_financial"), deal_links).identified()
    acquirers = acquirers.per_owner(count("*").alias("rows"))

    agg_exprs = [
        count("*").alias("deals"),
        count(effect).alias("measured"),
        F.sum(effect).alias("total"),
        F.sum(effect * effect).alias("squares"),
    ]
    unpooled_deals = join_lookup(
        acquirers.own_beside_shared().where(isnull("shared")), deals, AGENCY_DATE
    )
    unpooled_totals = unpooled_deals.groupBy("owner_id", "snapshot_date").agg(
        *agg_exprs
    )
    pool_totals = (
        acquirers.members.join(deals, AGENCY_DATE).groupBy(*POOL).agg(*agg_exprs)
    )

    n_measured = F.sum("measured")
    mean = try_divide(F.sum("total"), n_measured)
    # Round off floating-point error so identical effects have zero variance.
    variance = F.abs(
        F.round(try_divide(F.sum("squares"), n_measured) - mean * mean, 13)
    )
    return (
        unpooled_totals.union(
            join_lookup(acquirers.shared, pool_totals, POOL).select(
                *unpooled_totals.columns
            )
        )
        .groupBy("owner_id")
        .agg(
            F.sum("deals").alias("acquisitions"),
            F.max("snapshot_date").alias("latest_event_date"),
            n_measured.alias("measured"),
            mean.alias("mean_effect"),
            sqrt(try_divide(variance, n_measured - 1)).alias("std_error"),
        )
    )


def _compute_cohort_changes(event_panel: DataFrame) -> DataFrame:
    """Compute each agency's change from baseline for each cohort it is in or is a control for.

    Controls are shared by all cohorts, so every control row is a candidate baseline. Baselines are
    attached with a per-agency window and aggregated before any shuffle; agencies are never paired.
    """
    baseline = when(
        col("is_control") | _is_baseline(), struct("wave", "next_date", *RATINGS)
    )
    return (
        event_panel.withColumn(
            "bases", collect_list(baseline).over(Window.partitionBy("ccn"))
        )
        .withColumn("base", explode("bases"))
        .where(col("wave") != col("base.wave"))
        .select(
            *AGENCY_DATE,
            "is_control",
            col("base.next_date").alias("event_date"),
            (col("wave") - col("base.wave") - 1).alias("relative_wave"),
            unpivot_outcomes(
                "change", lambda rating: col(rating) - col(f"base.{rating}")
            ),
        )
    )


def _compare_cohorts(changes: DataFrame) -> DataFrame:
    is_control = col("is_control")
    change = col("change")
    treated = when(~is_control, change)
    control = when(is_control, change)
    return (
        changes.groupBy("outcome", "event_date", "snapshot_date", "relative_wave")
        .agg(
            count(treated).alias("treated_agencies"),
            count(control).alias("control_agencies"),
            avg(treated).alias("treated_change"),
            avg(control).alias("control_change"),
        )
        .where(col("treated_agencies") > 0)
        .withColumn("effect", col("treated_change") - col("control_change"))
    )


def _standard_error(column: str) -> Column:
    return try_divide(stddev_samp(column), sqrt(count(column))).alias("std_error")


def _is_baseline() -> Column:
    return col("relative_wave") == -1
