"""Build the panel: one row per agency and date, with ratings, ownership and their changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    bround,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    size,
    try_divide,
)

from stakeline.operators.calendars import AGENCY_DATE, agency_history, all_dates
from stakeline.operators.conform import QUALITY_COLUMNS
from stakeline.operators.linkage import OWNERSHIP_MEASURES

LEVEL_COLUMNS = [*QUALITY_COLUMNS, *OWNERSHIP_MEASURES]

PANEL_SCHEMA = """
    ccn string, snapshot_date date, provider_name string, state string, quality_star double,
    survey_star double, declared_ownership_type string, owner_count bigint,
    financial_owner_count bigint, any_financial_owner boolean, max_owner_pct double,
    prev_quality_star double, quality_star_delta double, prev_owner_count bigint,
    owner_count_delta bigint, became_financially_owned boolean"""

# Summary metrics, in output order.
SUMMARY_METRICS = [
    "agencies",
    "snapshots",
    "rows",
    "agencies_with_owner_data",
    "financially_owned_share",
    "mean_quality_star",
    "ownership_transitions_observed",
]


def attach_ownership(ratings: DataFrame, ownership: DataFrame | None) -> DataFrame:
    """Left join ownership measures onto conformed ratings.

    An agency with no roster for that exact date is indistinguishable from one with no owners.
    """
    if ownership is None:
        joined = ratings.withColumns(dict.fromkeys(OWNERSHIP_MEASURES, lit(None)))
    else:
        joined = ratings.join(ownership, AGENCY_DATE, "left")
    zero = lit(0).cast("bigint")
    return joined.select(
        *QUALITY_COLUMNS,
        coalesce("owner_count", zero).alias("owner_count"),
        coalesce("financial_owner_count", zero).alias("financial_owner_count"),
        coalesce("any_financial_owner", lit(False)).alias("any_financial_owner"),
        col("max_owner_pct").cast("double"),
    )


def lag_deltas(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``prev_<column>`` and ``<column>_delta`` from the agency's previous row, of any age."""
    lag_columns = {}
    for column in columns:
        previous = lag(column).over(agency_history())
        lag_columns |= {
            f"prev_{column}": previous,
            f"{column}_delta": col(column) - previous,
        }
    return df.withColumns(lag_columns)


def rising_edge(flag: Column) -> Column:
    """Return whether a flag is true on this row and was false on the agency's previous row."""
    return flag & ~lag(flag, 1, True).over(agency_history())


def add_changes(levels: DataFrame) -> DataFrame:
    """Add the lag, delta and transition columns to the output of :func:`attach_ownership`."""
    return lag_deltas(levels, ["quality_star", "owner_count"]).withColumn(
        "became_financially_owned", rising_edge(col("any_financial_owner"))
    )


def build_panel(
    ratings: DataFrame, ownership: DataFrame | None = None, ordered: bool = False
) -> DataFrame:
    """Build the 16-column panel from conformed ratings and optional ownership measures.

    If ``ordered``, the result is sorted as in :func:`order_panel`, reusing the window's shuffle.
    """
    levels = attach_ownership(ratings, ownership)
    if not ordered:
        return add_changes(levels)
    return add_changes(levels.repartitionByRange("ccn")).sortWithinPartitions(
        *_panel_order()
    )


def build_status_panel(ratings: DataFrame, status: DataFrame) -> DataFrame:
    """Build a panel with ``has_roster`` in place of owner counts and stakes.

    Most analyses accept either this or the full panel. ``status`` comes from ``ownership_status``.
    """
    flag = col("any_financial_owner")
    levels = ratings.join(status, AGENCY_DATE, "left").withColumns(
        {
            "has_roster": flag.isNotNull(),
            "any_financial_owner": coalesce(flag, lit(False)),
        }
    )
    changes = lag_deltas(levels, ["quality_star"])
    return changes.withColumn("became_financially_owned", rising_edge(flag))


def order_panel(panel: DataFrame) -> DataFrame:
    """Sort by agency and date, so a single-agency lookup reads only one or two output files."""
    return panel.orderBy(*_panel_order())


def has_roster(panel: DataFrame) -> Column:
    """Return whether ownership was observed rather than zero-filled, in a full or status panel."""
    return (
        col("has_roster") if "has_roster" in panel.columns else col("owner_count") > 0
    )


def panel_summary(panel: DataFrame) -> DataFrame:
    """Return seven ``metric``/``value`` rows for sanity-checking a build."""
    agency_stats = panel.groupBy("ccn").agg(
        count("*").alias("rows"),
        F.max(has_roster(panel)).alias("has_owners"),
        count_if("any_financial_owner").alias("flagged"),
        F.sum("quality_star").alias("stars"),
        count("quality_star").alias("rated"),
        count_if("became_financially_owned").alias("transitions"),
    )
    totals = agency_stats.agg(
        count("*").alias("agencies"),
        coalesce(F.sum("rows"), lit(0)).alias("rows"),
        count_if("has_owners").alias("agencies_with_owner_data"),
        bround(try_divide(F.sum("flagged"), F.sum("rows")), 4).alias(
            "financially_owned_share"
        ),
        bround(try_divide(F.sum("stars"), F.sum("rated")), 3).alias(
            "mean_quality_star"
        ),
        coalesce(F.sum("transitions"), lit(0)).alias("ownership_transitions_observed"),
    )
    metrics = totals.withColumn("snapshots", size(all_dates(panel)))
    return metrics.unpivot([], SUMMARY_METRICS, "metric", "value")


def roster_transitions(panel: DataFrame) -> DataFrame:
    """Flag whether each agency gained or lost financial ownership since its previous roster."""
    flag = col("any_financial_owner")
    return panel.where(has_roster(panel)).select(
        *AGENCY_DATE,
        flag,
        rising_edge(flag).alias("gained_financial_owner"),
        rising_edge(~flag).alias("lost_financial_owner"),
    )


def filter_transitions(panel: DataFrame) -> DataFrame:
    """Return rows where an agency became financially owned, flagging possible false positives.

    ``after_missing_roster`` means the change may only reflect missing data.
    ``was_flagged_before`` means the agency had a financial owner on an earlier date.
    """
    preceding = agency_history().rowsBetween(Window.unboundedPreceding, -1)
    return (
        panel.withColumn(
            "was_flagged_before", count_if("any_financial_owner").over(preceding) > 0
        )
        .where("became_financially_owned")
        .select(
            *AGENCY_DATE,
            "provider_name",
            "state",
            "quality_star",
            "quality_star_delta",
            "owner_count",
            "owner_count_delta",
            (col("prev_owner_count") == 0).alias("after_missing_roster"),
            "was_flagged_before",
        )
    )


def _panel_order() -> list[Column]:
    return [asc("ccn"), asc_nulls_last("snapshot_date")]
