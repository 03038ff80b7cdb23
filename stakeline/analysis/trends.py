"""Rating and ownership trends, and agency coverage of the panel over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    regr_slope,
    stddev_samp,
    try_divide,
    unix_date,
    when,
)

from stakeline.functions.text import category_label
from stakeline.functions.values import is_finite
from stakeline.operators.calendars import agency_history, all_dates, with_waves
from stakeline.operators.panel import has_roster

DAYS_PER_YEAR = 365.25
MIN_RATINGS_FOR_SLOPE = 3


def state_ownership_trends(panel: DataFrame) -> DataFrame:
    """Roll up ownership and mean ratings per date by state and declared type, state, and nation."""
    count_columns = ["agencies", "with_roster", "financially_owned", "transitions"]
    base_totals = panel.groupBy(
        "snapshot_date",
        category_label("state").alias("state"),
        category_label("declared_ownership_type").alias("declared_type"),
    ).agg(
        count("*").alias("agencies"),
        count_if(has_roster(panel)).alias("with_roster"),
        count_if("any_financial_owner").alias("financially_owned"),
        count_if("became_financially_owned").alias("transitions"),
        F.sum("quality_star").alias("quality_sum"),
        count("quality_star").alias("quality_count"),
        F.sum("survey_star").alias("survey_sum"),
        count("survey_star").alias("survey_count"),
    )
    grain = (
        when(col("state").isNull(), "national")
        .when(col("declared_type").isNull(), "state")
        .otherwise("state_type")
    )
    return (
        base_totals.rollup("snapshot_date", "state", "declared_type")
        .agg(*(F.sum(name).alias(name) for name in base_totals.columns[3:]))
        .where(col("snapshot_date").isNotNull())
        .select(
            "snapshot_date",
            grain.alias("grain"),
            coalesce("state", lit("ALL")).alias("state"),
            coalesce("declared_type", lit("ALL")).alias("declared_type"),
            *count_columns,
            (col("financially_owned") / col("agencies")).alias("financial_share"),
            try_divide("quality_sum", "quality_count").alias("mean_quality_star"),
            try_divide("survey_sum", "survey_count").alias("mean_survey_star"),
        )
    )


def suppression_by_ownership(panel: DataFrame) -> DataFrame:
    """Compare each ownership group's rate of missing ratings with the overall rate on that date."""
    ownership_group = (
        when(~has_roster(panel), "no_roster")
        .when(col("any_financial_owner"), "financial")
        .otherwise("other")
    )
    no_quality = col("quality_star").isNull()
    no_survey = col("survey_star").isNull()
    window = Window.partitionBy("snapshot_date")
    rate = col("quality_suppressed") / col("agencies")
    overall_rate = F.sum("quality_suppressed").over(window) / F.sum("agencies").over(
        window
    )
    return (
        panel.groupBy("snapshot_date", ownership_group.alias("ownership_group"))
        .agg(
            count("*").alias("agencies"),
            count_if(no_quality).alias("quality_suppressed"),
            count_if(no_survey).alias("survey_suppressed"),
            count_if(no_quality & no_survey).alias("both_suppressed"),
            count_if(no_quality & isnotnull("prev_quality_star")).alias(
                "newly_suppressed"
            ),
        )
        .withColumns(
            {
                "quality_suppressed_share": rate,
                "relative_rate": try_divide(rate, overall_rate),
            }
        )
    )


def rating_transition_matrix(panel: DataFrame) -> DataFrame:
    """Compute transition probabilities between consecutive ratings, by financial ownership."""
    from_star_window = Window.partitionBy("any_financial_owner", "from_star")
    return (
        panel.where(has_roster(panel))
        .dropna(subset=["prev_quality_star", "quality_star"])
        .groupBy(
            "any_financial_owner",
            col("prev_quality_star").alias("from_star"),
            col("quality_star").alias("to_star"),
        )
        .agg(count("*").alias("moves"))
        .withColumn("probability", col("moves") / F.sum("moves").over(from_star_window))
    )


def quality_drift_slopes(ratings: DataFrame) -> DataFrame:
    """Compute each agency's rating mean, standard deviation and least-squares slope per year."""
    years = unix_date("snapshot_date") / DAYS_PER_YEAR
    return (
        ratings.where(is_finite("quality_star"))
        .groupBy("ccn")
        .agg(
            count("*").alias("rated_snapshots"),
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            avg("quality_star").alias("mean_star"),
            stddev_samp("quality_star").alias("star_stddev"),
            regr_slope("quality_star", years).alias("slope_per_year"),
        )
        .where(col("rated_snapshots") >= MIN_RATINGS_FOR_SLOPE)
    )


def balanced_panel(ratings: DataFrame) -> DataFrame:
    """Return a row for every agency and date, forward-filling the last known rating across gaps.

    Each observed row is exploded into the dates up to the agency's next observation, and the first
    row also covers all earlier dates. This avoids shuffling the generated rows.
    """
    agency_window = agency_history()
    observed_date = col("seen_on")
    date = col("snapshot_date")
    rated_on = when(col("quality_star").isNotNull(), date)
    observed = ratings.select(
        "ccn",
        date.alias("seen_on"),
        "quality_star",
        lag(date).over(agency_window).isNull().alias("is_first"),
        lead(date).over(agency_window).alias("seen_next"),
        last("quality_star", ignorenulls=True).over(agency_window).alias("last_star"),
        F.max(rated_on).over(agency_window).alias("rated_on"),
    )
    is_last = col("seen_next").isNull()
    covered_dates = F.filter(
        "dates",
        lambda day: (col("is_first") | (day >= observed_date))
        & (is_last | (day < col("seen_next"))),
    )
    presence = (
        when(date == observed_date, "observed")
        .when(date < observed_date, "before")
        .when(is_last, "after")
        .otherwise("gap")
    )
    is_active = presence.isin("observed", "gap")
    return (
        observed.withColumn("dates", all_dates(ratings))
        .withColumn("snapshot_date", explode(covered_dates))
        .select(
            "ccn",
            date,
            presence.alias("presence"),
            when(date == observed_date, col("quality_star")).alias("quality_star"),
            when(is_active, col("last_star")).alias("carried_star"),
            when(is_active, datediff(date, "rated_on")).alias("carried_age_days"),
        )
    )


def agency_entry_exit(panel: DataFrame) -> DataFrame:
    """Count the agencies that enter, return, lapse temporarily or exit permanently on each date."""
    agency_window = agency_history()
    previous_seen = col("seen_before")
    next_seen = col("seen_after")
    last_status = last(
        when(has_roster(panel), col("any_financial_owner")), ignorenulls=True
    )
    entry_rules = {
        "agencies": lit(True),
        "entered": previous_seen.isNull(),
        "returned": previous_seen < col("previous_date"),
    }
    exit_rules = {
        "lapsed": next_seen > col("next_date"),
        "exited": next_seen.isNull(),
        "exited_financial": next_seen.isNull() & col("was_financial"),
    }
    counts = (
        with_waves(panel)
        .withColumns(
            {
                "seen_before": lag("snapshot_date").over(agency_window),
                "seen_after": lead("snapshot_date").over(agency_window),
                "was_financial": last_status.over(agency_window),
            }
        )
        .groupBy("snapshot_date", "next_date")
        .agg(
            *(
                count_if(rule).alias(name)
                for name, rule in (entry_rules | exit_rules).items()
            )
        )
    )
    # A lapse or exit is detected on the last observed row but attributed to the next snapshot date.
    is_same_date = col("booked_on") == col("snapshot_date")
    return (
        counts.withColumn("booked_on", explode(array("snapshot_date", "next_date")))
        .where(col("booked_on").isNotNull())
        .groupBy("booked_on")
        .agg(
            *(F.sum(when(is_same_date, col(name))).alias(name) for name in entry_rules),
            *(F.sum(when(~is_same_date, col(name))).alias(name) for name in exit_rules),
        )
        .withColumnRenamed("booked_on", "snapshot_date")
        .fillna(0)
    )
