"""Align outcomes with their measurement periods, which end long before the snapshot date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    date_sub,
    datediff,
    desc,
    desc_nulls_last,
    greatest,
    least,
    lit,
    max_by,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from stakeline.functions.values import (
    clean_identifier,
    is_finite,
    parse_date,
    parse_number,
)
from stakeline.home_health import RATINGS
from stakeline.operators.calendars import AGENCY_DATE, agency_history
from stakeline.operators.panel import has_roster
from stakeline.runtime.scratch import materialize
from stakeline.runtime.skew import deduplicate_by_key

EXPOSURE_BANDS = 4

_MEASURE_KEY = ["snapshot_date", "measure_code"]


def get_rating_periods(measure_periods: DataFrame) -> DataFrame:
    """Return the valid measurement period with the latest end date for each rating and snapshot.

    The result has at most two rows per date, so it is safe to broadcast.
    """
    bounds = ["period_start", "period_end"]
    valid = (
        measure_periods.where(col("measure_code").isin(*RATINGS))
        .select(*_MEASURE_KEY, *(parse_date(bound).alias(bound) for bound in bounds))
        .where(col("period_start") <= col("period_end"))
    )
    return deduplicate_by_key(
        valid, _MEASURE_KEY, [desc("period_end"), desc("period_start")]
    )


def align_measure_periods(ratings: DataFrame, measure_periods: DataFrame) -> DataFrame:
    """Unpivot both ratings per agency and date, adding the measurement period and reporting lag."""
    return (
        ratings.unpivot(AGENCY_DATE, list(RATINGS), "measure_code", "rating")
        .join(broadcast(get_rating_periods(measure_periods)), _MEASURE_KEY, "left")
        .select(
            "ccn",
            *_MEASURE_KEY,
            "rating",
            "period_start",
            "period_end",
            datediff("snapshot_date", "period_end").alias("lag_days"),
        )
    )


def measure_period_exposure(panel: DataFrame, measure_periods: DataFrame) -> DataFrame:
    """Compute the share of each quality rating's measurement period under financial ownership.

    Status is carried forward to the agency's next roster. Days before its first roster are unknown.
    """
    periods = get_rating_periods(measure_periods).where(
        col("measure_code") == "quality_star"
    )
    forward_window = agency_history().rowsBetween(1, Window.unboundedFollowing)
    next_roster = F.min(when(has_roster(panel), col("snapshot_date"))).over(
        forward_window
    )
    interval = struct(
        col("snapshot_date").alias("first_day"),
        date_sub("next_roster", 1).alias("last_day"),
        col("any_financial_owner").alias("is_financial"),
    )

    def count_overlap_days(intervals: Column) -> Column:
        def add_overlap(days: Column, interval: Column) -> Column:
            start = greatest(interval.first_day, "period_start")
            end = least(interval.last_day, "period_end")
            return days + greatest(datediff(end, start) + 1, lit(0))

        return aggregate(intervals, lit(0), add_overlap)

    intervals = collect_list(when(has_roster(panel), interval)).over(
        Window.partitionBy("ccn")
    )
    financial_intervals = F.filter("stretches", lambda interval: interval.is_financial)
    return (
        panel.withColumn("next_roster", next_roster)
        .withColumn("stretches", intervals)
        .join(broadcast(periods), "snapshot_date")
        .select(
            *AGENCY_DATE,
            "quality_star",
            (datediff("period_end", "period_start") + 1).alias("period_days"),
            count_overlap_days(col("stretches")).alias("known_days"),
            count_overlap_days(financial_intervals).alias("financial_days"),
        )
        .withColumn("exposure", try_divide("financial_days", "known_days"))
    )


def exposure_dose_response(
    exposures: DataFrame, num_bands: int = EXPOSURE_BANDS
) -> DataFrame:
    """Compute the mean rating change for each band of exposure to financial ownership.

    Each rating is centered on the mean unexposed rating for its date, then on the agency's own
    unexposed mean. A real effect should grow from one band to the next.
    """
    rated = materialize(
        exposures.where(is_finite("quality_star") & col("exposure").isNotNull()),
        "exposures",
    )
    is_unexposed = col("financial_days") == 0
    date_means = (
        rated.where(is_unexposed).groupBy("snapshot_date").agg(avg("quality_star"))
    )
    centered_rating = col("quality_star") - col("norm")
    agency_baseline = avg(when(is_unexposed, centered_rating)).over(
        Window.partitionBy("ccn")
    )
    band = ceil(num_bands * col("financial_days") / col("known_days")) / num_bands
    return (
        rated.join(broadcast(date_means.toDF("snapshot_date", "norm")), "snapshot_date")
        .withColumn("change", centered_rating - agency_baseline)
        .where(~is_unexposed & col("change").isNotNull())
        .groupBy(band.alias("exposure_up_to"))
        .agg(
            count("*").alias("ratings"),
            count_distinct("ccn").alias("agencies"),
            avg("exposure").alias("mean_exposure"),
            avg("change").alias("mean_change"),
        )
    )


def performance_score_outcomes(scores: DataFrame, panel: DataFrame) -> DataFrame:
    """Join each agency's latest published score per year to that year's ownership and rating."""
    agency_year = ["ccn", "performance_year"]
    revisions = scores.withColumn("ccn", clean_identifier("ccn")).dropna(
        subset=agency_year
    )
    latest_scores = deduplicate_by_key(
        revisions, agency_year, [desc_nulls_last("published_on"), desc("score_id")]
    )
    yearly_panel = panel.groupBy(
        "ccn", F.year("snapshot_date").alias("performance_year")
    ).agg(
        max_by(
            "any_financial_owner", when(has_roster(panel), col("snapshot_date"))
        ).alias("any_financial_owner"),
        avg("quality_star").alias("mean_quality_star"),
    )
    return (
        latest_scores.select(
            *agency_year, parse_number("total_performance_score").alias("score")
        )
        .withColumn("score_change", col("score") - _previous_year_value("score"))
        .join(yearly_panel, agency_year, "left")
    )


def score_diff_in_diff(outcomes: DataFrame) -> DataFrame:
    """Compute the mean year-over-year score change by year and ownership transition.

    ``outcomes`` is from :func:`performance_score_outcomes`. An agency is ``acquired``, ``held`` or
    ``divested``, or ``independent`` if it had no financial owner in either year. ``effect`` is the
    difference from the independent group. Agencies missing a roster in either year are excluded.
    """
    is_financial = col("any_financial_owner")
    was_financial = col("was_financial")
    transition = (
        when(was_financial & is_financial, "held")
        .when(was_financial, "divested")
        .when(is_financial, "acquired")
    )
    is_control = col("ownership_path") == "independent"

    def get_control_value(column: str) -> Column:
        year_window = Window.partitionBy("performance_year")
        return when(~is_control, F.max(when(is_control, col(column))).over(year_window))

    return (
        outcomes.withColumn(
            "was_financial", _previous_year_value("any_financial_owner")
        )
        .where(
            is_finite("score_change")
            & is_financial.isNotNull()
            & was_financial.isNotNull()
        )
        .groupBy(
            "performance_year",
            transition.otherwise("independent").alias("ownership_path"),
        )
        .agg(
            count("*").alias("agencies"),
            avg("score_change").alias("mean_change"),
            (var_samp("score_change") / count("*")).alias("variance"),
        )
        .withColumns(
            {
                "effect": col("mean_change") - get_control_value("mean_change"),
                "std_error": sqrt(col("variance") + get_control_value("variance")),
            }
        )
        .drop("variance")
    )


def _previous_year_value(column: str) -> Column:
    year = col("performance_year").cast("bigint")
    return F.max(column).over(
        Window.partitionBy("ccn").orderBy(year).rangeBetween(-1, -1)
    )
