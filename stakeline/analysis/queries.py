"""Analysis entry points. Each takes a SparkSession and a landing or project directory."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeline.analysis import (
    durations,
    events,
    keywords,
    name_links,
    periods,
    rosters,
    sketches,
    tenure,
    trends,
)
from stakeline.plans.project import Project, open_history, open_table


def transition_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each acquired agency's ratings in the snapshots before and after its acquisition."""
    return events.transition_outcomes(open_history(spark, data_dir).status_panel())


def event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating change of acquired agencies by wave relative to acquisition."""
    return events.event_study(transition_outcomes(spark, data_dir))


def divestiture_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating change by wave relative to divestiture by all financial owners."""
    return events.divestiture_study(open_history(spark, data_dir).status_panel())


def cohort_diff_in_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each acquisition cohort's rating change with that of never-acquired agencies."""
    return events.cohort_diff_in_diff(open_history(spark, data_dir).status_panel())


def pooled_cohort_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the acquisition effect by relative wave, pooled across all cohorts."""
    return events.pooled_cohort_effects(open_history(spark, data_dir).status_panel())


def matched_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each acquired agency's rating change with that of controls matched at baseline."""
    return events.matched_controls(open_history(spark, data_dir).status_panel())


def acquirer_track_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the matched-control effects of each financial owner's acquisitions."""
    history = open_history(spark, data_dir)
    matched = events.matched_controls(history.status_panel())
    return events.acquirer_track_records(matched, history.rosters(), history.links())


def align_measure_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rating to its measurement period."""
    ratings = open_history(spark, data_dir).ratings()
    return periods.align_measure_periods(
        ratings, open_table(spark, data_dir, "measure_periods")
    )


def measure_period_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each quality rating's measurement period under financial ownership."""
    panel = open_history(spark, data_dir).status_panel()
    return periods.measure_period_exposure(
        panel, open_table(spark, data_dir, "measure_periods")
    )


def exposure_dose_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean quality rating change for each band of exposure to financial ownership."""
    return periods.exposure_dose_response(measure_period_exposure(spark, data_dir))


def performance_score_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the yearly performance score, a secondary outcome, to that year's ownership status."""
    scores = open_table(spark, data_dir, "performance_scores")
    return periods.performance_score_outcomes(
        scores, open_history(spark, data_dir).status_panel()
    )


def score_diff_in_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly score changes of acquired, held and divested agencies with independents."""
    return periods.score_diff_in_diff(performance_score_outcomes(spark, data_dir))


def financial_ownership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's continuous spells of financial ownership."""
    return durations.financial_ownership_spells(
        open_history(spark, data_dir).status_panel()
    )


def time_to_financial_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier curve for time to financial ownership, by declared type."""
    return durations.time_to_financial_ownership(
        open_history(spark, data_dir).status_panel()
    )


def state_ownership_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate financial ownership and ratings by date, state and declared type, with totals."""
    return trends.state_ownership_trends(open_history(spark, data_dir).status_panel())


def suppression_by_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rating suppression rates across ownership types."""
    return trends.suppression_by_ownership(open_history(spark, data_dir).status_panel())


def rating_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating transition probabilities with and without a financial owner."""
    return trends.rating_transition_matrix(open_history(spark, data_dir).status_panel())


def quality_drift_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agency's long-run rating level, drift and volatility."""
    return trends.quality_drift_slopes(open_history(spark, data_dir).ratings())


def balanced_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Densify the rating history to one row for every agency and date."""
    return trends.balanced_panel(open_history(spark, data_dir).ratings())


def agency_entry_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report agency entries, lapses, returns and exits at each snapshot."""
    return trends.agency_entry_exit(open_history(spark, data_dir).status_panel())


def owner_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the owners that join and leave each agency between rosters."""
    return rosters.owner_churn(open_history(spark, data_dir).pooled())


def owner_tenure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the ownership stake history from earlier rosters, then merge in the latest one."""
    history = open_history(spark, data_dir)
    holdings = rosters.holdings(history.bridged())
    latest_date = (
        history.rosters().agg(F.max("snapshot_date")).first()[0] or dt.date.max
    )
    table = Project.in_scratch(spark).table("owner_tenure", tenure.TENURE_KEY)
    tenure.write_tenure_history(
        table, holdings, through=latest_date - dt.timedelta(days=1)
    )
    tenure.merge_roster(table, holdings, latest_date)
    return table.read()


def control_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which an agency's majority owner changes."""
    history = open_history(spark, data_dir)
    return rosters.control_changes(history.rosters(), history.links())


def roster_reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between a deal and the new owner's first appearance on a roster."""
    return rosters.roster_reporting_lag(open_history(spark, data_dir).rosters())


def owner_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, reach and mean rating of each owner's portfolio on each date."""
    history = open_history(spark, data_dir)
    return rosters.owner_portfolios(history.pooled(), history.ratings())


def top_acquirers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten financial owners per year by number of agencies acquired."""
    return rosters.top_acquirers(open_history(spark, data_dir).pooled())


def state_owner_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of majority ownership in each state."""
    history = open_history(spark, data_dir)
    majority_owners = rosters.get_majority_owners(history.rosters(), history.links())
    return rosters.state_owner_concentration(majority_owners, history.ratings())


def owner_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spelling variants and owner IDs for each normalized owner name."""
    return rosters.owner_name_variants(open_history(spark, data_dir).rosters())


def name_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of linking agencies to enrollments by name."""
    history = open_history(spark, data_dir)
    return name_links.name_link_audit(history.ratings(), history.enrollments())


def keyword_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each financial-owner phrase against manual reviews and count exclusive matches."""
    reviews = open_table(spark, data_dir, "owner_reviews")
    history = open_history(spark, data_dir)
    return keywords.keyword_accuracy(history.rosters(), reviews, history.phrases)


def keyword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest keywords that would match the financial owners the current phrases miss."""
    reviews = open_table(spark, data_dir, "owner_reviews")
    return keywords.keyword_candidates(open_history(spark, data_dir).rosters(), reviews)


def approx_distinct_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct owners per state and year, with totals, from stored sketches."""
    stored = sketches.merge_new_rosters(
        Project.in_scratch(spark), open_history(spark, data_dir)
    )
    return sketches.approx_distinct_owners(stored)


def approx_stake_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate stake size quantiles for financial and non-financial owners on each date."""
    return sketches.approx_stake_quantiles(open_history(spark, data_dir).rosters())


def approx_heavy_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: owners that account for at least 0.1% of all roster rows."""
    return sketches.approx_heavy_owners(open_history(spark, data_dir).rosters())
