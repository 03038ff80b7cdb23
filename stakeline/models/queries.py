"""Query entry points for the models. Each takes a session and a landing or project directory."""

from pyspark.sql import DataFrame, SparkSession

from stakeline.analysis.events import transition_outcomes
from stakeline.analysis.trends import quality_drift_slopes
from stakeline.models import (
    bootstrap,
    clusters,
    fixed_effects,
    forecast,
    imputation,
    owner_classifier,
    propensity,
    synthetic_control,
)
from stakeline.plans.project import open_history, open_table


def bootstrap_rating_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap confidence intervals for the mean rating change before and after an acquisition."""
    outcomes = transition_outcomes(open_history(spark, data_dir).status_panel())
    return bootstrap.bootstrap_rating_change(outcomes)


def fixed_effects_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the within-agency effect of financial ownership on both ratings."""
    return fixed_effects.fixed_effects_estimate(
        open_history(spark, data_dir).status_panel()
    )


def event_study_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate acquisition leads and lags to test for pre-trends and track the effect over time."""
    return fixed_effects.event_study_regression(
        open_history(spark, data_dir).status_panel()
    )


def impute_suppressed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ownership effect, pooled over multiple imputations of suppressed ratings."""
    return imputation.impute_suppressed_ratings(
        open_history(spark, data_dir).status_panel()
    )


def imputed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputed values for each suppressed rating, one per imputed panel."""
    return imputation.imputed_ratings(open_history(spark, data_dir).status_panel())


def synthetic_control_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each acquired agency's rating with its synthetic control, with placebo tests."""
    return synthetic_control.synthetic_control_effects(
        open_history(spark, data_dir).status_panel()
    )


def acquisition_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each agency's probability of gaining a financial owner by its next roster."""
    return propensity.acquisition_propensity(open_history(spark, data_dir).panel())


def covariate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether propensity weighting balances covariates of acquired and other agencies."""
    return propensity.covariate_balance(open_history(spark, data_dir).panel())


def financial_owner_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each owner's probability of being financial, trained on manually reviewed labels."""
    rosters = open_history(spark, data_dir).rosters()
    reviews = open_table(spark, data_dir, "owner_reviews")
    return owner_classifier.financial_owner_classifier(rosters, reviews)


def next_rating_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each agency's care rating in the latest refresh from earlier refreshes."""
    return forecast.next_rating_forecast(open_history(spark, data_dir).status_panel())


def rating_trajectory_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster rating histories into four groups by level, drift and volatility."""
    slopes = quality_drift_slopes(open_history(spark, data_dir).ratings())
    return clusters.rating_trajectory_clusters(slopes)
