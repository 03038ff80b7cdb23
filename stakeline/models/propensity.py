"""Propensity scores: the probability that an agency gains a financial owner by its next roster."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lead,
    lit,
    log,
    lower,
    stddev_pop,
    try_divide,
    when,
)

from stakeline.errors import StakelineError
from stakeline.functions.text import strip
from stakeline.functions.values import is_finite, valid_star_or_null
from stakeline.operators.calendars import AGENCY_DATE, agency_history
from stakeline.operators.panel import has_roster
from stakeline.runtime.scratch import materialize

NEUTRAL_STAR = 3.0
MAX_NEWTON_STEPS = 100

_FEATURES = ["is_proprietary", "star", "is_unrated", "log_owners"]
_STEP_TOLERANCE = 1e-7
_LOSS_TOLERANCE = 1e-12


def acquisition_propensity(panel: DataFrame) -> DataFrame:
    """Score every roster without a financial owner by its declared type, rating and owner count.

    The model is trained on rows whose next roster is known and also scores the unlabelled rows.
    Unless both classes are present, the model cannot be fitted and every propensity is null.
    """
    return _score_rosters(panel).select(*AGENCY_DATE, "acquired_next", "propensity")


def covariate_balance(panel: DataFrame) -> DataFrame:
    """Compare agencies about to be acquired with the controls, before and after weighting.

    Controls are weighted by their odds of being acquired. Results are standardized mean
    differences, where a magnitude below 0.1 counts as balanced. Covariates held out of the model
    provide a stricter check.
    """
    held_out = {
        "survey_star": valid_star_or_null("survey_star"),
        "last_star_change": when(
            is_finite("quality_star_delta"), col("quality_star_delta")
        ),
        "largest_stake": when(
            col("max_owner_pct").between(0, 100), col("max_owner_pct")
        ),
    }
    is_acquired = col("acquired_next")
    value = col("value")
    odds = when(~is_acquired, try_divide("propensity", 1 - col("propensity")))

    def standardized_difference(mean_col: str) -> Column:
        return try_divide(col("acquired_mean") - col(mean_col), "spread")

    return (
        _score_rosters(panel.withColumns(held_out), *held_out)
        .unpivot(
            ["acquired_next", "propensity"],
            [*_FEATURES, *held_out],
            "covariate",
            "value",
        )
        .dropna(subset=["acquired_next", "value"])
        .groupBy("covariate")
        .agg(
            col("covariate").isin(_FEATURES).alias("is_in_model"),
            avg(when(is_acquired, value)).alias("acquired_mean"),
            avg(when(~is_acquired, value)).alias("other_mean"),
            try_divide(F.sum(odds * value), F.sum(odds)).alias("weighted_mean"),
            stddev_pop(value).alias("spread"),
        )
        .withColumn("raw_difference", standardized_difference("other_mean"))
        .withColumn("weighted_difference", standardized_difference("weighted_mean"))
        .drop("spread")
    )


def fit_logistic(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> np.ndarray | None:
    """Fit an L2-regularized logistic regression and return the intercept and weights.

    The objective is the summed log loss plus half the sum of squared weights. Rows with identical
    features are pre-aggregated. Newton's method then reaches machine precision in a few
    aggregations, which a first-order optimizer would not.
    """
    label_counts = materialize(
        df.groupBy(*feature_cols).agg(
            count(label_col).alias("rows"), count_if(label_col).alias("hits")
        ),
        "label-counts",
    )
    total, positives = label_counts.agg(F.sum("rows"), F.sum("hits")).first()
    if not positives or positives == total:
        return None

    weights = np.array(
        [np.log(positives / (total - positives)), *np.zeros(len(feature_cols))]
    )
    step, best_loss = np.zeros_like(weights), np.inf
    for _ in range(MAX_NEWTON_STEPS):
        loss, gradient, hessian = _objective(label_counts, feature_cols, weights - step)
        if loss > best_loss * (1 + _LOSS_TOLERANCE):
            step /= 2
            continue
        weights, best_loss = weights - step, loss
        step = np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < _STEP_TOLERANCE:
            return weights - step
    raise StakelineError(
        f"The logistic model did not converge in {MAX_NEWTON_STEPS} steps."
    )


def linear_score(feature_cols: Sequence[str], weights: Sequence[float]) -> Column:
    """Return the intercept ``weights[0]`` plus the weighted sum of the features."""
    terms = (
        col(name) * float(weight) for name, weight in zip(feature_cols, weights[1:])
    )
    return sum(terms, lit(float(weights[0])))


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def _score_rosters(panel: DataFrame, *passthrough_cols: str) -> DataFrame:
    star = valid_star_or_null("quality_star")
    is_proprietary = lower(strip("declared_ownership_type")).eqNullSafe("proprietary")
    at_risk = materialize(
        panel.where(has_roster(panel))
        .withColumn("acquired_next", lead("any_financial_owner").over(agency_history()))
        .where(~col("any_financial_owner"))
        .select(
            *AGENCY_DATE,
            *passthrough_cols,
            "acquired_next",
            is_proprietary.cast("double").alias("is_proprietary"),
            coalesce(star, lit(NEUTRAL_STAR)).alias("star"),
            star.isNull().cast("double").alias("is_unrated"),
            log("owner_count").alias("log_owners"),
        ),
        "at-risk",
    )
    weights = fit_logistic(at_risk, _FEATURES, "acquired_next")
    propensity = (
        lit(None) if weights is None else sigmoid(linear_score(_FEATURES, weights))
    )
    return at_risk.withColumn("propensity", propensity.cast("double"))


def _objective(
    label_counts: DataFrame, feature_cols: Sequence[str], weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the regularized loss, its gradient and its Hessian."""
    terms = ["1", *feature_cols]
    sums = (
        label_counts.withColumn("score", linear_score(feature_cols, weights))
        .withColumn("p", sigmoid(col("score")))
        .selectExpr(
            "sum(rows * (greatest(score, 0) + log1p(exp(-abs(score)))) - hits * score)",
            *(f"sum((rows * p - hits) * {x})" for x in terms),
            *(f"sum(rows * p * (1 - p) * {x} * {z})" for x in terms for z in terms),
        )
        .first()
    )
    num_terms = len(terms)
    penalty = np.diag([0.0, *np.ones(len(feature_cols))])
    return (
        sums[0] + weights @ penalty @ weights / 2,
        np.array(sums[1 : num_terms + 1]) + penalty @ weights,
        np.reshape(sums[num_terms + 1 :], (num_terms, num_terms)) + penalty,
    )
