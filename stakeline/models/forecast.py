"""Forecast each agency's next care rating, holding out the latest snapshot for evaluation."""

import logging

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    ifnull,
    last,
    lead,
    lit,
    sqrt,
    try_divide,
    when,
)

from stakeline.functions.values import clamp, valid_star_or_null
from stakeline.home_health import HIGHEST_STAR, LOWEST_STAR
from stakeline.models.propensity import NEUTRAL_STAR, linear_score
from stakeline.operators.calendars import agency_history
from stakeline.operators.panel import has_roster
from stakeline.runtime.scratch import materialize

log = logging.getLogger(__name__)

_FEATURES = [
    "from_neutral",
    "from_neutral_if_new",
    "to_recent_mean",
    "to_medium_mean",
    "to_lifetime_mean",
    "to_survey",
    "is_financial",
    "newly_financial",
]
_RIDGE_ROWS = 10
_WEIGHT_DECIMALS = 6


def next_rating_forecast(panel: DataFrame) -> DataFrame:
    """Predict each agency's rating on the latest snapshot date using only earlier rows.

    A ridge regression models reversion to the agency's own mean ratings and the effect of
    ownership. Its RMSE is logged alongside that of a naive baseline that repeats the last rating.
    """
    features_df = materialize(_build_features(panel), "rating-steps")
    weights = _fit(
        features_df.where(~col("is_target") & col("actual_star").isNotNull())
    )
    predicted = col("last_star") + linear_score(_FEATURES, weights)
    forecast = features_df.where("is_target").select(
        "ccn",
        "snapshot_date",
        "last_star",
        "actual_star",
        clamp(predicted, LOWEST_STAR, HIGHEST_STAR).alias("predicted_star"),
    )
    log.info(
        "Test RMSE: %(predicted_star)s for the model, %(last_star)s for the last rating.",
        forecast_errors(forecast),
    )
    return forecast


def forecast_errors(forecast: DataFrame) -> dict[str, float | None]:
    """Return the root mean squared error of ``predicted_star`` and of ``last_star``."""
    rmse_exprs = (
        sqrt(avg(F.pow(col(prediction_col) - col("actual_star"), 2))).alias(
            prediction_col
        )
        for prediction_col in ("predicted_star", "last_star")
    )
    return forecast.agg(*rmse_exprs).first().asDict()


def _build_features(panel: DataFrame) -> DataFrame:
    """Build point-in-time features for each row, with the agency's next date and rating."""
    window = agency_history()
    star = valid_star_or_null("quality_star")
    last_star = last(star, ignorenulls=True).over(window)
    financial_flag = when(has_roster(panel), col("any_financial_owner").cast("double"))
    is_financial = last(financial_flag, ignorenulls=True).over(window)

    def rolling_mean(window_size: int, value: Column) -> Column:
        return avg(value).over(window.rowsBetween(1 - window_size, 0))

    features = [
        last_star - NEUTRAL_STAR,
        try_divide(last_star - NEUTRAL_STAR, count(star).over(window)),
        rolling_mean(3, star) - last_star,
        rolling_mean(6, star) - last_star,
        avg(star).over(window) - last_star,
        rolling_mean(3, valid_star_or_null("survey_star")) - last_star,
        is_financial,
        is_financial - rolling_mean(5, financial_flag),
    ]
    latest_date = (
        panel.select("snapshot_date").distinct().agg(F.max("snapshot_date")).scalar()
    )
    return (
        panel.select(
            "ccn",
            lead("snapshot_date").over(window).alias("snapshot_date"),
            last_star.alias("last_star"),
            lead(star).over(window).alias("actual_star"),
            *(
                ifnull(value, lit(0.0)).alias(name)
                for name, value in zip(_FEATURES, features)
            ),
        )
        .dropna(subset=["snapshot_date", "last_star"])
        .withColumn("is_target", col("snapshot_date") == latest_date)
    )


def _fit(train_df: DataFrame) -> list[float]:
    """Fit the intercept and weights, rounded so that summation order cannot affect a forecast."""
    labelled = train_df.withColumn("label", col("actual_star") - col("last_star"))
    num_rows, min_label, max_label = labelled.agg(
        count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return [min_label or 0.0]
    examples = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        labelled
    )
    model = LinearRegression(solver="normal", regParam=_RIDGE_ROWS / num_rows).fit(
        examples
    )
    return [
        round(weight, _WEIGHT_DECIMALS)
        for weight in (model.intercept, *model.coefficients)
    ]
