"""Multiple imputation of suppressed ratings, pooled by Rubin's rules.

A rating is modelled as the sum of an agency effect, a date effect, a financial ownership effect and
noise. Each imputation redraws all four conditional on the published ratings, so the
between-imputation variance reflects the uncertainty due to suppression. Rows without a roster are
excluded because their ownership is unknown.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    sequence,
    sqrt,
    substring_index,
    try_divide,
    var_pop,
    var_samp,
    when,
)

from stakeline.functions.draws import normal_draw
from stakeline.functions.values import clamp
from stakeline.home_health import HIGHEST_STAR, LOWEST_STAR, RATINGS
from stakeline.models.fixed_effects import (
    FINANCIAL,
    WithinFit,
    financial_effects,
    fit_within,
    rostered_ratings,
)
from stakeline.operators.calendars import AGENCY_DATE
from stakeline.runtime.scratch import materialize
from stakeline.runtime.small_tables import create_small_dataframe

IMPUTATIONS = 10

_PANEL = ["model", "imputation"]
_DECIMALS = 4


def draw_suppressed_ratings(
    observations: DataFrame,
    num_imputations: int = IMPUTATIONS,
    financial_shift: float = 0.0,
    seed: int = 0,
) -> DataFrame:
    """Impute ``y`` for the suppressed rows of ``rostered_ratings``, once per ``imputation``.

    Each agency effect is drawn around the agency's mean, shrunk towards the population mean. The
    fewer ratings an agency has, the stronger the shrinkage. ``financial_shift`` is added to draws
    for rows with a financial owner, as a sensitivity analysis for ratings that were suppressed for
    being worse than the model predicts (missing not at random).
    """
    fitted = _with_drawn_parameters(observations, num_imputations, seed)
    agency_stats = materialize(
        fitted.groupBy(*_PANEL, "ccn").agg(
            avg(col("y") - col("explained")).alias("own_level"),
            count("y").alias("published"),
        ),
        "agency-levels",
    )
    population_stats = agency_stats.groupBy(*_PANEL).agg(
        avg("own_level").alias("common_level"),
        var_pop("own_level").alias("level_variance"),
    )
    signal = col("published") * col("level_variance")
    reliability = coalesce(try_divide(signal, signal + F.pow("noise", 2)), lit(0.0))
    seed_cols = [lit(seed), *_PANEL, "ccn"]
    agency_effect = (
        reliability * coalesce("own_level", lit(0.0))
        + (1 - reliability) * col("common_level")
        + sqrt((1 - reliability) * col("level_variance")) * normal_draw(*seed_cols)
    )
    rating = (
        agency_effect
        + col("explained")
        + col("noise") * normal_draw(*seed_cols, "snapshot_date")
        + when(col("term").isNotNull(), financial_shift).otherwise(0.0)
    )
    return (
        fitted.where(col("y").isNull())
        .join(agency_stats, [*_PANEL, "ccn"])
        .join(broadcast(population_stats), _PANEL)
        .withColumn("y", F.round(clamp(rating, LOWEST_STAR, HIGHEST_STAR), _DECIMALS))
        .select(*observations.columns, "imputation")
    )


def imputed_ratings(panel: DataFrame, num_imputations: int = IMPUTATIONS) -> DataFrame:
    """Return all imputed values of each suppressed rating, for analyses that pool them manually."""
    observations = materialize(rostered_ratings(panel), "observations")
    return draw_suppressed_ratings(observations, num_imputations).select(
        *AGENCY_DATE,
        col("model").alias("outcome"),
        "imputation",
        col("y").alias("rating"),
    )


def impute_suppressed_ratings(
    panel: DataFrame, num_imputations: int = IMPUTATIONS, financial_shift: float = 0.0
) -> DataFrame:
    """Compute the pooled and complete-case fixed-effects estimates for each rating.

    ``missing_information`` is the fraction of the pooled variance that is due to suppression.
    """
    observations = materialize(rostered_ratings(panel), "observations")
    imputed = materialize(
        draw_suppressed_ratings(observations, num_imputations, financial_shift), "draws"
    )
    panels = _completed_panels(observations, imputed, num_imputations)

    is_imputed_panel = ~col("model").endswith("/0")
    imputed_effect = when(is_imputed_panel, col("coefficient"))
    published_count = F.max(when(is_imputed_panel, 0).otherwise(col("observations")))
    between_var = (1 + 1 / num_imputations) * col("between_variance")
    total_var = col("within_variance") + between_var
    pooled = (
        financial_effects(panels)
        .groupBy(substring_index("model", "/", 1).alias("outcome"))
        .agg(
            F.max("observations").alias("observations"),
            (F.max("observations") - published_count).alias("imputed_ratings"),
            F.max(when(~is_imputed_panel, col("coefficient"))).alias(
                "complete_case_effect"
            ),
            avg(imputed_effect).alias("pooled_effect"),
            avg(when(is_imputed_panel, F.pow("std_error", 2))).alias("within_variance"),
            var_samp(imputed_effect).alias("between_variance"),
        )
        .withColumns(
            {
                "std_error": sqrt(total_var),
                "missing_information": try_divide(between_var, total_var),
            }
        )
    )
    outcomes = [(rating, num_imputations) for rating in RATINGS]
    return (
        create_small_dataframe(
            panel.sparkSession, outcomes, "outcome string, imputations int"
        )
        .join(pooled, "outcome", "left")
        .fillna(0, ["observations", "imputed_ratings"])
    )


def _completed_panels(
    observations: DataFrame, imputed: DataFrame, num_imputations: int
) -> DataFrame:
    """Stack the panels as models named ``<rating>/<imputation>``; 0 is the complete-case panel.

    Rows are repartitioned by agency before being exploded into each panel, to avoid shuffling the
    copies. The partition count is explicit because Spark would otherwise choose it from the data
    size before the explode.
    """
    num_partitions = int(
        observations.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    published = observations.where(col("y").isNotNull())
    return (
        published.withColumn("imputation", sequence(lit(0), lit(num_imputations)))
        .unionByName(imputed.withColumn("imputation", array("imputation")))
        .repartition(num_partitions, "ccn")
        .withColumn("imputation", explode("imputation"))
        .withColumn("model", concat_ws("/", *_PANEL))
    )


def _with_drawn_parameters(
    observations: DataFrame, num_imputations: int, seed: int
) -> DataFrame:
    """Replicate each row per imputation and add the sampled date and ownership effects."""
    panel_rows, date_rows = [], []
    for model, fit in fit_within(observations.where(col("y").isNotNull())).items():
        rng = np.random.default_rng([seed, RATINGS.index(model)])
        for imputation in range(1, num_imputations + 1):
            effects, noise_stddev = _draw_parameters(fit, rng)
            term_effect = effects.pop(FINANCIAL, 0.0)
            mean_date_effect = sum(effects.values()) / len(effects)
            panel_rows.append(
                (model, imputation, term_effect, mean_date_effect, noise_stddev)
            )
            date_rows += [
                (model, imputation, day, effect) for day, effect in effects.items()
            ]

    key_schema = "model string, imputation int"
    panel_params = create_small_dataframe(
        observations.sparkSession,
        panel_rows,
        f"{key_schema}, term_effect double, typical_date double, noise double",
    )
    date_effects = create_small_dataframe(
        observations.sparkSession,
        date_rows,
        f"{key_schema}, day string, date_effect double",
    )
    ownership_effect = when(col("term").isNotNull(), col("term_effect")).otherwise(0.0)
    return (
        observations.withColumn("day", col("snapshot_date").cast("string"))
        .join(broadcast(panel_params), "model")
        .join(broadcast(date_effects), [*_PANEL, "day"], "left")
        .withColumn(
            "explained", coalesce("date_effect", "typical_date") + ownership_effect
        )
    )


def _draw_parameters(fit: WithinFit, rng: np.random.Generator) -> tuple[dict, float]:
    """Sample the coefficients and noise standard deviation from their flat-prior posterior."""
    estimate = fit.coefficients()
    residual_ss = max(fit.total_squares - estimate @ fit.moments, 0.0)
    degrees_of_freedom = max(fit.observations - fit.agencies - fit.rank(), 1)
    noise_stddev = float(np.sqrt(residual_ss / rng.chisquare(degrees_of_freedom)))
    sample = estimate + noise_stddev * fit.inverse_root() @ rng.standard_normal(
        len(estimate)
    )
    return dict(zip(fit.columns, sample.tolist())), noise_stddev
