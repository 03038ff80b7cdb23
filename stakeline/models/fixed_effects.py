"""Least-squares regression with two-way (agency and date) fixed effects.

Agency effects are absorbed by demeaning every column within each agency. The remaining design has
one column per date and treatment term, so its normal equations are small. Two aggregations compute
them exactly and without iteration, even for an unbalanced panel.

Input rows have ``model``, ``ccn``, ``snapshot_date``, the outcome ``y`` and ``term``, which names
the row's single active treatment indicator or is null. All models are fitted in the same pass.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    covar_pop,
    explode,
    lit,
    nullif,
    sort_array,
    sqrt,
    when,
)

from stakeline.analysis.events import unpivot_outcomes, add_event_columns
from stakeline.functions.values import clamp, is_finite
from stakeline.home_health import RATINGS
from stakeline.operators.calendars import AGENCY_DATE
from stakeline.operators.panel import has_roster
from stakeline.runtime.concurrency import map_concurrently
from stakeline.runtime.scratch import materialize
from stakeline.runtime.small_tables import collect_bounded, create_small_dataframe

FINANCIAL = "financial"
FIRST_BIN, BASE_BIN, LAST_BIN = -4, -1, 8

_ZERO_EIGENVALUE = 1e-11
_ZERO_LOADING = 1e-7


@dataclass(frozen=True)
class WithinFit:
    """The normal equations of one model. Columns are named by ISO date or by term."""

    columns: list[str]
    gram: np.ndarray
    moments: np.ndarray
    rows_per_column: np.ndarray
    observations: int
    agencies: int
    total_squares: float

    def inverse_root(self) -> np.ndarray:
        """Return a matrix R such that R R' is a generalized inverse of ``gram``."""
        scale, eigvals, eigvecs = self._spectrum()
        nonzero = eigvals > _ZERO_EIGENVALUE
        return (
            scale[:, None]
            * (eigvecs[:, nonzero] / np.sqrt(eigvals[nonzero]))
            @ eigvecs[:, nonzero].T
        )

    def rank(self) -> int:
        """Return the number of linearly independent columns."""
        return int((self._spectrum()[1] > _ZERO_EIGENVALUE).sum())

    def coefficients(self) -> np.ndarray:
        """Return a least-squares solution. Only the entries in :meth:`determined` are identified."""
        root = self.inverse_root()
        return root @ (root.T @ self.moments)

    def determined(self) -> dict[str, float]:
        """Return the identified coefficients, which are equal in every least-squares solution."""
        _, eigvals, eigvecs = self._spectrum()
        null_space_loadings = np.linalg.norm(
            eigvecs[:, eigvals <= _ZERO_EIGENVALUE], axis=1
        )
        solution = zip(self.columns, self.coefficients().tolist(), null_space_loadings)
        return {
            column: value
            for column, value, loading in solution
            if loading < _ZERO_LOADING
        }

    def _spectrum(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scale = 1 / np.sqrt(self.rows_per_column)
        return scale, *np.linalg.eigh(self.gram * np.outer(scale, scale))


def fit_within(observations: DataFrame) -> dict[str, WithinFit]:
    """Build the normal equations for every model that has observations.

    The demeaning correction to the Gram matrix depends only on which columns an agency has rows
    in, so agencies are counted by that pattern before it is exploded.
    """
    day = _snapshot_date_string()
    demeaned_y = col("y") - avg("y").over(Window.partitionBy("model", "ccn"))
    cell_stats = (
        observations.withColumn("y", demeaned_y)
        .groupBy("model", day.alias("day"), "term")
        .agg(
            count("*").alias("rows"),
            F.sum("y").alias("moment"),
            F.sum(F.pow("y", 2)).alias("squares"),
        )
    )
    pattern = sort_array(concat(collect_list(day), collect_list("term")))
    corrections = (
        observations.groupBy("model", "ccn")
        .agg(pattern.alias("pattern"), count("*").alias("rows"))
        .groupBy("model", "pattern", "rows")
        .count()
        .withColumn("first", explode("pattern"))
        .withColumn("second", explode("pattern"))
        .groupBy("model", "first", "second")
        .agg(F.sum(col("count") / col("rows")).alias("amount"))
    )
    entries_by_model = defaultdict(lambda: ([], []))
    collected = map_concurrently(
        observations.sparkSession,
        lambda df: collect_bounded(df, "matrix entries"),
        [cell_stats, corrections],
    )
    for i, entries in enumerate(collected):
        for entry in entries:
            entries_by_model[entry.model][i].append(entry)
    return {
        model: _build_normal_equations(*parts)
        for model, parts in entries_by_model.items()
    }


def financial_effects(observations: DataFrame) -> DataFrame:
    """Estimate each model's ``FINANCIAL`` coefficient and its agency-clustered standard error.

    Both are null when the term is absent or collinear with the agency and date effects.
    """
    spark = observations.sparkSession
    estimates, date_effects = [], []
    for model, fit in fit_within(observations).items():
        effect = fit.determined().get(FINANCIAL)
        estimates.append((model, fit.observations, fit.agencies, effect))
        if effect is not None:
            root, term_index = fit.inverse_root(), fit.columns.index(FINANCIAL)
            influence = root @ root[term_index]
            date_effects += [
                (
                    model,
                    column,
                    float(coef),
                    effect,
                    float(col_influence),
                    float(influence[term_index]),
                )
                for column, coef, col_influence in zip(
                    fit.columns, fit.coefficients(), influence
                )
            ]

    fitted_effects = create_small_dataframe(
        spark,
        date_effects,
        "model string, day string, date_effect double, term_effect double, "
        "date_influence double, term_influence double",
    )
    treatment = col("term").isNotNull().cast("int")
    residual = col("y") - col("date_effect") - treatment * col("term_effect")
    influence = col("date_influence") + treatment * col("term_influence")
    std_errors = (
        observations.withColumn("day", _snapshot_date_string())
        .join(broadcast(fitted_effects), ["model", "day"])
        .groupBy("model", "ccn")
        .agg((count("*") * covar_pop(influence, residual)).alias("score"))
        .groupBy("model")
        .agg(sqrt(F.sum(F.pow("score", 2))).alias("std_error"))
    )
    schema = "model string, observations bigint, agencies bigint, coefficient double"
    return create_small_dataframe(spark, estimates, schema).join(
        std_errors, "model", "left"
    )


def rostered_ratings(panel: DataFrame) -> DataFrame:
    """Unpivot rows that have a roster into one model per rating. Non-finite ``y`` becomes null."""
    ratings = unpivot_outcomes("y", lambda rating: when(is_finite(rating), col(rating)))
    term = when(col("any_financial_owner"), FINANCIAL).alias("term")
    observations = panel.where(has_roster(panel)).select(*AGENCY_DATE, term, ratings)
    return observations.withColumnRenamed("outcome", "model")


def fixed_effects_estimate(panel: DataFrame) -> DataFrame:
    """Estimate a financial owner's within-agency effect on each rating, net of date effects."""
    observations = materialize(
        rostered_ratings(panel).where(col("y").isNotNull()), "observations"
    )
    outcomes = create_small_dataframe(
        panel.sparkSession, [(rating,) for rating in RATINGS], "model string"
    )
    return (
        outcomes.join(financial_effects(observations), "model", "left")
        .fillna(0, ["observations", "agencies"])
        .withColumnRenamed("model", "outcome")
    )


def event_study_regression(panel: DataFrame) -> DataFrame:
    """Estimate an acquisition's lead and lag effects relative to the prior wave and the controls.

    Waves beyond ``FIRST_BIN`` and ``LAST_BIN`` are pooled into those endpoint bins. Lead
    coefficients far from zero indicate pre-trends among the acquired agencies.
    """
    event_bin = clamp(col("relative_wave"), FIRST_BIN, LAST_BIN)
    term = nullif(event_bin, lit(BASE_BIN)).cast("string").alias("term")
    observations = (
        add_event_columns(panel)
        .where(col("is_control") | col("event_date").isNotNull())
        .select(*AGENCY_DATE, term, unpivot_outcomes("y"))
        .where(is_finite("y"))
        .withColumnRenamed("outcome", "model")
    )
    fits = fit_within(materialize(observations, "observations"))

    estimates = []
    for outcome in RATINGS:
        fit = fits.get(outcome)
        counts = dict(zip(fit.columns, fit.rows_per_column)) if fit else {}
        effects = fit.determined() if fit else {}
        estimates += [
            (outcome, bin_id, int(counts.get(str(bin_id), 0)), effects.get(str(bin_id)))
            for bin_id in range(FIRST_BIN, LAST_BIN + 1)
            if bin_id != BASE_BIN
        ]
    schema = "outcome string, event_bin int, observations bigint, coefficient double"
    return create_small_dataframe(panel.sparkSession, estimates, schema)


def _build_normal_equations(cell_stats: list[Row], corrections: list[Row]) -> WithinFit:
    days = sorted({cell.day for cell in cell_stats})
    columns = days + sorted({cell.term for cell in cell_stats} - {None})
    column_index = {column: position for position, column in enumerate(columns)}
    raw_gram, gram_correction = np.zeros((2, len(columns), len(columns)))
    moments = np.zeros(len(columns))
    for cell in cell_stats:
        indices = [
            column_index[column]
            for column in (cell.day, cell.term)
            if column is not None
        ]
        raw_gram[np.ix_(indices, indices)] += cell.rows
        moments[indices] += cell.moment
    for entry in corrections:
        gram_correction[column_index[entry.first], column_index[entry.second]] = (
            entry.amount
        )
    return WithinFit(
        columns=columns,
        gram=raw_gram - gram_correction,
        moments=moments,
        rows_per_column=raw_gram.diagonal(),
        observations=sum(cell.rows for cell in cell_stats),
        agencies=round(gram_correction.diagonal()[: len(days)].sum()),
        total_squares=sum(cell.squares for cell in cell_stats),
    )


def _snapshot_date_string() -> Column:
    return col("snapshot_date").cast("string")
