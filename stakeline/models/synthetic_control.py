"""Synthetic control estimates of each acquired agency's counterfactual care rating.

Fitting every acquired agency against every control would cost O(acquired * controls). Instead, each
cohort bins all controls into a fixed grid of donor pools by pre-event rating level and trend. An
agency's synthetic control is a convex combination of the pools' mean paths, and therefore a
weighted average of all controls, at a per-agency cost independent of the number of controls.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnan,
    lit,
    map_from_entries,
    posexplode,
    rint,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from stakeline.analysis.events import add_event_columns
from stakeline.functions.values import clamp, valid_star_or_null
from stakeline.models.kernels import synthetic_paths
from stakeline.runtime.scratch import materialize, spread
from stakeline.runtime.skew import join_lookup
from stakeline.runtime.small_tables import collect_bounded

MIN_WAVES_BEFORE = 2
RIDGE = 0.5
MAX_DUALITY_GAP = 1e-12

_POOL_WIDTH = 0.5
_MIN_FIT_ERROR = 0.05


def synthetic_control_effects(
    panel: DataFrame, max_gap: float = MAX_DUALITY_GAP
) -> DataFrame:
    """Return each acquired agency's actual and synthetic post-event means and their difference.

    Every control is also fitted as a placebo for every cohort, against leave-one-out donor pools.
    ``p_value`` is the fraction of those placebos, plus the agency itself, whose post/pre RMSE ratio
    is at least the agency's. Agencies with too few ratings or no controls get null estimates.
    Each fit is solved to a duality gap of ``max_gap``, and the job fails if any does not converge.
    """
    rating = struct("wave", valid_star_or_null("quality_star"))
    agencies = materialize(
        add_event_columns(panel)
        .where(col("is_control") | col("event_date").isNotNull())
        .groupBy("ccn", "is_control", "event_date")
        .agg(
            F.max(col("wave") - col("relative_wave")).alias("event_wave"),
            F.max("wave").alias("last_wave"),
            map_from_entries(collect_list(rating)).alias("ratings"),
        ),
        "rating-paths",
    )
    units = _build_cohort_units(agencies)
    fitted = materialize(
        _compute_fit_errors(
            _with_synthetic_controls(units, _aggregate_donor_pools(units), max_gap)
        ),
        "synthetic-fits",
    )
    acquired = agencies.where(~col("is_control")).select("ccn", "event_date")
    return acquired.join(_with_p_values(fitted), "ccn", "left").select(
        "ccn",
        "event_date",
        "pre_waves",
        "post_waves",
        "effective_donors",
        "pre_rmse",
        "actual_star",
        (col("actual_star") - col("effect")).alias("synthetic_star"),
        "effect",
        "rmse_ratio",
        "placebos",
        "placebo_effect",
        "p_value",
    )


def _build_cohort_units(agencies: DataFrame) -> DataFrame:
    """Assign acquired agencies to their own cohort, and controls to a donor pool in each cohort."""
    cohorts, last_wave = agencies.agg(
        collect_set("event_wave"), F.max("last_wave")
    ).first()
    path = transform(
        lit(list(range((last_wave or 0) + 1))), lambda w: col("ratings")[w]
    )
    unit_cohorts = when(col("is_control"), lit(cohorts)).otherwise(array("event_wave"))
    level = col("level")
    trend = clamp(
        F.round((_mean(F.slice("before", -2, 2)) - level) / _POOL_WIDTH), -1, 1
    )
    pool = (3 * F.round(level / _POOL_WIDTH) + trend).cast("int")
    return (
        spread(agencies)
        .select("ccn", "is_control", "event_wave", path.alias("path"))
        .withColumn("event_wave", explode(unit_cohorts))
        .withColumn("before", array_compact(_before_event(col("path"))))
        .where(size("before") >= MIN_WAVES_BEFORE)
        .withColumn("level", _mean(col("before")))
        .withColumn("pool", when(col("is_control"), pool).otherwise(-1))
    )


def _aggregate_donor_pools(units: DataFrame) -> dict[int, dict[str, np.ndarray]]:
    """Collect the per-cohort sums needed for each pool's full and leave-one-out mean paths."""
    sums = (
        units.where("is_control")
        .select("event_wave", "pool", "level", posexplode("path").alias("wave", "star"))
        .groupBy("event_wave", "pool", "wave")
        .agg(
            count("*").alias("members"),
            _exact_sum(col("level")).alias("level_sum"),
            count("star").alias("rated"),
            _exact_sum(coalesce("star", "level") - col("level")).alias("deviation_sum"),
        )
    )
    sums_pdf = pd.DataFrame(
        collect_bounded(sums, "donor pool sums"), columns=sums.columns
    )
    pools = {}
    for event_wave, cohort in sums_pdf.groupby("event_wave"):
        pivoted = cohort.pivot(index="pool", columns="wave")
        pools[event_wave] = {
            "pool": pivoted.index.to_numpy(),
            **{name: pivoted[name][0].to_numpy() for name in ("members", "level_sum")},
            **{name: pivoted[name].to_numpy() for name in ("rated", "deviation_sum")},
        }
    return pools


def _with_synthetic_controls(
    units: DataFrame, pools: dict[int, dict[str, np.ndarray]], max_gap: float
) -> DataFrame:
    def fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for wave, cohort in batch.groupby("event_wave"):
                paths = np.stack(cohort["path"])
                pool_ids = cohort["pool"].to_numpy()
                synthetic, donors = synthetic_paths(
                    paths, pool_ids, pools[wave], wave, RIDGE, max_gap
                )
                yield cohort.assign(twin=list(synthetic), effective_donors=donors)

    with_donors = units.where(col("event_wave").isin(*map(int, pools)))
    return with_donors.select(
        "ccn", "is_control", "event_wave", "pool", "path"
    ).mapInPandas(
        fit_batches,
        "ccn string, is_control boolean, event_wave int, pool int, path array<double>, "
        "twin array<double>, effective_donors double",
    )


def _compute_fit_errors(fitted: DataFrame) -> DataFrame:
    def drop_missing(values: Column) -> Column:
        return F.filter(values, lambda value: value.isNotNull() & ~isnan(value))

    def after_event(values: Column) -> Column:
        return drop_missing(F.slice(values, col("event_wave") + 1, size(values)))

    def rmse(residuals_col: str) -> Column:
        return sqrt(_mean(transform(residuals_col, lambda x: x * x)))

    residuals = zip_with("path", "twin", lambda actual, synthetic: actual - synthetic)
    return (
        fitted.withColumns(
            {
                "before": drop_missing(_before_event(residuals)),
                "after": after_event(residuals),
            }
        )
        .where(size("after") > 0)
        .select(
            "ccn",
            "is_control",
            "event_wave",
            "effective_donors",
            size("before").alias("pre_waves"),
            size("after").alias("post_waves"),
            rmse("before").alias("pre_rmse"),
            _mean(after_event(col("path"))).alias("actual_star"),
            _mean(col("after")).alias("effect"),
            F.round(
                rmse("after") / greatest(rmse("before"), lit(_MIN_FIT_ERROR)), 3
            ).alias("rmse_ratio"),
        )
    )


def _with_p_values(fitted: DataFrame) -> DataFrame:
    """Add p-values by ranking acquired agencies among their cohort's placebos.

    RMSE ratios are rounded and bounded, so their cardinality is low.
    """
    cohort_window = Window.partitionBy("event_wave")
    placebo_count = F.sum("placebos").over(cohort_window)
    extreme_count = F.sum("placebos").over(cohort_window.orderBy(desc("rmse_ratio")))
    ranks = (
        fitted.groupBy("event_wave", "rmse_ratio")
        .agg(
            count_if("is_control").alias("placebos"),
            F.sum(when(col("is_control"), col("effect"))).alias("effects"),
        )
        .select(
            "event_wave",
            "rmse_ratio",
            placebo_count.alias("placebos"),
            try_divide(F.sum("effects").over(cohort_window), placebo_count).alias(
                "placebo_effect"
            ),
            ((extreme_count + 1) / (placebo_count + 1)).alias("p_value"),
        )
    )
    return join_lookup(
        fitted.where(~col("is_control")), ranks, ["event_wave", "rmse_ratio"]
    )


def _before_event(values: Column) -> Column:
    return F.slice(values, 1, col("event_wave"))


def _mean(values: Column) -> Column:
    return try_divide(aggregate(values, lit(0.0), lambda acc, x: acc + x), size(values))


def _exact_sum(value: Column) -> Column:
    """Sum star-scale values in fixed point (six decimals) so the result is order-independent."""
    return F.sum(rint(value * 1e6).cast("bigint")) / 1e6
