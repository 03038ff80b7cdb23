"""K-means clustering of rating trajectories by each agency's level, drift and volatility.

A single k-means run can converge to a poor local optimum, so multiple restarts are computed in the
same aggregations. Coordinates are integer multiples of ``_FIXED_POINT_UNIT``. Their sums are exact,
so the clusters do not depend on partitioning, and points that differ only by floating-point error
are treated as identical.
"""

import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    expr,
    from_json,
    lit,
    log,
    min_by,
    posexplode,
    rint,
    stddev_pop,
    struct,
)

from stakeline.errors import StakelineError
from stakeline.functions.draws import uniform_draw
from stakeline.runtime.scratch import materialize
from stakeline.runtime.small_tables import collect_bounded

CLUSTERS = 4
RESTARTS = 32
MAX_PASSES = 500

# Maps each standardized column to its source column in ``quality_drift_slopes``.
_AXES = {
    "level_z": "mean_star",
    "drift_z": "slope_per_year",
    "volatility_z": "star_stddev",
}
_FIXED_POINT_UNIT = 1e-7
_ZERO_SPREAD_TOLERANCE = 1e-12
_CONVERGENCE_TOLERANCE = 2e-3

Centres = list[list[int]]


def rating_trajectory_clusters(
    slopes: DataFrame, num_clusters: int = CLUSTERS
) -> DataFrame:
    """Standardize the three measures and assign ``cluster_id``, in ascending order of level."""
    points = materialize(_standardize(materialize(slopes, "slopes")), "points")
    centres = _fit_best_centres(points, _init_centres(points, num_clusters))
    assigned = _assign_nearest_cluster(points, [centres])
    profiles = assigned.groupBy("cluster").agg(
        _mean("level_z"), F.min("ccn").alias("ccn")
    )
    ranked = sorted(
        collect_bounded(profiles, "clusters"), key=lambda row: (row.level_z, row.ccn)
    )
    cluster_id = array_position(lit([row.cluster for row in ranked]), col("cluster"))
    return assigned.select(
        "ccn",
        *((col(axis) * _FIXED_POINT_UNIT).alias(axis) for axis in _AXES),
        cluster_id.cast("int").alias("cluster_id"),
    )


def _standardize(slopes: DataFrame) -> DataFrame:
    moments = slopes.agg(
        *(struct(avg(m), stddev_pop(m)) for m in _AXES.values())
    ).first()
    z_cols = []
    for (axis, measure), (mean, stddev) in zip(_AXES.items(), moments):
        has_variance = stddev is not None and stddev > _ZERO_SPREAD_TOLERANCE * max(
            abs(mean), 1
        )
        z = (col(measure) - mean) / stddev if has_variance else lit(0.0)
        z_cols.append(
            coalesce(rint(z / _FIXED_POINT_UNIT).try_cast("bigint"), lit(0)).alias(axis)
        )
    return slopes.select("ccn", *z_cols)


def _init_centres(points: DataFrame, num_clusters: int) -> list[Centres]:
    """Initialize the centres of every restart with k-means++.

    Points are sampled in proportion to their squared distance from the nearest existing centre.
    """
    run_centres: list[Centres] = [[] for _ in range(RESTARTS)]
    for step in range(num_clusters):
        sampling_key = -log(uniform_draw("ccn", "run", lit(step))) / col("distance")
        sampled_centres = (
            _assign_nearest_cluster(points, run_centres)
            .where(col("distance") > 0)
            .groupBy("run")
            .agg(*(min_by(axis, sampling_key) for axis in _AXES))
        )
        for run, *centre in collect_bounded(sampled_centres, "restarts"):
            run_centres[run].append(centre)
    return run_centres


def _fit_best_centres(points: DataFrame, run_centres: list[Centres]) -> Centres:
    """Return the centres of the best assignment with no empty clusters across all runs.

    Each run iterates Lloyd's algorithm until the relative reduction in its own within-cluster sum
    of squares (inertia) is at most ``_CONVERGENCE_TOLERANCE``.
    """
    best_centres = run_centres[0]
    best_explained_ss = -1
    for _ in range(MAX_PASSES):
        summary = (
            _assign_nearest_cluster(points, run_centres)
            .groupBy("run", "cluster")
            .agg(count("*"), F.sum("distance"), *map(_mean, _AXES))
        )
        means, explained_ss = defaultdict(list), defaultdict(int)
        gain, inertia = defaultdict(int), defaultdict(float)
        for run, cluster, size, distance, *mean in sorted(
            collect_bounded(summary, "clusters")
        ):
            means[run].append(mean)
            explained_ss[run] += size * sum(coordinate**2 for coordinate in mean)
            gain[run] += size * sum(
                (a - b) ** 2 for a, b in zip(mean, run_centres[run][cluster - 1])
            )
            inertia[run] += distance

        valid_runs = [run for run in means if len(means[run]) == len(run_centres[run])]
        for run in valid_runs:
            # The total sum of squares is fixed, so a higher explained sum means lower inertia.
            if explained_ss[run] > best_explained_ss:
                best_centres = run_centres[run]
                best_explained_ss = explained_ss[run]
        run_centres = [
            means[run]
            for run in valid_runs
            if gain[run] > _CONVERGENCE_TOLERANCE * inertia[run]
        ]
        if not run_centres:
            return best_centres
    raise StakelineError(
        f"{len(run_centres)} runs of k-means did not converge in {MAX_PASSES} passes."
    )


def _assign_nearest_cluster(points: DataFrame, run_centres: list[Centres]) -> DataFrame:
    """Return one row per point and ``run`` with the nearest ``cluster`` and squared ``distance``."""
    centres_array = from_json(
        lit(json.dumps(run_centres)), "array<array<array<double>>>"
    )
    distance_exprs = [
        " + ".join(
            f"pow({axis} - centres[{cluster}][{i}], 2)" for i, axis in enumerate(_AXES)
        )
        for cluster in range(len(run_centres[0]))
    ]
    return (
        points.select("*", posexplode(centres_array).alias("run", "centres"))
        .withColumn("distances", expr(f"array({', '.join(distance_exprs) or '1d'})"))
        .withColumn("distance", array_min("distances"))
        .withColumn("cluster", array_position("distances", col("distance")))
    )


def _mean(axis: str) -> Column:
    return F.round(avg(col(axis).cast("decimal(20, 0)"))).cast("bigint").alias(axis)
