"""Bootstrap confidence intervals for the event study."""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    lit,
    pandas_udf,
    percentile,
    pmod,
    posexplode,
    row_number,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from stakeline.analysis.events import get_rating_changes
from stakeline.models.kernels import resampled_sums
from stakeline.runtime.scratch import materialize

RESAMPLES = 2000
MIN_AGENCIES = 30
VALUES_PER_SHARD = 2000

_GROUP = ["outcome", "relative_wave"]


def bootstrap_rating_change(
    outcomes: DataFrame,
    num_resamples: int = RESAMPLES,
    seed: int = 0,
    values_per_shard: int = VALUES_PER_SHARD,
) -> DataFrame:
    """Compute 95% bootstrap percentile intervals for the mean rating change at each wave.

    Bounds are null for groups with fewer than ``MIN_AGENCIES`` agencies.

    Sampling agencies with replacement is equivalent to a multinomial draw from the histogram of
    their changes, so the cost scales with the number of distinct changes rather than agencies.
    Large histograms are split into shards that are resampled in separate tasks.
    """

    @pandas_udf("array<double>")
    def resample_shards(shards: pd.DataFrame) -> pd.Series:
        sums = [
            resampled_sums(*shard, num_resamples)
            for shard in shards.itertuples(index=False)
        ]
        return pd.Series(sums, dtype=object)

    histogram = materialize(
        get_rating_changes(outcomes).groupBy(*_GROUP, "change").count(), "changes"
    )
    group_stats = histogram.groupBy(*_GROUP).agg(
        F.sum("count").alias("agencies"),
        (F.sum(col("change") * col("count")) / F.sum("count")).alias("mean_change"),
        ceil(count("*") / values_per_shard).alias("shards"),
    )
    sharded = histogram.join(
        broadcast(group_stats.where(col("agencies") >= MIN_AGENCIES)), _GROUP
    ).groupBy(*_GROUP, pmod(F.hash("change"), "shards").alias("shard"))
    shard_window = Window.partitionBy(*_GROUP).orderBy("shard")
    full_window = shard_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    shard_metadata = sharded.agg(F.sum("count").alias("size")).withColumns(
        {
            "position": row_number().over(shard_window) - 1,
            "shard_sizes": collect_list("size").over(full_window),
            "seed": shiftrightunsigned(xxhash64(lit(seed), *_GROUP), 1),
        }
    )
    shard = struct("bars.change", "bars.count", "position", "shard_sizes", "seed")
    bounds = (
        sharded.agg(sort_array(collect_list(struct("change", "count"))).alias("bars"))
        .join(shard_metadata, [*_GROUP, "shard"])
        .select(*_GROUP, posexplode(resample_shards(shard)).alias("resample", "part"))
        .groupBy(*_GROUP, "resample")
        .agg(F.sum("part").alias("total"))
        .groupBy(*_GROUP)
        .agg(percentile("total", [0.025, 0.975]).alias("totals"))
    )
    return group_stats.join(bounds, _GROUP, "left").select(
        *_GROUP,
        "agencies",
        "mean_change",
        (col("totals")[0] / col("agencies")).alias("lower_bound"),
        (col("totals")[1] / col("agencies")).alias("upper_bound"),
    )
