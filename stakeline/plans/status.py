"""Report on the contents of a snapshot store and the changes made by a pull."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
    when,
)

from stakeline.home_health import PANEL_SOURCES
from stakeline.plans.project import Project
from stakeline.runtime.small_tables import create_small_dataframe
from stakeline.sources.store import (
    SNAPSHOT_KEY_COLUMNS,
    METADATA_COLUMNS,
    SnapshotStore,
    published_name,
)

log = logging.getLogger(__name__)


def status(project: Project) -> DataFrame:
    """Log the panel state and truncated snapshots, and return :func:`build_snapshot_inventory`."""
    if publication := project.publication():
        state = "current" if project.has_current_panel() else "out of date"
        log.info(
            "The panel was published by a %s and is %s.", publication["job"], state
        )
    else:
        log.info("The panel has not been built.")
    project.warn_of_cut_snapshots()
    return build_snapshot_inventory(project.store)


def build_snapshot_inventory(
    store: SnapshotStore, sources: Sequence[str] = PANEL_SOURCES
) -> DataFrame:
    """Return the snapshot count, latest date and raw row count per source, including empty ones."""
    return (
        create_small_dataframe(
            store.spark, [(source,) for source in sources], "source_key string"
        )
        .join(store.row_counts(), "source_key", "left")
        .groupBy("source_key")
        .agg(
            count("snapshot_date").alias("snapshot_count"),
            F.max("snapshot_date").alias("latest_date"),
            coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        )
    )


def classify_snapshot_changes(
    before_df: DataFrame, after_df: DataFrame, manifest_df: DataFrame
) -> DataFrame:
    """Classify snapshots as replaced, added or kept, given row counts before and after a pull."""
    outcome = (
        when(col("rows_before").isNull(), "added")
        .when(col("status") == "written", "replaced")
        .otherwise("kept")
    )
    return (
        after_df.withColumnRenamed("row_count", "rows_after")
        .join(
            before_df.withColumnRenamed("row_count", "rows_before"),
            SNAPSHOT_KEY_COLUMNS,
            "left",
        )
        .join(
            manifest_df.select(*SNAPSHOT_KEY_COLUMNS, "status"),
            SNAPSHOT_KEY_COLUMNS,
            "left",
        )
        .select(
            *SNAPSHOT_KEY_COLUMNS, outcome.alias("outcome"), "rows_before", "rows_after"
        )
        .fillna(0, "rows_before")
    )


def profile_columns(store: SnapshotStore) -> DataFrame:
    """Compute row, non-null, distinct and character counts for each column of each snapshot."""

    def unpivot_columns(df: DataFrame) -> DataFrame:
        data_cols = [name for name in df.columns if name not in METADATA_COLUMNS]
        stack_args = ", ".join(
            f"'{published_name(name)}', `{name}`" for name in data_cols
        )
        return df.selectExpr(
            *SNAPSHOT_KEY_COLUMNS, f"stack({len(data_cols)}, {stack_args})"
        )

    schema = "source_key string, snapshot_date date, column_name string, value string"
    empty_df = create_small_dataframe(store.spark, [], schema)
    snapshots_with_columns = [
        snapshot for snapshot in store.snapshots() if snapshot.columns
    ]
    return (
        reduce(
            DataFrame.union,
            map(unpivot_columns, store.read(snapshots_with_columns)),
            empty_df,
        )
        .groupBy(*SNAPSHOT_KEY_COLUMNS, "column_name")
        .agg(
            count("*").alias("row_count"),
            count("value").alias("filled_count"),
            count_distinct("value").alias("distinct_count"),
            coalesce(F.sum(length("value")), lit(0)).alias("total_chars"),
        )
    )
