"""Backfill a snapshot store with externally collected historical data."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from stakeline.operators.headers import as_text, normalize_headers
from stakeline.plans.project import Project
from stakeline.runtime import files
from stakeline.runtime.concurrency import map_concurrently
from stakeline.sources.outputs import overwrite
from stakeline.sources.side_tables import SIDE_TABLES
from stakeline.sources.store import (
    METADATA_COLUMNS,
    SnapshotStore,
    to_storage_column_name,
)
from stakeline.sources.tables import read_table


def import_snapshot_tables(
    store: SnapshotStore, tables: Mapping[str, DataFrame]
) -> None:
    """Import tables keyed by source, each containing multiple snapshot dates.

    Each table must have ``snapshot_date``, ``source_dataset_id`` and ``row_ord`` columns.
    """

    def import_table(source_key: str) -> None:
        df = tables[source_key].drop("loaded_at")
        store.write(_to_storage_schema(df.withColumn("source_key", lit(source_key))))

    map_concurrently(store.spark, import_table, tables)


def import_side_tables(project: Project, data_dir: str) -> None:
    """Copy any measure period, score and review tables from ``data_dir`` into the project."""
    for name in SIDE_TABLES:
        if files.exists(project.spark, f"{data_dir}/{name}.parquet"):
            overwrite(read_table(project.spark, data_dir, name), project.imported(name))


def import_snapshot_files(store: SnapshotStore, data_dir: str) -> int:
    """Import each standalone ``<source_key>__<date>.parquet`` file and return the file count.

    The snapshot date comes from the file name, and the file's row order is used as source order.
    """

    def import_file(path: str) -> None:
        source_key, _, date_str = (
            path.rpartition("/")[2].removesuffix(".parquet").rpartition("__")
        )
        df = store.spark.read.parquet(path)
        dataset_id = (
            "source_dataset_id" if "source_dataset_id" in df.columns else lit(None)
        )
        metadata = {
            "source_key": lit(source_key),
            "snapshot_date": lit(dt.date.fromisoformat(date_str)),
            "source_dataset_id": coalesce(dataset_id, lit("")),
            "row_ord": col("_metadata.row_index"),
        }
        store.write(_to_storage_schema(df.withColumns(metadata)))

    paths = files.glob(store.spark, f"{data_dir}/*__????-??-??.parquet")
    map_concurrently(store.spark, import_file, paths)
    return len(paths)


def _to_storage_schema(df: DataFrame) -> DataFrame:
    normalized = normalize_headers(df)
    value_exprs = [
        f"{as_text(name, data_type)} AS `{to_storage_column_name(name)}`"
        for name, data_type in normalized.dtypes
        if name not in METADATA_COLUMNS
    ]
    return normalized.selectExpr(*METADATA_COLUMNS, *value_exprs)
