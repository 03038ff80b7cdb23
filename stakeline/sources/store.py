"""The snapshot store: Parquet partitioned as ``source_key=<key>/snapshot_date=<date>``.

Every snapshot keeps the columns it was published with, so the store has no common schema. A
snapshot is committed by a marker file, which is written after the data and lists the columns.
Folders left by an interrupted job have no marker, so readers skip them.
"""

import datetime as dt
import uuid
from collections import defaultdict
from collections.abc import Container, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from stakeline.runtime import files
from stakeline.runtime.concurrency import MAX_CONCURRENT_JOBS, map_concurrently
from stakeline.runtime.small_tables import collect_bounded, create_small_dataframe

SNAPSHOT_KEY_COLUMNS = ["source_key", "snapshot_date"]
METADATA_COLUMNS = [*SNAPSHOT_KEY_COLUMNS, "source_dataset_id", "row_ord"]

_METADATA_SCHEMA = (
    "source_key string, snapshot_date date, source_dataset_id string, row_ord bigint"
)
_MARKER_FILE = "_snapshot.json"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

SnapshotKey = tuple[str, dt.date]


@dataclass(frozen=True)
class SnapshotLineage:
    """Lineage metadata for a snapshot. Imported snapshots get a random ``fingerprint``."""

    fingerprint: str = field(default_factory=lambda: uuid.uuid4().hex)
    """A digest of the pages whose records are stored."""
    landed: str | None = None
    """A digest of all landed responses from which those pages were selected."""
    is_cut: bool = False
    """Whether the dataset was truncated by a page limit."""


@dataclass(frozen=True)
class Snapshot:
    """A fully written, committed snapshot."""

    source_key: str
    snapshot_date: dt.date
    folder: str
    columns: tuple[str, ...]
    origin: SnapshotLineage

    @property
    def key(self) -> SnapshotKey:
        return self.source_key, self.snapshot_date


def to_storage_column_name(column: str) -> str:
    """Map a snake-case name to its Parquet column, prefixing it if empty or reserved for metadata.

    Snake-case names never contain consecutive underscores, so the prefix cannot cause a collision.
    """
    return f"raw__{column}" if column in ("", *METADATA_COLUMNS) else column


def published_name(column: str) -> str:
    """Return the original column name, reversing :func:`to_storage_column_name`."""
    return column.removeprefix("raw__")


class SnapshotStore:
    """Reads and overwrites dated snapshots under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def snapshots(self, source_key: str | None = None) -> list[Snapshot]:
        """List the committed snapshots of one or all sources, oldest first within each source."""

        def load_metadata(folder: str) -> Snapshot:
            content = files.read_marker(self.spark, f"{folder}/{_MARKER_FILE}")
            columns = tuple(content.pop("columns"))
            return Snapshot(
                *_parse_snapshot_key(folder),
                folder,
                columns,
                SnapshotLineage(**content),
            )

        marker_paths = files.glob(
            self.spark, f"{self.root}/source_key=*/snapshot_date=*/{_MARKER_FILE}"
        )
        folders = (path.removesuffix(f"/{_MARKER_FILE}") for path in marker_paths)
        selected = [
            folder
            for folder in folders
            if source_key in (None, _parse_snapshot_key(folder)[0])
        ]
        with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
            return list(pool.map(load_metadata, selected))

    def read(self, snapshots: Iterable[Snapshot]) -> list[DataFrame]:
        """Read the snapshots into one DataFrame per distinct set of columns.

        The query plan grows with the number of schema changes, not the number of dates. Merging
        the schemas instead would hide columns dropped from a snapshot.
        """
        folders_by_columns = defaultdict(list)
        for snapshot in snapshots:
            folders_by_columns[snapshot.columns].append(snapshot.folder)
        return [
            self._scan(paths, columns) for columns, paths in folders_by_columns.items()
        ]

    def read_latest(self, source_key: str) -> DataFrame | None:
        """Return a source's latest snapshot, or None, without scanning older snapshots."""
        return next(iter(self.read(self.snapshots(source_key)[-1:])), None)

    def row_counts(self, keys: Container[SnapshotKey] | None = None) -> DataFrame:
        """Compute ``row_count`` from the files of the given committed snapshots (default: all)."""
        df = self._scan(
            [s.folder for s in self.snapshots() if keys is None or s.key in keys], ()
        )
        counts = collect_bounded(df.groupBy(*SNAPSHOT_KEY_COLUMNS).count(), "snapshots")
        schema = "source_key string, snapshot_date date, row_count bigint"
        return create_small_dataframe(self.spark, counts, schema)

    def write(
        self,
        df: DataFrame,
        lineage_by_key: Mapping[SnapshotKey, SnapshotLineage] | None = None,
    ) -> None:
        """Write string data with its metadata columns, overwriting only the snapshots in ``df``.

        ``lineage_by_key`` must cover every snapshot in ``df``. If omitted, the snapshot keys are
        collected from the data.
        """
        if lineage_by_key is None:
            keys = collect_bounded(
                df.select(*SNAPSHOT_KEY_COLUMNS).distinct(), "snapshots"
            )
            lineage_by_key = {tuple(key): SnapshotLineage() for key in keys}
        self.write_unmarked(df)
        columns = [name for name in df.columns if name not in METADATA_COLUMNS]
        dates = ",".join({date.isoformat() for _, date in lineage_by_key})

        def commit_snapshot(folder: str) -> None:
            content = {"columns": columns} | asdict(
                lineage_by_key[_parse_snapshot_key(folder)]
            )
            files.write_marker(self.spark, f"{folder}/{_MARKER_FILE}", content)

        folders = files.glob(
            self.spark, f"{self.root}/source_key=*/snapshot_date={{{dates}}}"
        )
        map_concurrently(
            self.spark,
            commit_snapshot,
            [f for f in folders if _parse_snapshot_key(f) in lineage_by_key],
        )

    def write_unmarked(self, df: DataFrame) -> None:
        """Write the data files for :meth:`write`. Readers ignore them until they are committed.

        Spark stages the files and swaps the partitions only after every task has succeeded, so a
        failed job leaves the existing snapshots intact.
        """
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*SNAPSHOT_KEY_COLUMNS).parquet(self.root)

    def _scan(self, folders: list[str], columns: tuple[str, ...]) -> DataFrame:
        if not folders:
            return create_small_dataframe(self.spark, [], _METADATA_SCHEMA)
        schema = StructType.fromDDL(_METADATA_SCHEMA)
        for name in columns:
            schema.add(name, StringType())
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.root)
            .parquet(*folders)
        )
        return df.to(schema)


def _parse_snapshot_key(folder: str) -> SnapshotKey:
    source, date = (
        unquote(segment.partition("=")[2]) for segment in folder.split("/")[-2:]
    )
    return "" if source == _HIVE_DEFAULT_PARTITION else source, dt.date.fromisoformat(
        date
    )
