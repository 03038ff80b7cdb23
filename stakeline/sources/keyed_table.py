"""Upserts on plain Parquet, for tables maintained by incremental and streaming jobs.

A table is partitioned by its date key or, if it has none, by a hash of its keys. Each upsert writes
only its changed rows to ``version=<n>/part=<p>`` folders, then writes a commit marker listing the
active folders of every partition. Readers merge those folders, taking the latest row for each key.
Upserts are therefore atomic and idempotent: a partial write is invisible and an already committed
version is skipped, so batches are safe to replay.
"""

import datetime as dt
from collections.abc import Collection, Iterable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, desc, lit, pmod
from pyspark.sql.types import StructType

from stakeline.errors import MissingInputError, StakelineError
from stakeline.runtime import files
from stakeline.runtime.skew import deduplicate_by_key, join_lookup
from stakeline.runtime.small_tables import create_small_dataframe

MAX_FOLDERS_PER_PART = 16
NUM_HASH_BUCKETS = 16
# Number of recent versions whose folders are retained, since readers may still be using them.
VERSIONS_KEPT = 4

_MARKER_FILE = "_version.json"
_METADATA_COLUMNS = _VERSION, _IS_WITHDRAWN = "_version", "_is_withdrawn"


class KeyedTable:
    """A single-writer table with one row per key. A ``small`` table has a single partition."""

    def __init__(
        self, spark: SparkSession, folder: str, keys: Sequence[str], small: bool = False
    ):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self._small = small
        self._own_folders: set[str] = set()

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        marker_paths = files.glob(self.spark, f"{self.folder}/version=*/{_MARKER_FILE}")
        return sorted(
            int(path.split("/")[-2].partition("=")[2]) for path in marker_paths
        )

    def note(self) -> dict:
        """Return the input metadata of the latest upsert, or an empty dict if there is none."""
        versions = self.versions()
        return self._marker(versions[-1])["note"] if versions else {}

    def read(
        self, keys_df: DataFrame | None = None, dates: Collection[dt.date] | None = None
    ) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``keys_df``.

        ``keys_df`` has a subset of the key columns and must not contain unbounded duplicates. It
        is applied before versions are merged, so only matching rows are shuffled. For a table
        keyed by date, ``dates`` prunes partitions so that files for other dates are never opened.
        """
        versions = self.versions()
        if not versions:
            raise MissingInputError(f"Nothing has been written to {self.folder} yet.")
        marker = self._marker(versions[-1])
        selected_parts = marker["parts"] if dates is None else set(map(str, dates))
        partition_folders = [
            folders
            for part, folders in marker["parts"].items()
            if part in selected_parts
        ]
        return self._current(partition_folders, marker, keys_df).drop(
            *_METADATA_COLUMNS
        )

    def improvements(
        self, df: DataFrame, order_col: str, dates: Collection[dt.date] | None = None
    ) -> DataFrame:
        """Return each key's row with the lowest ``order_col``, if new or lower than the stored one.

        For a table keyed by date, ``dates`` lists the dates in ``df`` for partition pruning.
        """
        candidates = df.withColumn("_is_new", lit(True))
        if self.versions():
            stored = self.read(df.select(*self.keys).distinct(), dates)
            stored_candidates = stored.select(*self.keys, order_col)
            candidates = candidates.unionByName(
                stored_candidates, allowMissingColumns=True
            )
        deduplicated = deduplicate_by_key(
            candidates, self.keys, [order_col, asc_nulls_first("_is_new")]
        )
        return deduplicated.where("_is_new").drop("_is_new")

    def written_by(self, version: int) -> DataFrame:
        """Return the rows upserted in ``version``, excluding tombstones."""
        marker = self._marker(version)
        changes = self._scan(marker["changes"], marker)
        return changes.where(~col(_IS_WITHDRAWN)).drop(*_METADATA_COLUMNS)

    def upsert(
        self,
        df: DataFrame,
        version: int,
        withdrawn: DataFrame | None = None,
        note: dict | None = None,
    ) -> None:
        """Atomically upsert the rows in ``df`` and delete the keys in ``withdrawn``.

        Keys must be unique across both DataFrames. A partition that would exceed
        ``MAX_FOLDERS_PER_PART`` active folders is compacted into one folder. Other partitions are
        neither read nor rewritten.
        """
        versions = self.versions()
        if version in versions:
            return
        if versions and version < versions[-1]:
            raise StakelineError(
                f"{self.folder} is at version {versions[-1]} and cannot go back to {version}."
            )
        changes = df.withColumn(_IS_WITHDRAWN, lit(False))
        if withdrawn is not None:
            tombstones = withdrawn.select(*self.keys, lit(True).alias(_IS_WITHDRAWN))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn(_VERSION, lit(version).cast("bigint"))

        written = self._write(changes, f"version={version}")
        marker = {
            "schema": changes.schema.jsonValue(),
            "changes": list(written.values()),
        }
        parts = self._marker(versions[-1])["parts"] if versions else {}
        parts |= {
            part: [*parts.get(part, []), folder] for part, folder in written.items()
        }
        if to_compact := [
            part for part in written if len(parts[part]) > MAX_FOLDERS_PER_PART
        ]:
            merged = self._current([parts.pop(part) for part in to_compact], marker)
            compacted = self._write(merged, f"version={version}/compacted")
            parts |= {part: [folder] for part, folder in compacted.items()}
        content = marker | {"parts": parts, "note": note or {}}
        files.write_marker(
            self.spark, f"{self.folder}/version={version}/{_MARKER_FILE}", content
        )
        self._retire_own_folders([*versions, version][-VERSIONS_KEPT:])

    def _part(self, df: DataFrame) -> Column:
        if self._small:
            return lit(0)
        date_keys = [
            name for name, dtype in df.dtypes if name in self.keys and dtype == "date"
        ]
        return (
            col(date_keys[0])
            if date_keys
            else pmod(F.hash(*self.keys), lit(NUM_HASH_BUCKETS))
        )

    def _write(self, df: DataFrame, place: str) -> dict[str, str]:
        """Write ``df`` by partition and return the folder of each non-empty partition."""
        writer = df.withColumn("part", self._part(df).cast("string")).write.partitionBy(
            "part"
        )
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(f"{self.folder}/{place}")
        paths = files.glob(self.spark, f"{self.folder}/{place}/part=*")
        parts = [path.rpartition("=")[2] for path in paths]
        folders = {part: f"{place}/part={part}" for part in parts}
        self._own_folders.update(folders.values())
        return folders

    def _retire_own_folders(self, retained_versions: list[int]) -> None:
        """Delete folders that no retained version references, but only if this instance wrote them."""
        unreferenced = set(self._own_folders)
        for marker in map(self._marker, retained_versions):
            unreferenced -= {*marker["changes"], *chain(*marker["parts"].values())}
        for folder in unreferenced:
            file_system, path = files.resolve_hadoop_path(
                self.spark, f"{self.folder}/{folder}"
            )
            file_system.delete(path, True)
        self._own_folders -= unreferenced

    def _current(
        self, parts: list[list[str]], marker: dict, keys_df: DataFrame | None = None
    ) -> DataFrame:
        base = self._scan((folders[0] for folders in parts), marker)
        deltas = self._scan(chain(*(folders[1:] for folders in parts)), marker)
        if keys_df is not None:
            base, deltas = (
                join_lookup(df, keys_df, keys_df.columns, "left_semi")
                for df in (base, deltas)
            )
        # A partition's base (oldest) folder is not shuffled as long as its deltas are small.
        unchanged = join_lookup(base, deltas.select(*self.keys), self.keys, "left_anti")
        if any(len(folders) > 2 for folders in parts):
            deltas = deduplicate_by_key(deltas, self.keys, [desc(_VERSION)])
        return unchanged.unionByName(deltas).where(~col(_IS_WITHDRAWN))

    def _scan(self, folders: Iterable[str], marker: dict) -> DataFrame:
        schema = StructType.fromJson(marker["schema"]).toNullable()
        if paths := [f"{self.folder}/{folder}" for folder in folders]:
            return self.spark.read.schema(schema).parquet(
                *paths, recursiveFileLookup=True
            )
        return create_small_dataframe(self.spark, [], schema.toDDL())

    def _marker(self, version: int) -> dict:
        return files.read_marker(
            self.spark, f"{self.folder}/version={version}/{_MARKER_FILE}"
        )
