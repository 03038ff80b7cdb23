"""The project directory layout used to share outputs between pipeline stages."""

from __future__ import annotations

import hashlib
import json
import logging
from dataclasses import asdict, dataclass, replace
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession

from stakeline.errors import MissingInputError
from stakeline.home_health import ALL_FIELDS, PANEL_SOURCES
from stakeline.operators.calendars import AGENCY_DATE
from stakeline.operators.history import History
from stakeline.operators.panel import PANEL_SCHEMA
from stakeline.runtime import files
from stakeline.runtime.scratch import new_scratch_path
from stakeline.sources.keyed_table import KeyedTable
from stakeline.sources.outputs import is_complete
from stakeline.sources.side_tables import read_side_table_snapshots
from stakeline.sources.store import SnapshotStore
from stakeline.sources.tables import read_snapshot_tables, read_table
from stakeline.sources.vocabulary import DEFAULT_VOCABULARY, Vocabulary, read_vocabulary

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Project:
    """Job outputs and state under one root directory, on any file system Spark can access."""

    spark: SparkSession
    root: str

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Project:
        """Create an empty project in the cluster's shared scratch space."""
        return cls(spark, new_scratch_path(spark, "project"))

    @property
    def store(self) -> SnapshotStore:
        return SnapshotStore(self.spark, f"{self.root}/snapshots")

    @property
    def resolved_sources(self) -> str:
        return f"{self.root}/resolved_sources"

    @property
    def manifest(self) -> str:
        return f"{self.root}/pull_manifest"

    @property
    def panel(self) -> str:
        return f"{self.root}/panel"

    @property
    def summary(self) -> str:
        return f"{self.root}/panel_summary"

    @property
    def merged_panel(self) -> KeyedTable:
        return self.table("panel", AGENCY_DATE)

    def imported(self, table_name: str) -> str:
        """Return the directory for an imported raw table that is not a panel source."""
        return f"{self.root}/imported/{table_name}"

    def report(self, name: str) -> str:
        """Return the report directory for one category of rejected or suspect input."""
        return f"{self.root}/reports/{name}"

    def inbox(self, table_name: str) -> str:
        """Return the landing directory that streaming jobs read an input table's new files from."""
        return f"{self.root}/inbox/{table_name}"

    def stream_state(self, name: str) -> str:
        """Return the checkpoint directory for a streaming job."""
        return f"{self.root}/streams/{name}"

    def table(self, name: str, keys: list[str], small: bool = False) -> KeyedTable:
        """Return a keyed table that is maintained by upserts."""
        return KeyedTable(self.spark, f"{self.root}/tables/{name}", keys, small)

    def vocabulary(self) -> Vocabulary:
        """Return the latest saved vocabulary, falling back to the default."""
        paths = self._vocabulary_files()
        return read_vocabulary(self.spark, paths[-1]) if paths else DEFAULT_VOCABULARY

    def save_vocabulary(self, vocabulary: Vocabulary) -> None:
        """Save the vocabulary for all subsequent jobs and queries, retaining earlier versions."""
        if _digest(asdict(vocabulary)) != _digest(asdict(self.vocabulary())):
            path = f"{self.root}/vocabulary/{len(self._vocabulary_files()):06d}.json"
            files.write_marker(self.spark, path, asdict(vocabulary))

    def basis(self) -> str:
        """Return a fingerprint of the build inputs: the vocabulary and stored source snapshots."""
        snapshots = [s for s in self.store.snapshots() if s.source_key in PANEL_SOURCES]
        return _digest(
            [asdict(self.vocabulary()), [(s.key, s.origin) for s in snapshots]]
        )

    def mark_published(self, job: str) -> None:
        """Record the job (``build`` or ``merge``) and input fingerprint next to a new summary."""
        files.write_marker(
            self.spark, self._publication_file, {"job": job, "basis": self.basis()}
        )

    def publication(self) -> dict | None:
        """Return the marker from :meth:`mark_published`, or None if publishing has not finished."""
        if not files.exists(self.spark, self._publication_file):
            return None
        marker = files.read_marker(self.spark, self._publication_file)
        return (
            marker
            if marker["job"] == "merge" or is_complete(self.spark, self.panel)
            else None
        )

    def published_panel(self) -> DataFrame:
        """Read the panel described by the summary, whether published by a build or a merge."""
        if (publication := self.publication()) is None:
            raise MissingInputError(
                f"{self.root} has no panel. Run the build stage first."
            )
        if publication["job"] == "merge":
            return self.merged_panel.read().drop("change_kind", "changed_in")
        return self.spark.read.schema(PANEL_SCHEMA).parquet(self.panel)

    def has_current_panel(self) -> bool:
        """Return whether a panel is published and up to date with the snapshots and vocabulary."""
        publication = self.publication()
        return publication is not None and publication["basis"] == self.basis()

    def history(self) -> History:
        """Load stored history with the project vocabulary, reusing a current published panel."""
        vocabulary = self.vocabulary()
        history = History.from_store(self.store, vocabulary.extend(ALL_FIELDS))
        load_panel = cache(
            lambda: self.published_panel() if self.has_current_panel() else None
        )
        return replace(
            history, phrases=vocabulary.financial_phrases, published=load_panel
        )

    def side_table(self, name: str) -> DataFrame | None:
        """Union the imported and pulled rows of a table such as ``measure_periods``, if any."""
        dfs = [read_side_table_snapshots(self.store, name, self.vocabulary())]
        if is_complete(self.spark, self.imported(name)):
            dfs.append(self.spark.read.parquet(self.imported(name)))
        dfs = [df for df in dfs if df is not None]
        return reduce(DataFrame.unionByName, dfs) if dfs else None

    def warn_of_cut_snapshots(self) -> None:
        """Log a warning for each stored snapshot truncated by a page limit."""
        for snapshot in self.store.snapshots():
            if snapshot.origin.is_cut:
                log.warning(
                    "%s of %s is cut short. Pull it without a page cap.", *snapshot.key
                )

    def exists(self) -> bool:
        """Return whether the root has snapshots or a published panel, unlike a data directory."""
        return any(
            files.exists(self.spark, path) for path in (self.store.root, self.summary)
        )

    @property
    def _publication_file(self) -> str:
        return f"{self.summary}/_published.json"

    def _vocabulary_files(self) -> list[str]:
        return files.glob(self.spark, f"{self.root}/vocabulary/*.json")


def open_history(spark: SparkSession, data_dir: str) -> History:
    """Load the history from a project or a raw data directory."""
    project = Project(spark, data_dir)
    return (
        project.history() if project.exists() else History.from_tables(spark, data_dir)
    )


def open_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table that is not a panel source from a project or a raw data directory."""
    project = Project(spark, data_dir)
    df = project.side_table(name) if project.exists() else None
    return read_table(spark, data_dir, name) if df is None else df


def open_snapshot_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read each panel source with all published columns from a project or a raw data directory."""
    store, tables = Project(spark, data_dir).store, {}
    for key in PANEL_SOURCES:
        if dfs := store.read(store.snapshots(key)):
            tables[key] = reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True), dfs
            )
    return tables or read_snapshot_tables(spark, data_dir)


def _digest(value: object) -> str:
    return hashlib.sha256(
        json.dumps(value, sort_keys=True, default=str).encode()
    ).hexdigest()
