"""Access the snapshot history of the three panel sources, independent of storage backend."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, to_date

from stakeline.errors import MissingInputError
from stakeline.home_health import (
    ALL_FIELDS,
    ENROLLMENTS,
    FINANCIAL_PHRASES,
    OWNERS,
    PANEL_SOURCES,
    QUALITY,
)
from stakeline.operators.conform import (
    QUALITY_COLUMNS,
    conform_enrollments,
    conform_owners,
    conform_quality,
    fill_missing_snapshot_date,
)
from stakeline.operators.headers import bind_fields, normalize_headers, union_snapshots
from stakeline.operators.linkage import (
    bridge_owners,
    ownership_features,
    ownership_status,
    pooled_owners,
    roster_links,
)
from stakeline.operators.panel import build_panel, build_status_panel, order_panel
from stakeline.operators.pools import PooledRosters
from stakeline.operators.releases import FieldsBySource, bind_releases
from stakeline.sources.store import Snapshot, SnapshotStore
from stakeline.sources.tables import SNAPSHOT_TABLES, read_table


@dataclass(frozen=True)
class History:
    """Raw rows mapped to logical fields, and the tables derived from them.

    ``read`` lazily loads the rows for a source key, or returns None if the source was never pulled.
    ``published`` returns the panel already built from the same rows, if any, which is then read
    instead of recomputing from the raw data.
    """

    read: Callable[[str], DataFrame | None]
    phrases: Sequence[str] = FINANCIAL_PHRASES
    published: Callable[[], DataFrame | None] = lambda: None

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, sources: Sequence[str] = PANEL_SOURCES
    ) -> History:
        """Create a history from the landed snapshot tables."""

        def read(key: str) -> DataFrame | None:
            tables = (
                [read_table(spark, data_dir, SNAPSHOT_TABLES[key])]
                if key in sources
                else []
            )
            return union_snapshots(tables, ALL_FIELDS[key])

        return cls(cache(read))

    @classmethod
    def from_frames(
        cls,
        releases: Mapping[str, Sequence[DataFrame]],
        fields: FieldsBySource = ALL_FIELDS,
    ) -> History:
        """Create a history from DataFrames with raw source headers and a ``snapshot_date``.

        Deduplication keeps the first row, by ``row_ord`` if present and by input order otherwise.
        The date is optional for enrollments; undated ones are treated as the oldest.
        """

        def read(key: str) -> DataFrame | None:
            snapshots = (
                _with_snapshot_metadata(release, key)
                for release in releases.get(key, ())
            )
            return union_snapshots(snapshots, fields[key])

        return cls(cache(read))

    @classmethod
    def from_store(
        cls, store: SnapshotStore, fields: FieldsBySource = ALL_FIELDS
    ) -> History:
        """Create a history from a snapshot store.

        Columns are mapped to fields per snapshot. Snapshots with the same mapped columns share a
        scan, even if their other columns differ.
        """

        def prune(snapshot: Snapshot) -> Snapshot:
            columns = bind_fields(
                snapshot.columns, fields[snapshot.source_key]
            ).values()
            return replace(snapshot, columns=tuple(sorted(set(columns))))

        def read(key: str) -> DataFrame | None:
            return union_snapshots(
                store.read(map(prune, store.snapshots(key))), fields[key]
            )

        return cls(cache(read))

    @classmethod
    def from_archive(
        cls,
        archive: DataFrame,
        profiles: DataFrame,
        fields: FieldsBySource = ALL_FIELDS,
    ) -> History:
        """Create a history from the usable releases in an archive."""
        return cls(
            cache(lambda key: bind_releases(archive, profiles, key, fields[key]))
        )

    def where(self, condition: Column) -> History:
        """Return a history with every source's raw rows filtered by ``condition``."""
        return History(
            lambda key: self.raw(key).where(condition) if self.has(key) else None,
            self.phrases,
        )

    def only(self, sources: Sequence[str]) -> History:
        """Return a history restricted to ``sources``, treating all others as missing."""
        return History(
            lambda key: self.read(key) if key in sources else None, self.phrases
        )

    def has(self, source_key: str) -> bool:
        """Return whether the source is available."""
        return self.read(source_key) is not None

    def raw(self, source_key: str) -> DataFrame:
        """Return a source's rows, mapped to logical fields but not yet cast from strings."""
        if not self.has(source_key):
            raise MissingInputError(
                f"There is no snapshot of {source_key} yet. Pull one first."
            )
        return self.read(source_key)

    def ratings(self) -> DataFrame:
        """Return one typed quality row per agency and date."""
        if (panel := self.published()) is not None:
            return panel.select(*QUALITY_COLUMNS)
        return conform_quality(self.raw(QUALITY))

    def rosters(self) -> DataFrame:
        """Return all roster rows, typed and with financial owners flagged."""
        return conform_owners(self.raw(OWNERS), self.phrases)

    def enrollments(self) -> DataFrame:
        """Return all enrollment rows with normalized join keys."""
        return conform_enrollments(self.raw(ENROLLMENTS))

    def links(self) -> DataFrame:
        """Return the enrollment-to-agency links for each roster date."""
        return roster_links(self.rosters(), self.enrollments())

    def bridged(self, as_of: bool = False) -> DataFrame:
        """Return each roster row once per linked agency."""
        return bridge_owners(self.rosters(), self.enrollments(), as_of)

    def pooled(self) -> PooledRosters:
        """Return the :meth:`bridged` rows, with widely shared rosters stored once per pool."""
        return pooled_owners(self.rosters(), self.enrollments())

    def ownership(self, as_of: bool = False) -> DataFrame:
        """Compute ownership measures per agency and roster date."""
        return ownership_features(self.rosters(), self.enrollments(), as_of)

    def panel(self, ordered: bool = False) -> DataFrame:
        """Return the panel. Ownership is zero-filled if owners or enrollments are missing."""
        if (panel := self.published()) is not None:
            return order_panel(panel) if ordered else panel
        ownership = self.ownership() if self._has_ownership() else None
        return build_panel(self.ratings(), ownership, ordered)

    def status_panel(self) -> DataFrame:
        """Return the cheapest panel for analyses that need neither owner counts nor stakes."""
        if self.published() is not None or not self._has_ownership():
            return self.panel()
        status = ownership_status(self.rosters(), self.enrollments())
        return build_status_panel(self.ratings(), status)

    def _has_ownership(self) -> bool:
        return self.has(OWNERS) and self.has(ENROLLMENTS)


def _with_snapshot_metadata(release: DataFrame, source_key: str) -> DataFrame:
    df = normalize_headers(release)
    if source_key == ENROLLMENTS:
        df = fill_missing_snapshot_date(df)
    if "row_ord" not in df.columns:
        df = df.withColumn("row_ord", monotonically_increasing_id())
    return df.withColumn("snapshot_date", to_date("snapshot_date"))
