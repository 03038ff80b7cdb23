"""Stage two: load the raw pages of each resolved dataset into dated snapshots.

Responses are first hashed per offset, without parsing. The page limit is applied to those digests,
and a pull whose digests match its stored snapshot is not decoded. For the remaining pulls,
responses are deduplicated by offset and decoded once, in their input partitions.
"""

import datetime as dt
import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    broadcast,
    col,
    explode_outer,
    expr,
    flatten,
    lit,
    map_keys,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from stakeline.errors import SchemaDriftError
from stakeline.functions.text import snake_case_name
from stakeline.home_health import Field
from stakeline.operators.calendars import list_dates
from stakeline.operators.headers import bind_fields
from stakeline.operators.paging import deduplicate_responses, limit_offsets, limit_pages
from stakeline.operators.releases import FieldsBySource
from stakeline.plans.discover import load_resolved
from stakeline.plans.project import Project
from stakeline.runtime.concurrency import map_concurrently
from stakeline.runtime.scratch import materialize
from stakeline.runtime.small_tables import collect_bounded, create_small_dataframe
from stakeline.sources.outputs import overwrite
from stakeline.sources.pages import PAGE_KEY, PULL_KEY, decode_pages, page_records
from stakeline.sources.store import (
    SNAPSHOT_KEY_COLUMNS,
    METADATA_COLUMNS,
    SnapshotLineage,
    Snapshot,
    SnapshotKey,
    SnapshotStore,
    published_name,
    to_storage_column_name,
)

log = logging.getLogger(__name__)

_TARGET_SCHEMA = """
    source_key string, pull_date date, portal string, dataset_id string, last_offset bigint,
    largest_page bigint"""


@dataclass(frozen=True)
class PlannedSnapshot:
    """Metadata and status of the snapshot for one resolved source and date, before writing."""

    source_key: str
    portal: str
    dataset_id: str
    snapshot_date: dt.date
    origin: SnapshotLineage
    last_offset: int | None
    status: str = "written"
    is_stored: bool = False
    raw_headers: tuple[str, ...] = ()
    largest_page: int | None = None

    @property
    def key(self) -> SnapshotKey:
        return self.source_key, self.snapshot_date


@dataclass(frozen=True)
class PullPlan:
    """The decoded records of a pull and the validation result for each snapshot."""

    records: DataFrame
    snapshots: list[PlannedSnapshot]

    def pending(self) -> list[list[PlannedSnapshot]]:
        """Return the valid snapshots that are new or changed, grouped by their headers."""
        groups = defaultdict(list)
        for snapshot in self.snapshots:
            if snapshot.status == "written" and not snapshot.is_stored:
                groups[snapshot.raw_headers].append(snapshot)
        return list(groups.values())

    def rows(self, group: Sequence[PlannedSnapshot]) -> DataFrame:
        """Return the records of snapshots with the same headers, with metadata columns added.

        Offsets are multiplied by the largest page's record count, so ``row_ord`` is unique and
        preserves source order even when pages overlap.
        """
        targets_df = create_small_dataframe(
            self.records.sparkSession,
            [
                (*s.key, s.portal, s.dataset_id, s.last_offset, s.largest_page)
                for s in group
            ],
            _TARGET_SCHEMA,
        )
        headers = group[0].raw_headers
        row_ord = expr("page_offset * largest_page + position")
        value_cols = (try_element_at("record", lit(header)) for header in headers)
        return (
            self.records.where(col("dataset_id").isin([s.dataset_id for s in group]))
            .join(broadcast(targets_df), PULL_KEY)
            .where("page_offset <= last_offset")
            .select("source_key", "pull_date", "dataset_id", row_ord, *value_cols)
            .toDF(
                *METADATA_COLUMNS,
                *(
                    to_storage_column_name(snake_case_name(header))
                    for header in headers
                ),
            )
        )

    def write(
        self, store: SnapshotStore, groups: Sequence[Sequence[PlannedSnapshot]]
    ) -> None:
        """Write the groups returned by :meth:`pending`, using one Spark job per group."""

        def write_group(group: Sequence[PlannedSnapshot]) -> None:
            store.write(
                self.rows(group), {snapshot.key: snapshot.origin for snapshot in group}
            )

        map_concurrently(store.spark, write_group, groups)


def pull(
    project: Project,
    pages_df: DataFrame,
    max_pages: int | None = None,
    fields: FieldsBySource | None = None,
    only: Sequence[str] | None = None,
    replace_complete: bool = False,
) -> DataFrame:
    """Write a snapshot for each resolved source and date, then save and return the manifest.

    Snapshots are upserted by source and date. Nothing is written or deleted for a snapshot whose
    status is ``missing`` (no page landed), ``failed`` (a malformed page or colliding headers),
    ``empty``, or ``rejected`` (a required field in ``fields`` is missing). Snapshots already
    written from the same pages are skipped, so an interrupted pull is safe to rerun.

    A snapshot truncated by ``max_pages`` is flagged as such. If a complete snapshot already exists,
    it is retained and the status is ``kept``, unless ``replace_complete`` is set.
    """
    plan = plan_pull(project, pages_df, max_pages, fields, only, replace_complete)
    plan.write(project.store, plan.pending())
    statuses_df = create_small_dataframe(
        project.spark,
        [(*s.key, s.dataset_id, s.status, len(s.raw_headers)) for s in plan.snapshots],
        "source_key string, snapshot_date date, dataset_id string, status string, column_count int",
    )
    is_written = col("status") == "written"
    row_counts_df = project.store.row_counts(
        {snapshot.key for snapshot in plan.snapshots}
    )
    manifest_df = statuses_df.join(row_counts_df, SNAPSHOT_KEY_COLUMNS, "left").select(
        *SNAPSHOT_KEY_COLUMNS,
        "dataset_id",
        "status",
        when(is_written, col("row_count")).otherwise(0).alias("row_count"),
        when(is_written, col("column_count")).otherwise(0).alias("column_count"),
    )
    return overwrite(manifest_df.coalesce(1), project.manifest)


def plan_pull(
    project: Project,
    pages_df: DataFrame,
    max_pages: int | None = None,
    fields: FieldsBySource | None = None,
    only: Sequence[str] | None = None,
    replace_complete: bool = False,
) -> PullPlan:
    """Decode the pages of resolved datasets that are new or changed, and validate each snapshot."""
    resolved_df = load_resolved(project).select("source_key", *PULL_KEY)
    if only is not None:
        resolved_df = resolved_df.where(col("source_key").isin(*only))
    date_filter = col("pull_date").isin(*list_dates(resolved_df, "pull_date"))
    digests_df = _digest_offsets(
        pages_df.where(date_filter).join(resolved_df, PULL_KEY, "left_semi")
    )
    existing_by_key = {snapshot.key: snapshot for snapshot in project.store.snapshots()}

    unchanged, changed = [], []
    for candidate in _landed_snapshots(resolved_df, digests_df, max_pages):
        existing = existing_by_key.get(candidate.key)
        if existing is not None and existing.origin.landed == candidate.origin.landed:
            headers = tuple(map(published_name, existing.columns))
            unchanged.append(
                replace(candidate, origin=existing.origin, raw_headers=headers)
            )
        else:
            changed.append(candidate)

    decoded_df = _decode(pages_df, digests_df, changed)
    stats_by_pull = _collect_header_stats(decoded_df)
    validated = [
        _validate_snapshot(s, stats_by_pull[s.portal, s.dataset_id, s.snapshot_date])
        for s in changed
    ]
    planned_snapshots = [
        _check_write_eligibility(
            s,
            existing_by_key.get(s.key),
            (fields or {}).get(s.source_key, ()),
            replace_complete,
        )
        for s in sorted(unchanged + validated, key=lambda snapshot: snapshot.key)
    ]
    return PullPlan(page_records(decoded_df), planned_snapshots)


def _digest_offsets(pages_df: DataFrame) -> DataFrame:
    """Compute the response ``count`` and a ``digest`` of the distinct responses per offset."""
    digest = xxhash64("page_offset", "page_id", "page_size", "body").alias("digest")
    response_counts_df = pages_df.groupBy(*PAGE_KEY, digest).count()
    agg_exprs = F.sum("count").alias("count"), bit_xor("digest").alias("digest")
    return materialize(
        response_counts_df.groupBy(*PAGE_KEY).agg(*agg_exprs), "page-digests"
    )


def _landed_snapshots(
    resolved_df: DataFrame, digests_df: DataFrame, max_pages: int | None
) -> list[PlannedSnapshot]:
    """Plan snapshots without parsing, provisionally marking any over the page limit as truncated."""
    within_limit_df = limit_offsets(digests_df, max_pages).groupBy(*PULL_KEY)
    within_limit_df = within_limit_df.agg(F.max("page_offset"), bit_xor("digest"))
    end_offsets_df = digests_df.groupBy(*PULL_KEY).agg(
        F.max("page_offset").alias("end")
    )
    pulls_df = resolved_df.join(
        within_limit_df.join(end_offsets_df, PULL_KEY), PULL_KEY, "left"
    )
    snapshots = []
    for (
        portal,
        dataset_id,
        date,
        source_key,
        last_offset,
        digest,
        end_offset,
    ) in collect_bounded(pulls_df, "pulls"):
        lineage = SnapshotLineage(
            landed=f"{portal}:{dataset_id}:{digest}", is_cut=last_offset != end_offset
        )
        snapshots.append(
            PlannedSnapshot(source_key, portal, dataset_id, date, lineage, last_offset)
        )
    return snapshots


def _decode(
    pages_df: DataFrame, digests_df: DataFrame, snapshots: Sequence[PlannedSnapshot]
) -> DataFrame:
    """Deduplicate, decode and materialize each snapshot's pages, up to its last offset."""
    offset_limits = {
        (s.portal, s.dataset_id, s.snapshot_date, s.last_offset) for s in snapshots
    }
    schema = "portal string, dataset_id string, pull_date date, last_offset bigint"
    offset_limits = broadcast(
        create_small_dataframe(pages_df.sparkSession, offset_limits, schema)
    )
    pages_df, digests_df = (
        df.where(
            col("pull_date").isin(*{snapshot.snapshot_date for snapshot in snapshots})
        )
        .join(offset_limits, PULL_KEY)
        .where("page_offset <= last_offset")
        for df in (pages_df, digests_df)
    )
    decoded_df = decode_pages(deduplicate_responses(pages_df, digests_df)).select(
        *PAGE_KEY,
        "page_size",
        "record_count",
        "records",
        array_distinct(flatten(transform("records", map_keys))).alias("headers"),
        xxhash64("page_offset", "body").alias("digest"),
    )
    return materialize(decoded_df, "pages")


def _collect_header_stats(decoded_df: DataFrame) -> dict[tuple, list[Row]]:
    """Collect statistics per pull and header, over the scanned pages that contain that header."""
    header_stats_df = (
        limit_pages(decoded_df.drop("records"))
        .where("in_scan")
        .withColumn("raw_header", explode_outer("headers"))
        .groupBy(*PULL_KEY, "raw_header")
        .agg(
            F.max(col("record_count").isNull()).alias("is_broken"),
            F.max("has_end").alias("has_end"),
            F.max("page_offset").alias("last_offset"),
            F.max("record_count").alias("largest_page"),
            bit_xor("digest").alias("digest"),
        )
    )
    stats_by_pull = defaultdict(list)
    for row in collect_bounded(header_stats_df, "snapshot headers"):
        stats_by_pull[row[: len(PULL_KEY)]].append(row)
    return stats_by_pull


def _validate_snapshot(
    snapshot: PlannedSnapshot, header_stats: list[Row]
) -> PlannedSnapshot:
    """Validate a snapshot's pages using the statistics from :func:`_collect_header_stats`."""
    if not header_stats:
        return _reject_snapshot(snapshot, "missing", "No page has landed.")
    raw_headers = tuple(
        sorted(row.raw_header for row in header_stats if row.raw_header is not None)
    )
    max_record_count = max(row.largest_page or 0 for row in header_stats)
    if any(row.is_broken for row in header_stats):
        return _reject_snapshot(
            snapshot, "failed", "A page is unreadable and has no good retry."
        )
    if len(set(map(snake_case_name, raw_headers))) < len(raw_headers):
        return _reject_snapshot(
            snapshot, "failed", f"Two headers normalize alike: {list(raw_headers)}."
        )
    if max_record_count == 0:
        return _reject_snapshot(snapshot, "empty", "It has no records.")

    has_last_page = header_stats[0].has_end
    if not has_last_page and not snapshot.origin.is_cut:
        log.warning("%s of %s may be cut off: no page is short.", *snapshot.key)
    fingerprint = f"{snapshot.dataset_id}:{sum(row.digest for row in header_stats):x}"
    return replace(
        snapshot,
        origin=SnapshotLineage(
            fingerprint,
            snapshot.origin.landed,
            snapshot.origin.is_cut and not has_last_page,
        ),
        raw_headers=raw_headers,
        last_offset=max(row.last_offset for row in header_stats),
        largest_page=max_record_count,
    )


def _check_write_eligibility(
    incoming: PlannedSnapshot,
    existing: Snapshot | None,
    fields: Sequence[Field],
    replace_complete: bool,
) -> PlannedSnapshot:
    """Check whether a snapshot with valid pages can be written and whether it is already stored."""
    if incoming.status != "written":
        return incoming
    try:
        bind_fields(list(map(snake_case_name, incoming.raw_headers)), fields)
    except SchemaDriftError as exc:
        return _reject_snapshot(incoming, "rejected", str(exc))
    if incoming.origin.is_cut:
        if existing is not None and not existing.origin.is_cut and not replace_complete:
            return _reject_snapshot(
                incoming, "kept", "The page cap cuts it, and a complete one is stored."
            )
        log.warning("%s of %s is cut short by the page cap.", *incoming.key)
    is_stored = (
        existing is not None
        and replace(existing.origin, landed=incoming.origin.landed) == incoming.origin
    )
    return replace(incoming, is_stored=is_stored)


def _reject_snapshot(
    snapshot: PlannedSnapshot, status: str, reason: str
) -> PlannedSnapshot:
    log.warning("%s of %s is not stored. %s", *snapshot.key, reason)
    return replace(snapshot, status=status)
