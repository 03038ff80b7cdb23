"""Job entry points that read the landing tables and write to a new project in scratch space.

Each function takes a session and the data directory, and returns the output read back from storage.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stakeline.functions.values import load_time_literal
from stakeline.home_health import OWNERS, PANEL_FIELDS, PANEL_SOURCES, QUALITY
from stakeline.operators import panel
from stakeline.operators.history import History
from stakeline.plans import build, status
from stakeline.plans.backfill import import_snapshot_tables
from stakeline.plans.discover import discover
from stakeline.plans.merge import merge_new_loads
from stakeline.plans.project import Project, open_history
from stakeline.plans.pull import pull
from stakeline.plans.quarantine import quarantine_quality_rows
from stakeline.plans.refresh import refresh
from stakeline.sources.tables import read_snapshot_tables, read_table

FIRST_PUBLISHED = "2025-07-01 00:00:00"


def discover_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered source's dataset id for dates where all required sources resolve."""
    return _discover_datasets(Project.in_scratch(spark), data_dir)


def pull_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw pages of each resolved dataset as snapshots and return the manifest."""
    project = Project.in_scratch(spark)
    _discover_datasets(project, data_dir)
    return pull(project, read_table(spark, data_dir, "api_pages"))


def ingest_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pull snapshots as the refresh does, also rejecting any that lack a required field."""
    project = Project.in_scratch(spark)
    _discover_datasets(project, data_dir)
    return pull(project, read_table(spark, data_dir, "api_pages"), fields=PANEL_FIELDS)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of each column in each newly pulled snapshot."""
    project = Project.in_scratch(spark)
    _discover_datasets(project, data_dir)
    pull(project, read_table(spark, data_dir, "api_pages"))
    return status.profile_columns(project.store)


def upsert_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into a store with existing history and report replaced, added and kept snapshots."""
    project = _create_project_with_history(spark, data_dir)
    counts_before_df = project.store.row_counts()
    _discover_datasets(project, data_dir)
    manifest_df = pull(
        project, read_table(spark, data_dir, "api_pages"), only=PANEL_SOURCES
    )
    return status.classify_snapshot_changes(
        counts_before_df, project.store.row_counts(), manifest_df
    )


def write_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the snapshot tables into a store and return each stored snapshot's row count."""
    return _create_project_with_history(spark, data_dir).store.row_counts()


def scan_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw quality rows in the store, with columns mapped to logical fields."""
    history = History.from_store(
        _create_project_with_history(spark, data_dir, [QUALITY]).store
    )
    if history.has(QUALITY):
        return history.raw(QUALITY)
    return History.from_tables(spark, data_dir).raw(QUALITY).drop("loaded_at").limit(0)


def snapshot_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's snapshot count, row count and latest date for each panel source."""
    return status.status(_create_project_with_history(spark, data_dir))


def scan_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest owner snapshot, exactly as published, from its directory in the store."""
    latest_df = _create_project_with_history(
        spark, data_dir, [OWNERS]
    ).store.read_latest(OWNERS)
    empty_df = read_table(spark, data_dir, "owner_snapshots").drop("loaded_at").limit(0)
    return empty_df if latest_df is None else latest_df.select(*empty_df.columns)


def build_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the agency-by-date panel of ratings, ownership and changes."""
    return build.build(Project.in_scratch(spark), History.from_tables(spark, data_dir))


def build_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the panel from a snapshot store, skipping the discover and pull stages."""
    return build.build_from_store(_create_project_with_history(spark, data_dir))


def write_panel_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the panel and its summary without the build's checks for missing sources."""
    panel_df = open_history(spark, data_dir).panel(ordered=True)
    return build.write_panel_outputs(Project.in_scratch(spark), panel_df)


def build_quality_only_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the panel from quality data only, without owner or enrollment snapshots."""
    return build.build(
        Project.in_scratch(spark), History.from_tables(spark, data_dir, [QUALITY])
    )


def build_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the panel from archived releases, whose headers vary between releases."""
    archive_df = read_table(spark, data_dir, "archive_rows")
    return build.build_from_archive(Project.in_scratch(spark), archive_df)


def union_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union archived and stored ratings, tagging each row with its origin."""
    archive_df = read_table(spark, data_dir, "archive_rows").where(
        col("source_key") == QUALITY
    )
    archived_ratings_df = build.archive_history(archive_df).ratings()
    stored_ratings_df = History.from_tables(spark, data_dir).ratings()
    return archived_ratings_df.select(lit("archive").alias("origin"), "*").unionByName(
        stored_ratings_df.select(lit("store").alias("origin"), "*")
    )


def run_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover datasets, pull into the existing history, and rebuild the full panel."""
    return refresh(
        Project.in_scratch(spark),
        read_table(spark, data_dir, "source_registry"),
        read_table(spark, data_dir, "catalog_docs"),
        read_table(spark, data_dir, "api_pages"),
        backfill=read_snapshot_tables(spark, data_dir),
    )


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven sanity-check metrics published with the panel."""
    return build.read_summary(_get_project_with_current_panel(spark, data_dir))


def filter_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published panel rows where an agency gained a financial owner."""
    return panel.filter_transitions(
        _get_project_with_current_panel(spark, data_dir).published_panel()
    )


def merge_panel_increment(
    spark: SparkSession, data_dir: str, first_published: str = FIRST_PUBLISHED
) -> DataFrame:
    """Publish the panel as of an earlier time, merge all later loads, and flag the changes."""
    project = Project.in_scratch(spark)
    history = History.from_tables(spark, data_dir)
    merge_new_loads(
        project, history.where(col("loaded_at") < load_time_literal(first_published))
    )
    return merge_new_loads(project, history)


def validate_quality_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw quality rows that a build drops, and report dropped and suspect rows."""
    raw_df = read_table(spark, data_dir, "quality_snapshots")
    return quarantine_quality_rows(Project.in_scratch(spark), raw_df)


def _get_project_with_current_panel(spark: SparkSession, data_dir: str) -> Project:
    """Return the project in ``data_dir`` if its panel is current, else rebuild in a scratch one."""
    project = Project(spark, data_dir)
    if not project.has_current_panel():
        project = Project.in_scratch(spark)
        build.write_panel_outputs(
            project, open_history(spark, data_dir).panel(ordered=True)
        )
    return project


def _discover_datasets(project: Project, data_dir: str) -> DataFrame:
    registry_df = read_table(project.spark, data_dir, "source_registry")
    return discover(
        project, registry_df, read_table(project.spark, data_dir, "catalog_docs")
    )


def _create_project_with_history(
    spark: SparkSession, data_dir: str, sources: Sequence[str] = PANEL_SOURCES
) -> Project:
    project = Project.in_scratch(spark)
    import_snapshot_tables(
        project.store, read_snapshot_tables(spark, data_dir, sources)
    )
    return project
