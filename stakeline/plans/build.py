"""Stage three: build and publish the panel and its summary from the snapshot history."""

import logging
from dataclasses import replace
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from stakeline.errors import SchemaDriftError
from stakeline.home_health import ENROLLMENTS, OWNERS, PANEL_SOURCES
from stakeline.operators.history import History
from stakeline.operators.panel import SUMMARY_METRICS, panel_summary
from stakeline.operators.releases import profile_releases, unusable_releases
from stakeline.plans.project import Project
from stakeline.runtime.concurrency import map_concurrently
from stakeline.runtime.scratch import materialize
from stakeline.runtime.small_tables import collect_bounded
from stakeline.sources.outputs import overwrite
from stakeline.sources.vocabulary import DEFAULT_VOCABULARY, Vocabulary

log = logging.getLogger(__name__)


def build(project: Project, history: History) -> DataFrame:
    """Build the panel from the full history, publish it, and return the persisted copy.

    A quality snapshot is required. If owners or enrollments are missing, the panel is built from
    ratings only and a warning is logged.
    """

    def has_rows(key: str) -> bool:
        return history.has(key) and not history.raw(key).isEmpty()

    loaded = list(
        compress(
            PANEL_SOURCES, map_concurrently(project.spark, has_rows, PANEL_SOURCES)
        )
    )
    panel = history.only(loaded).panel(ordered=True)
    if missing := [key for key in (OWNERS, ENROLLMENTS) if key not in loaded]:
        log.warning(
            "No snapshot of %s: ownership is absent and zero-filled.",
            " or ".join(missing),
        )
    return write_panel_outputs(project, panel)


def build_from_store(project: Project) -> DataFrame:
    """Run :func:`build` using the project's snapshot store and vocabulary."""
    project.warn_of_cut_snapshots()
    vocabulary = project.vocabulary()
    history = History.from_store(project.store, vocabulary.fields)
    return build(project, replace(history, phrases=vocabulary.financial_phrases))


def build_from_archive(
    project: Project, archive: DataFrame, strict: bool = False
) -> DataFrame:
    """Build and publish the panel from archived releases, each with its own headers."""
    history = archive_history(archive, strict, project.vocabulary())
    return write_panel_outputs(project, history.panel(ordered=True))


def archive_history(
    archive: DataFrame,
    strict: bool = False,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> History:
    """Return the history of an archive's usable releases. Log the rest, or raise if ``strict``."""
    profiles = materialize(
        profile_releases(archive, vocabulary.fields), "release-profiles"
    )
    schema_errors = sorted(
        f"{row.source_key} of {row.snapshot_date} is unusable. "
        f"Missing fields: {row.missing_fields}. Colliding columns: {row.colliding_columns}. "
        f"Headers seen: {row.raw_headers}."
        for row in collect_bounded(unusable_releases(profiles), "unusable releases")
    )
    if schema_errors and strict:
        raise SchemaDriftError("\n".join(schema_errors))
    for error in schema_errors:
        log.warning(error)
    history = History.from_archive(archive, profiles, vocabulary.fields)
    return replace(history, phrases=vocabulary.financial_phrases)


def write_panel_outputs(project: Project, panel: DataFrame) -> DataFrame:
    """Overwrite the panel (preserving row order) and its summary, and return the persisted panel.

    The summary is computed from the persisted copy to avoid recomputing the panel.
    """
    persisted = overwrite(panel, project.panel)
    publish(project, persisted, "build")
    return persisted


def publish(project: Project, panel: DataFrame, job: str) -> None:
    """Write the seven-row summary as one CSV file and mark the job's stored panel as published."""
    panel_summary(panel).write.mode("overwrite").csv(project.summary, header=True)
    project.mark_published(job)


def is_built(project: Project) -> bool:
    """Return whether a build or merge has finished publishing a panel."""
    return project.publication() is not None


def read_panel(project: Project) -> DataFrame:
    """Read the published panel, logging a warning if it is stale."""
    panel = project.published_panel()
    if not project.has_current_panel():
        log.warning(
            "Snapshots or the vocabulary have changed since the panel was published."
        )
    return panel


def read_summary(project: Project) -> DataFrame:
    """Read the published summary, adding each metric's ordinal position as ``metric_ord``."""
    summary = project.spark.read.csv(
        project.summary, "metric string, value double", header=True
    )
    ordinal = array_position(lit(SUMMARY_METRICS), col("metric")).cast("int")
    return summary.select(ordinal.alias("metric_ord"), "metric", "value")
