"""Stage one: resolve registered titles to dataset IDs for each catalog date."""

import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from stakeline.errors import MissingInputError, UnresolvedSourceError
from stakeline.home_health import PORTALS
from stakeline.operators.discovery import (
    resolve_sources,
    source_outcomes,
    suggest_titles,
)
from stakeline.plans.project import Project
from stakeline.runtime.concurrency import run_jobs_concurrently
from stakeline.runtime.scratch import materialize
from stakeline.runtime.small_tables import collect_bounded
from stakeline.sources.catalogs import scan_catalogs, find_malformed_documents
from stakeline.sources.outputs import is_complete, overwrite, report

log = logging.getLogger(__name__)

_RESOLVED_SCHEMA = """
    pull_date date, source_key string, portal string, dataset_id string, matched_title string,
    modified string"""


def discover(
    project: Project, registry: DataFrame, documents: DataFrame, strict: bool = False
) -> DataFrame:
    """Resolve the registry against every catalog date and save the IDs for the pull stage.

    A date with an unresolved required source or any unknown portal yields no IDs, because a
    partial refresh would pair new ratings with stale owners. Each such failure is logged with
    suggested titles. With ``strict``, the failures are raised instead and no IDs are saved.
    """
    malformed = find_malformed_documents(documents)
    log_dir = project.report("unreadable_catalogs")
    items, _ = run_jobs_concurrently(
        project.spark,
        lambda: materialize(scan_catalogs(documents), "catalog-items"),
        lambda: report(malformed, log_dir, "unreadable catalog documents"),
    )
    outcomes = materialize(
        source_outcomes(registry, documents, items), "source-outcomes"
    )
    if errors := _explain_failures(outcomes.where("stops_run"), items):
        if strict:
            raise UnresolvedSourceError("\n".join(errors))
        for error in errors:
            log.error(error)
    return overwrite(resolve_sources(outcomes), project.resolved_sources)


def load_resolved(project: Project) -> DataFrame:
    """Load the dataset IDs most recently saved by :func:`discover`."""
    if not is_complete(project.spark, project.resolved_sources):
        raise MissingInputError(
            f"No dataset ids are saved in {project.root}. Run the discover stage first."
        )
    return project.spark.read.schema(_RESOLVED_SCHEMA).parquet(project.resolved_sources)


def _explain_failures(blockers: DataFrame, items: DataFrame) -> list[str]:
    failures = collect_bounded(blockers, "unresolved sources")
    unmatched_dates = {
        failure.pull_date for failure in failures if failure.reason == "no_match"
    }
    titles = {(failure.pull_date, failure.source_key): [] for failure in failures}
    if unmatched_dates:
        candidates = items.where(col("pull_date").isin(*unmatched_dates))
        suggestions = collect_bounded(
            suggest_titles(blockers, candidates), "suggested titles"
        )
        for row in sorted(suggestions, key=lambda row: row.suggestion_rank):
            titles[row.pull_date, row.source_key].append(row.title)
    return sorted(
        _explain_failure(row, titles[row.pull_date, row.source_key]) for row in failures
    )


def _explain_failure(failure: Row, suggestions: list[str]) -> str:
    detail = {
        "bad_portal": f"its portal {failure.portal!r} is not one of {', '.join(PORTALS)}.",
        "no_match": f"no {failure.portal} title contains {failure.title_match!r}. "
        f"Similar titles: {'; '.join(suggestions) or 'none'}.",
        "no_id": f"its match {failure.matched_title!r} has no dataset id. "
        "Narrow the pattern, or make the source optional.",
    }[failure.reason]
    return (
        f"The run of {failure.pull_date} is stopped by {failure.source_key}: {detail}"
    )
