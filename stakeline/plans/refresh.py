"""Quarterly refresh: run the discover, pull and build stages in sequence."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from stakeline.plans.backfill import import_snapshot_tables
from stakeline.plans.build import build_from_store
from stakeline.plans.discover import discover
from stakeline.plans.project import Project
from stakeline.plans.pull import pull
from stakeline.runtime.concurrency import run_jobs_concurrently


def refresh(
    project: Project,
    registry: DataFrame,
    documents: DataFrame,
    pages: DataFrame,
    max_pages: int | None = None,
    strict: bool = False,
    replace_complete: bool = False,
    backfill: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Discover dataset ids, pull new snapshots, and return the panel rebuilt from all history.

    The stages share state only through the project's files, so each can be rerun independently. A
    new snapshot that lacks a required field is rejected before it can overwrite a valid one.

    ``backfill`` maps source keys to tables of historical snapshots used to seed the store. They are
    imported concurrently with discovery, which does not read the store.
    """
    run_jobs_concurrently(
        project.spark,
        lambda: discover(project, registry, documents, strict),
        lambda: import_snapshot_tables(project.store, backfill or {}),
    )
    pull(
        project,
        pages,
        max_pages,
        project.vocabulary().fields,
        replace_complete=replace_complete,
    )
    return build_from_store(project)
