"""Incrementally update the panel table with the rows loaded since the last merge."""

import datetime as dt
from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from stakeline.functions.values import load_time_literal
from stakeline.home_health import PANEL_SOURCES
from stakeline.operators.history import History
from stakeline.operators.increments import (
    changed_panel_rows,
    recompute_affected_rows,
    snapshot_dates,
)
from stakeline.operators.panel import add_changes, attach_ownership
from stakeline.plans.build import publish
from stakeline.plans.project import Project
from stakeline.runtime.scratch import temporary_tables
from stakeline.sources.keyed_table import KeyedTable


def merge_new_loads(project: Project, history: History) -> DataFrame:
    """Merge the rows loaded since the last merge, publish the table as the panel, and return it.

    ``change_kind`` records how this merge affected each row. The ``loaded_at`` watermark is
    committed with the changed rows, so an interrupted merge is safe to retry and a merge with no
    new rows changes nothing. New rows must have a ``loaded_at`` later than the watermark.
    Owners are flagged using the project's phrases. If those change, all rows are reprocessed.
    """
    table = project.merged_panel
    phrases = sorted(project.vocabulary().financial_phrases)
    history = replace(history, phrases=phrases)
    version = len(table.versions())
    metadata = table.note()
    is_new = lit(True)
    if metadata.get("merged_through") is not None and metadata["phrases"] == phrases:
        is_new = col("loaded_at") > load_time_literal(metadata["merged_through"])

    new_loads = (
        history.raw(key).where(is_new).select("loaded_at") for key in PANEL_SOURCES
    )
    watermark = (
        reduce(DataFrame.union, new_loads)
        .agg(F.max("loaded_at").cast("string"))
        .first()[0]
    )
    if watermark is not None or version == 0:
        bounded_history = history.where(
            col("loaded_at") <= load_time_literal(watermark)
        )
        metadata = {"merged_through": watermark, "phrases": phrases}
        upsert_panel(table, bounded_history, is_new, version, note=metadata)

    merged = table.read()
    publish(project, merged, "merge")
    kind = when(col("changed_in") == version, col("change_kind")).otherwise("unchanged")
    return merged.withColumn("change_kind", kind).drop("changed_in")


@temporary_tables()
def upsert_panel(
    table: KeyedTable,
    history: History,
    is_new: Column,
    version: int,
    transform: Callable[[DataFrame], DataFrame] = add_changes,
    note: dict | None = None,
) -> None:
    """Upsert the changes from new rows into a panel table that already reflects all other rows.

    Processed snapshot dates are stored in the table metadata to avoid rescanning old rows for them.
    """
    versions = table.versions()
    if version in versions:
        return
    seen = table.note().get("dates", {})
    old_dates = {
        key: set(map(dt.date.fromisoformat, seen.get(key, ()))) for key in PANEL_SOURCES
    }
    new_dates = snapshot_dates(history.where(is_new))
    if versions:
        recomputed = recompute_affected_rows(history, is_new, old_dates, new_dates)
        changes = changed_panel_rows(
            table.read(recomputed.select("ccn")), recomputed, transform
        )
    else:
        panel = transform(attach_ownership(history.ratings(), history.ownership()))
        changes = panel.withColumn("change_kind", lit("inserted"))

    all_dates = {
        key: sorted(map(str, old_dates[key] | new_dates[key])) for key in PANEL_SOURCES
    }
    versioned_changes = changes.withColumn("changed_in", lit(version))
    table.upsert(versioned_changes, version, note={**(note or {}), "dates": all_dates})
