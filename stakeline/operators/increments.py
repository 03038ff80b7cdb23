"""Compute incremental panel updates from newly arrived data, without a full rebuild."""

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import any_value, col, lit, struct, when

from stakeline.home_health import ENROLLMENTS, OWNERS, PANEL_SOURCES, QUALITY
from stakeline.operators.calendars import AGENCY_DATE
from stakeline.operators.conform import dedupe_keep_first, type_quality
from stakeline.operators.history import History
from stakeline.operators.linkage import (
    ROSTER,
    agency_ownership,
    as_owner_totals,
    pair_dates,
    paired_enrollments,
)
from stakeline.operators.panel import LEVEL_COLUMNS, add_changes, attach_ownership
from stakeline.runtime.scratch import materialize
from stakeline.runtime.skew import join_lookup
from stakeline.runtime.small_tables import collect_bounded

DatesBySource = dict[str, set[dt.date]]


def snapshot_dates(history: History) -> DatesBySource:
    """Return the distinct snapshot dates for each source."""
    date_dfs = (
        history.raw(key).select(lit(key), "snapshot_date") for key in PANEL_SOURCES
    )
    snapshots = collect_bounded(
        reduce(DataFrame.union, date_dfs).distinct(), "snapshots"
    )
    return {
        key: {date for source, date in snapshots if source == key}
        for key in PANEL_SOURCES
    }


def recompute_affected_rows(
    history: History, is_new: Column, old: DatesBySource, new: DatesBySource
) -> DataFrame:
    """Recompute ratings and ownership for every agency and date the new raw rows may affect.

    Affected keys come from new quality rows, the agencies of new roster rows, the agencies of new
    links on each roster date that uses them, and all rows of a roster date now paired with a
    different enrollment snapshot. Only affected dates are scanned and affected rows aggregated.
    ``old`` and ``new`` are the :func:`snapshot_dates` of the existing and new rows.
    """
    old_pairs = pair_dates(old[OWNERS], old[ENROLLMENTS])
    pairs = pair_dates(old[OWNERS] | new[OWNERS], old[ENROLLMENTS] | new[ENROLLMENTS])
    remapped_dates = [date for date in old_pairs if old_pairs[date] != pairs[date]]
    dates = (
        new[QUALITY]
        | new[OWNERS]
        | {date for date in pairs if pairs[date] in new[ENROLLMENTS]}
    )

    in_scope = history.where(col("snapshot_date").isin(*dates))
    quality = type_quality(in_scope.raw(QUALITY))
    rosters = in_scope.rosters()
    links = paired_enrollments(
        history.enrollments(), {d: pairs[d] for d in dates & pairs.keys()}
    )
    new_rosters = rosters.where(is_new).select(*ROSTER).distinct()
    affected_dfs = [
        quality.where(is_new | col("snapshot_date").isin(*remapped_dates)),
        links.where(is_new),
        join_lookup(links, new_rosters, ROSTER, "left_semi"),
    ]
    keys = reduce(DataFrame.union, (df.select(*AGENCY_DATE) for df in affected_dfs))
    affected = materialize(keys.distinct(), "touched-keys")

    # Materialize so Spark has size statistics and can skip the roster shuffle when this is small.
    affected_links = materialize(
        join_lookup(links, affected, AGENCY_DATE, "left_semi").select(*ROSTER, "ccn"),
        "touched-links",
    )
    ratings = dedupe_keep_first(quality).join(affected, AGENCY_DATE, "left_semi")
    ownership = agency_ownership(as_owner_totals(rosters), affected_links)
    return materialize(attach_ownership(ratings, ownership), "recomputed-rows")


def changed_panel_rows(
    published: DataFrame,
    recomputed: DataFrame,
    derive: Callable[[DataFrame], DataFrame] = add_changes,
) -> DataFrame:
    """Return the rows to upsert, with ``change_kind`` set to ``inserted`` or ``updated``.

    ``published`` must hold the full stored history of the recomputed agencies, because a new row
    also changes the next row's lagged values. ``derive`` adds those lag-based columns.
    A single shuffle by agency covers both matching old rows to new ones and the lag window.
    """
    columns = derive(recomputed).columns
    is_recomputed = col("new").isNotNull()
    existing = published.select(*AGENCY_DATE, struct(*columns).alias("old"))
    merged = (
        recomputed.select(*AGENCY_DATE, struct(*LEVEL_COLUMNS).alias("new"))
        .unionByName(existing, allowMissingColumns=True)
        .repartition("ccn")
        .groupBy(*AGENCY_DATE)
        .agg(*(any_value(side, True).alias(side) for side in ("new", "old")))
        .select(
            "old",
            *AGENCY_DATE,
            *(
                when(is_recomputed, col("new")[name])
                .otherwise(col("old")[name])
                .alias(name)
                for name in LEVEL_COLUMNS
                if name not in AGENCY_DATE
            ),
        )
    )
    change_kind = when(col("old").isNull(), "inserted").otherwise("updated")
    return (
        derive(merged)
        .where(~struct(*columns).eqNullSafe(col("old")))
        .select(*columns, change_kind.alias("change_kind"))
    )
