"""Helpers for working with snapshot dates.

A source has at most one snapshot per day, so the number of distinct dates stays small regardless
of row count. This makes these tables safe to broadcast, and bounds the size of any per-agency
window partition once its rows are deduplicated by date.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_set,
    get,
    posexplode,
    sort_array,
)

from stakeline.runtime.small_tables import collect_bounded

AGENCY_DATE = ["ccn", "snapshot_date"]


def agency_history() -> WindowSpec:
    """Return a per-agency window ordered by date. Requires one row per agency and date."""
    return Window.partitionBy("ccn").orderBy(asc_nulls_last("snapshot_date"))


def date_set(date_col: Column | str = "snapshot_date") -> Column:
    """Aggregate a group's distinct dates into an array in ascending order."""
    return sort_array(collect_set(date_col))


def all_dates(df: DataFrame, date_col: str = "snapshot_date") -> Column:
    """Return the DataFrame's distinct dates in ascending order, as a scalar subquery."""
    return df.agg(date_set(date_col)).scalar()


def list_dates(df: DataFrame, date_col: str = "snapshot_date") -> list[dt.date]:
    """Collect the distinct dates to the driver, so filters on them can be pushed down to scans."""
    return [
        row[date_col]
        for row in collect_bounded(df.select(date_col).distinct(), "dates")
    ]


def calendar(
    df: DataFrame, keys: Sequence[str] = (), date_col: str = "snapshot_date"
) -> DataFrame:
    """Return each group's dates with a zero-based ``wave``, ``previous_date`` and ``next_date``."""
    wave = col("wave")
    return (
        df.groupBy(*keys)
        .agg(date_set(date_col).alias("dates"))
        .select(*keys, "dates", posexplode("dates").alias("wave", date_col))
        .select(
            *keys,
            date_col,
            wave,
            get("dates", wave - 1).alias("previous_date"),
            get("dates", wave + 1).alias("next_date"),
        )
    )


def with_waves(df: DataFrame) -> DataFrame:
    """Add the ``wave``, ``previous_date`` and ``next_date`` of each row's snapshot date."""
    return df.join(broadcast(calendar(df)), "snapshot_date")
