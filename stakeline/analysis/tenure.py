"""A type 2 slowly changing dimension (SCD2) of each owner's stake in each agency."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    col,
    explode,
    inline,
    lit,
    struct,
)

from stakeline.analysis.rosters import add_run_start_dates
from stakeline.operators.calendars import date_set
from stakeline.runtime.scratch import materialize
from stakeline.sources.keyed_table import KeyedTable

TENURE_KEY = ["ccn", "owner_id", "valid_from"]

_TRACKED_COLUMNS = ["pct", "is_financial"]


def build_tenure_versions(holdings: DataFrame) -> DataFrame:
    """Build one row per agency, owner and run of consecutive rosters with the same tracked values.

    ``valid_to`` is exclusive: the first roster date after the run, or null for an open version.
    """
    tenures = holdings.groupBy("ccn", "owner_id", *_TRACKED_COLUMNS).agg(
        date_set().alias("dates")
    )
    absent_dates = array_except("roster_dates", "dates")
    next_absent_date = array_min(
        F.filter(absent_dates, lambda date: date > col("valid_from"))
    )
    return (
        add_run_start_dates(tenures)
        .withColumn("valid_from", explode("arrivals"))
        .select(*TENURE_KEY, next_absent_date.alias("valid_to"), *_TRACKED_COLUMNS)
    )


def write_tenure_history(
    table: KeyedTable, holdings: DataFrame, through: dt.date
) -> None:
    """Initialize the table from all holdings up to and including ``through``."""
    table.upsert(
        build_tenure_versions(holdings.where(col("snapshot_date") <= through)),
        _version(through),
    )


def merge_roster(table: KeyedTable, holdings: DataFrame, roster_date: dt.date) -> None:
    """Merge the holdings of one later date, closing outdated versions and opening new ones.

    Agencies with no roster on that date are unchanged. The date is the table's version number, so
    the merge is idempotent. An older, unmerged date is rejected; loading it requires a new table.
    """
    if _version(roster_date) in table.versions():
        return
    roster = materialize(holdings.where(col("snapshot_date") == roster_date), "roster")
    join_keys = ["ccn", "owner_id"]
    open_versions = table.read(roster.select("ccn").distinct()).where(
        col("valid_to").isNull()
    )
    old = col("old")
    new = col("new")
    effective_date = lit(roster_date)
    closed_version = struct(
        "valid_from", effective_date.alias("valid_to"), old.alias("terms")
    )
    new_version = struct(
        effective_date.alias("valid_from"),
        lit(None).cast("date").alias("valid_to"),
        new.alias("terms"),
    )
    changes = (
        open_versions.select(*TENURE_KEY, struct(*_TRACKED_COLUMNS).alias("old"))
        .join(
            roster.select(*join_keys, struct(*_TRACKED_COLUMNS).alias("new")),
            join_keys,
            "full",
        )
        .where(~old.eqNullSafe(new))
        .select(*join_keys, inline(array(closed_version, new_version)))
        .where(col("terms").isNotNull())
        .select(*TENURE_KEY, "valid_to", "terms.*")
    )
    table.upsert(changes, _version(roster_date))


def _version(date: dt.date) -> int:
    return int(date.isoformat().replace("-", ""))
