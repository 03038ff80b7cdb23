"""Streaming jobs that update conformed ratings and the agency directory as quality rows arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, when

from stakeline.home_health import QUALITY
from stakeline.operators.calendars import AGENCY_DATE, list_dates
from stakeline.operators.conform import QUALITY_COLUMNS, type_quality
from stakeline.plans.project import Project
from stakeline.sources.keyed_table import KeyedTable
from stakeline.streaming.job import StreamingJob

_AGENCY_DETAIL_COLUMNS = ["provider_name", "state", "declared_ownership_type"]


class ConformedQuality(StreamingJob):
    """Keeps the first typed row in source order per agency and date, regardless of arrival time."""

    name = "conformed_quality"
    inputs = ("quality_snapshots",)

    def __init__(self, project: Project):
        super().__init__(project)
        self.table = self.own_table("conformed_quality", AGENCY_DATE)

    def stream(self) -> DataFrame:
        return self.landed_sources(QUALITY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_ratings(self.table, batch_df, batch_id)


class CurrentAgencies(StreamingJob):
    """Maintains each agency's latest details and last published rating.

    A late row can replace a rating with a suppressed value, which restores an older rating. The job
    therefore also stores the conformed history and recomputes the rows of agencies that changed.
    """

    name = "current_agencies"
    inputs = ("quality_snapshots",)

    def __init__(self, project: Project):
        super().__init__(project)
        self.history = self.own_table("agency_history", AGENCY_DATE)
        self.table = self.own_table("current_agencies", ["ccn"])

    def stream(self) -> DataFrame:
        return self.landed_sources(QUALITY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_ratings(self.history, batch_df, batch_id)
        changed_keys = self.history.written_by(batch_id).select("ccn")
        self.table.upsert(
            build_agency_directory(self.history.read(changed_keys)), batch_id
        )


def upsert_ratings(table: KeyedTable, quality_df: DataFrame, version: int) -> None:
    """Upsert quality rows that have a new key or precede the stored row in source order."""
    valid_df = (
        type_quality(quality_df)
        .dropna(subset="ccn")
        .select(*QUALITY_COLUMNS, "row_ord")
    )
    table.upsert(
        table.improvements(valid_df, "row_ord", list_dates(quality_df)), version
    )


def build_agency_directory(ratings_df: DataFrame) -> DataFrame:
    """Return one row per agency with its date range, latest details and last non-null rating."""
    date = col("snapshot_date")
    rating_date = when(col("quality_star").isNotNull(), date)
    return ratings_df.groupBy("ccn").agg(
        F.min(date).alias("first_date"),
        F.max(date).alias("latest_date"),
        *(max_by(column, date).alias(column) for column in _AGENCY_DETAIL_COLUMNS),
        max_by("quality_star", rating_date).alias("last_star"),
        F.max(rating_date).alias("last_star_date"),
    )
