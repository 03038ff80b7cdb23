"""Decode API responses into a record store as they land."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    count_if,
    map_values,
    size,
    when,
)

from stakeline.operators.calendars import list_dates
from stakeline.plans.project import Project
from stakeline.runtime.concurrency import map_concurrently
from stakeline.sources.keyed_table import KeyedTable
from stakeline.sources.pages import (
    PAGE_KEY,
    PULL_KEY,
    decode_pages,
    page_records,
    unreadable_pages,
)
from stakeline.streaming.job import StreamingJob


class PageIngest(StreamingJob):
    """Stores the records of the first valid response per offset and quarantines malformed ones.

    Responses are ordered by ``page_id``, so a late-arriving lower id replaces a stored higher one.
    """

    name = "page_ingest"
    inputs = ("api_pages",)
    arrival = "fetched_at"

    def __init__(self, project: Project):
        super().__init__(project)
        self.responses = self.own_table("page_responses", ["page_id"])
        self.quarantine = self.own_table("unreadable_pages", ["page_id"])
        self.pages = self.own_table("page_records", PAGE_KEY)

    def stream(self) -> DataFrame:
        unreadable_body = when(col("record_count").isNull(), col("body"))
        return decode_pages(self.landed("api_pages")).withColumn(
            "body", unreadable_body
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            changes = self._changes(batch)
            map_concurrently(
                batch.sparkSession,
                lambda table: table.upsert(changes[table], batch_id),
                changes,
            )
        finally:
            batch.unpersist()

    def pull_totals(self) -> DataFrame:
        """Count the stored responses, pages, records and non-null values per pull."""
        stored_pages = self.pages.read()
        response_counts = (
            self.responses.read()
            .groupBy(*PULL_KEY)
            .agg(
                count("*").alias("responses"),
                count_if(~col("is_readable")).alias("unreadable_responses"),
            )
        )
        page_counts = stored_pages.groupBy(*PULL_KEY).agg(
            count("*").alias("stored_pages")
        )
        record_counts = (
            page_records(stored_pages)
            .groupBy(*PULL_KEY)
            .agg(
                count("*").alias("stored_records"),
                F.sum(size(array_compact(map_values("record")))).alias("stored_values"),
            )
        )
        return (
            response_counts.join(page_counts, PULL_KEY, "left")
            .join(record_counts, PULL_KEY, "left")
            .fillna(0)
        )

    def _changes(self, decoded: DataFrame) -> dict[KeyedTable, DataFrame]:
        is_readable = col("record_count").isNotNull()
        responses = decoded.select(
            "page_id", *PULL_KEY, is_readable.alias("is_readable")
        )
        pages = decoded.where(is_readable).select(
            *PAGE_KEY, "page_id", "record_count", "records"
        )
        return {
            self.responses: responses.distinct(),
            self.quarantine: unreadable_pages(decoded).distinct(),
            self.pages: self.pages.improvements(
                pages, "page_id", list_dates(decoded, "pull_date")
            ),
        }
