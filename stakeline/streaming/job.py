"""Base class for streaming jobs, covering inbox reads, checkpointing and recovery."""

from abc import ABC, abstractmethod
from functools import reduce
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from stakeline.errors import MissingInputError, StakelineError
from stakeline.operators.headers import select_by_alias
from stakeline.plans.project import Project
from stakeline.runtime import files
from stakeline.sources.keyed_table import KeyedTable
from stakeline.sources.tables import SCHEMAS, SNAPSHOT_TABLES

INBOX_READ_OPTIONS = {
    "maxBytesPerTrigger": 2**40,
    "recursiveFileLookup": True,
    # By default Spark ignores files more than a week older than the newest file it has seen.
    "maxFileAge": "36500d",
}


class StreamingJob(ABC):
    """Incrementally updates a project's tables from the Parquet files that land in its inbox.

    ``inputs`` lists the landed tables the job reads, and ``arrival`` is their ingestion timestamp
    column. If ``flags_owners`` is set, the financial phrases must not change after the first run.
    """

    name: ClassVar[str]
    inputs: ClassVar[tuple[str, ...]]
    arrival: ClassVar[str] = "loaded_at"
    flags_owners: ClassVar[bool] = False

    def __init__(self, project: Project):
        self.project = project
        self.vocabulary = project.vocabulary()
        self._tables: list[KeyedTable] = []

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`apply`."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the job's tables. Must be idempotent."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the job, resuming from its checkpoint if one exists.

        Without an ``interval`` such as ``"10 minutes"``, it processes all available data and stops.
        """
        checkpoint = self.project.stream_state(self.name)
        is_fresh_start = not files.exists(self.project.spark, checkpoint)
        if is_fresh_start and any(table.versions() for table in self._tables):
            raise StakelineError(
                f"The tables of {self.name} exist but its progress in {checkpoint} is gone, so new "
                "batches would be mistaken for old ones. Restore it, or start a new project."
            )
        if self.flags_owners:
            self._keep_to_first_phrases(f"{checkpoint}-phrases.json")
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream()
            .writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(self.apply)
            .trigger(**trigger)
            .start()
        )

    def own_table(self, name: str, keys: list[str], small: bool = False) -> KeyedTable:
        """Register and return a table that is versioned by this job's batch ids."""
        self._tables.append(self.project.table(name, keys, small))
        return self._tables[-1]

    def landed(self, table: str) -> DataFrame:
        """Stream an input table with its declared schema. Override to read from another source."""
        spark = self.project.spark
        folder = self.project.inbox(table)
        if not files.exists(spark, folder):
            raise MissingInputError(
                f"{self.name} reads {folder}, which does not exist yet."
            )
        return (
            spark.readStream.schema(SCHEMAS[table])
            .options(**INBOX_READ_OPTIONS)
            .parquet(folder)
        )

    def landed_sources(self, *source_keys: str) -> DataFrame:
        """Union panel sources into one stream, resolving aliases and adding ``source_key``."""

        def read_source(key: str) -> DataFrame:
            df = select_by_alias(
                self.landed(SNAPSHOT_TABLES[key]), self.vocabulary.fields[key]
            )
            return df.withColumn("source_key", lit(key))

        streams = map(read_source, source_keys)
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)

    def _keep_to_first_phrases(self, path: str) -> None:
        spark = self.project.spark
        config = {"phrases": sorted(self.vocabulary.financial_phrases)}
        if not files.exists(spark, path):
            files.write_marker(spark, path, config)
        elif files.read_marker(spark, path) != config:
            raise StakelineError(
                f"{self.name} has flagged owners by the phrases in {path}, and the project now "
                "has others. Save those again, or start a new project."
            )
