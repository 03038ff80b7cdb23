"""Monitor daily load volumes, late-arriving rows and rows with missing or invalid keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, datediff, lit

from stakeline.functions.text import strip
from stakeline.functions.values import clean_identifier
from stakeline.home_health import OWNERS, PANEL_SOURCES, QUALITY
from stakeline.plans.project import Project
from stakeline.runtime.session import with_settings
from stakeline.sources.tables import SNAPSHOT_TABLES
from stakeline.streaming.job import StreamingJob

# Every state store partition writes files in every batch, however few rows it holds.
STATE_PARTITIONS = "2"

_SOURCE_DAY_KEY = ["source_key", "load_date"]


class LoadMonitor(StreamingJob):
    """Maintains load metrics per source and load date.

    State is only one row per source and day, so this job can use Spark's built-in streaming
    aggregation without a watermark, and late rows are never dropped.
    """

    name = "load_monitor"
    inputs = tuple(SNAPSHOT_TABLES.values())

    def __init__(self, project: Project):
        spark = with_settings(
            project.spark, {"spark.sql.shuffle.partitions": STATE_PARTITIONS}
        )
        super().__init__(Project(spark, project.root))
        self.table = self.own_table("daily_loads", _SOURCE_DAY_KEY, small=True)

    def stream(self) -> DataFrame:
        return daily_loads(self.landed_sources(*PANEL_SOURCES))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id in self.table.versions():
            # An already written batch must still be executed, or Spark won't commit its state.
            batch.write.format("noop").mode("overwrite").save()
        self.table.upsert(batch, batch_id)


def daily_loads(df: DataFrame) -> DataFrame:
    """Compute total, late and missing-key row counts and max delay per source and load date."""
    source = col("source_key")
    delay_days = datediff("load_date", "snapshot_date")
    missing_ccn = (source != OWNERS) & clean_identifier("ccn").isNull()
    missing_enrollment_id = (source != QUALITY) & (
        coalesce(strip("enrollment_id"), lit("")) == ""
    )
    return (
        df.withColumn("load_date", col("loaded_at").cast("date"))
        .groupBy(*_SOURCE_DAY_KEY)
        .agg(
            count("*").alias("loaded_rows"),
            count_if(delay_days > 0).alias("late_rows"),
            F.max(delay_days).alias("max_delay_days"),
            count_if(missing_ccn | missing_enrollment_id).alias("keyless_rows"),
        )
    )
