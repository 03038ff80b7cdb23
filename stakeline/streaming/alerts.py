"""Alerts on agencies that gain a financial owner, corrected as late data arrives."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lag, lit

from stakeline.home_health import PANEL_FIELDS, PANEL_SOURCES
from stakeline.operators.calendars import AGENCY_DATE, agency_history
from stakeline.operators.history import History
from stakeline.operators.panel import add_changes
from stakeline.plans.merge import upsert_panel
from stakeline.plans.project import Project
from stakeline.sources.tables import SNAPSHOT_TABLES
from stakeline.streaming.job import StreamingJob

ALERT_COLUMNS = [
    *AGENCY_DATE,
    "previous_date",
    "prev_owner_count",
    "financial_owner_count",
    "quality_star_delta",
]


class TransitionAlerts(StreamingJob):
    """Maintains the active alerts: the panel's transitions across all data received so far.

    A late enrollment can relink historical rosters, so all input rows are retained. Each batch is
    merged into a panel table, and only the changed panel rows create, update or retract alerts.
    """

    name = "transition_alerts"
    inputs = tuple(SNAPSHOT_TABLES.values())
    flags_owners = True

    def __init__(self, project: Project):
        super().__init__(project)
        self.received = f"{project.root}/tables/alert_inputs"
        self.panel = self.own_table("alert_panel", AGENCY_DATE)
        self.table = self.own_table("transition_alerts", AGENCY_DATE)

    def stream(self) -> DataFrame:
        return self.landed_sources(*PANEL_SOURCES).drop("loaded_at")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        folder = f"{self.received}/batch_id={batch_id}"
        batch.write.mode("overwrite").partitionBy(
            "source_key", "snapshot_date"
        ).parquet(folder)
        is_new = col("batch_id") == batch_id
        upsert_panel(
            self.panel, self._history(batch), is_new, batch_id, _with_previous_date
        )

        changed = self.panel.written_by(batch_id)
        is_alert = col("became_financially_owned")
        retractions = changed.where(~is_alert & (col("change_kind") == "updated"))
        self.table.upsert(
            changed.where(is_alert).select(*ALERT_COLUMNS), batch_id, retractions
        )

    def _history(self, batch: DataFrame) -> History:
        schema = batch.withColumn("batch_id", lit(None).cast("bigint")).schema
        received = self.project.spark.read.schema(schema).parquet(self.received)
        dfs_by_source = {
            key: received.where(col("source_key") == key).select(
                "batch_id",
                "row_ord",
                "snapshot_date",
                *(field.name for field in fields),
            )
            for key, fields in PANEL_FIELDS.items()
        }
        return History(dfs_by_source.get, self.vocabulary.financial_phrases)


def _with_previous_date(levels: DataFrame) -> DataFrame:
    previous_date = lag("snapshot_date").over(agency_history())
    return add_changes(levels).withColumn("previous_date", previous_date)
