"""Streaming queries that replay raw tables in arrival order, restarting the job between batches.

Each function takes a Spark session and a data directory, and returns the job's output table.
"""

from pyspark.sql import DataFrame, SparkSession

from stakeline.operators.history import History
from stakeline.plans.project import Project
from stakeline.streaming.alerts import TransitionAlerts
from stakeline.streaming.monitor import LoadMonitor
from stakeline.streaming.ownership import OwnershipFeatures
from stakeline.streaming.pages import PageIngest
from stakeline.streaming.ratings import ConformedQuality, CurrentAgencies
from stakeline.streaming.replay import replay


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record totals per pull, ingested exactly once despite retries and redeliveries."""
    job = PageIngest(Project.in_scratch(spark))
    replay(job, data_dir)
    return job.pull_totals()


def stream_conform_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conformed ratings, deduplicated by keeping the first row in source order."""
    job = ConformedQuality(Project.in_scratch(spark))
    replay(job, data_dir)
    return job.table.read()


def stream_current_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's latest details and last published rating."""
    job = CurrentAgencies(Project.in_scratch(spark))
    replay(job, data_dir)
    return job.table.read()


def stream_ownership_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's ownership features, updated incrementally as roster rows arrive."""
    enrollments = History.from_tables(spark, data_dir).enrollments()
    job = OwnershipFeatures(Project.in_scratch(spark), enrollments)
    replay(job, data_dir)
    return job.table.read()


def stream_transition_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts for new financial owners that remain valid after all late data arrives."""
    job = TransitionAlerts(Project.in_scratch(spark))
    replay(job, data_dir)
    return job.table.read()


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily load volumes per source, with counts of late rows and invalid keys."""
    job = LoadMonitor(Project.in_scratch(spark))
    replay(job, data_dir)
    return job.table.read()
