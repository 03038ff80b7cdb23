"""Parquet outputs that a stage fully overwrites on every run."""

import logging

from pyspark.sql import DataFrame, SparkSession

from stakeline.runtime import files

log = logging.getLogger(__name__)


def overwrite(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with ``df`` and return a DataFrame that reads the written files."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Check whether the last :func:`overwrite` finished. A failed write reads as an empty table."""
    return files.exists(spark, f"{folder}/_SUCCESS")


def report(issues_df: DataFrame, folder: str, description: str) -> int:
    """Write all issue rows, log a warning if there are any, and return the row count."""
    if count := overwrite(issues_df, folder).count():
        log.warning("%d %s, all listed in %s.", count, description, folder)
    return count
