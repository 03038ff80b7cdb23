"""Create Spark sessions for the CLI and for jobs that need configuration overrides."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Applied only when not already set by spark-submit or the cluster. These do not affect results.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A raw page can be a megabyte, so Spark's default batch of 4,096 rows would use gigabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.session.timeZone": "UTC",
}


def get_or_create_session(app_name: str = "stakeline") -> SparkSession:
    """Return the active session, or create one with library defaults and the Spark UI disabled."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for name, value in DEFAULT_SETTINGS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session on the same cluster with ``settings`` applied. ``spark`` is unchanged."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(name) != value:
            session.conf.set(name, value)
    return session
