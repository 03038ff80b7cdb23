"""Read a manually maintained source registry from a JSON file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, inline, raise_error

from stakeline.errors import MissingInputError
from stakeline.runtime import files

_FILE_SCHEMA = """
    sources array<struct<
        key: string, portal: string, title_match: string, role: string, required: boolean>>"""


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``source_registry`` table from a file of the form ``{"sources": [...]}``.

    Each entry needs ``key``, ``portal`` and ``title_match``; ``role`` and ``required`` are optional.
    """
    if not files.exists(spark, path):
        raise MissingInputError(f"There is no source registry at {path}.")
    document = spark.read.schema(_FILE_SCHEMA).json(
        path, multiLine=True, mode="FAILFAST"
    )

    def require_field(name: str) -> Column:
        return coalesce(name, raise_error(f"A source in {path} has no {name}."))

    return document.select(inline("sources")).select(
        require_field("key").alias("source_key"),
        require_field("portal").alias("portal"),
        require_field("title_match").alias("title_match"),
        col("role").alias("source_role"),
        col("required").alias("is_required"),
    )
