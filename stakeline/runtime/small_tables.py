"""Transfer metadata, such as headers and model coefficients, between Spark and the driver."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stakeline.errors import SizeLimitExceededError

MAX_COLLECTED_ROWS = 1_000_000


def collect_bounded(
    df: DataFrame, description: str, bound: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a small DataFrame. Raises instead of truncating if it exceeds ``bound`` rows."""
    rows = df.take(bound + 1)
    if len(rows) > bound:
        raise SizeLimitExceededError(
            f"Expected at most {bound:,} {description}, but there are more."
        )
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows that has size statistics and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
