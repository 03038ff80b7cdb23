"""Runs vectorized kernels over a DataFrame's texts, in slices of a data-independent size."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from stakeline.llm.ragged import Ragged, is_run_start
from stakeline.runtime import files
from stakeline.runtime.scratch import new_scratch_path

SLICE_BYTES = 1 << 20
# By default Spark sends up to 64 MB per batch, and both the JVM and Python hold several copies.
BATCH_BYTES = 4 << 20

Columns = Mapping[str, np.ndarray | pa.Array]

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def text_as_utf8(repaired: bool = False) -> Column:
    """Return ``text`` as bytes, empty if null. If ``repaired``, U+FFFD replaces invalid UTF-8."""
    text = coalesce(col("text").cast("string"), lit(""))
    return (make_valid_utf8(text) if repaired else text).cast("binary")


def iter_key_runs(*keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive rows with identical keys."""
    for start, end in pairwise(
        [*np.flatnonzero(is_run_start(*keys)).tolist(), len(keys[0])]
    ):
        yield slice(start, end)


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, Ragged]]:
    """Yield row slices and their texts, splitting between texts roughly every ``SLICE_BYTES``."""
    for row_slice in iter_key_runs(
        Ragged.from_binary(texts).offsets[:-1] // SLICE_BYTES
    ):
        yield row_slice, Ragged.from_binary(texts[row_slice])


def apply_text_udf(
    kernel: Callable[[Ragged], Columns | np.ndarray | pa.Array],
    return_type: str,
    text_bytes: Column,
) -> Column:
    """Apply ``kernel`` to the texts as an Arrow UDF. A mapping of arrays becomes a struct."""
    prepare_workers(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def process_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_slices(batch):
                yield _to_arrow_array(kernel(texts), arrow_type)

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it again.
    return process_texts.asNondeterministic()(text_bytes)


def apply_batch_udf(
    kernel: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``kernel`` as an Arrow UDF that receives one Arrow array per column for each batch."""
    prepare_workers(SparkSession.active())

    @arrow_udf(return_type)
    def process_batch(*arrays: pa.Array) -> pa.Array:
        return kernel(*arrays)

    return process_batch.asNondeterministic()(*columns)


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each partition's record batches and return the rows it yields."""
    prepare_workers(df.sparkSession)
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in kernel(batches):
            yield pa.RecordBatch.from_struct_array(_to_arrow_array(columns, row_type))

    return df.mapInArrow(process_partition, schema)


def map_small_groups(
    df: DataFrame,
    key_col: str,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to batches of complete groups, sorted by their integer key.

    Batching avoids per-group call overhead, which dominates when groups have only a few rows. The
    caller is responsible for limiting the group size.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for batch in batches:
            keys = batch[key_col].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (
                buffer and buffer[-1][key_col][-1] != batch[key_col][0]
            ):
                yield kernel(pa.concat_batches([*buffer, batch[:last_group_start]]))
                buffer = []
            buffer.append(batch[last_group_start:])
        if buffer:
            yield kernel(pa.concat_batches(buffer))

    return map_partitions(
        df.repartition(key_col).sortWithinPartitions(key_col), process_groups, schema
    )


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors, and limit the Arrow batch size unless already set."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, BATCH_BYTES)
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, package_dir.name)}.zip"
    files.write_bytes(spark, path, archive.getvalue())
    spark.sparkContext.addPyFile(qualify_path(spark, path))
    _contexts_with_package.add(spark.sparkContext)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified path, for readers that do not know Spark's default file system."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def _to_arrow_array(
    values: Columns | np.ndarray | pa.Array, arrow_type: pa.DataType
) -> pa.Array:
    if isinstance(values, Mapping):
        fields = [
            _to_arrow_array(values[field.name], field.type) for field in arrow_type
        ]
        return pa.StructArray.from_arrays(fields, fields=list(arrow_type))
    if isinstance(values, pa.Array):
        return values.cast(arrow_type)
    return pa.array(values, arrow_type)
