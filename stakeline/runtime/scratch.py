"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A written table outlives any executor. It also gives the optimizer a true size for what follows,
and lets each of several readers scan only its own columns.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from stakeline.errors import StakelineError
from stakeline.runtime import files

_scoped_temp_tables: ContextVar[list | None] = ContextVar("made_in_block", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch space."""
    return f"{_get_scratch_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, truncating its lineage."""
    return _write_and_read(df, label)[0]


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit.

    Wrap work that ends in a write, so that a long-running job does not accumulate scratch data.
    """
    temp_tables = []
    token = _scoped_temp_tables.set(temp_tables)
    try:
        yield
    finally:
        _scoped_temp_tables.reset(token)
        for spark, scratch_path in temp_tables:
            _delete_directory(spark, scratch_path)


def materialize_with_cleanup(compute: Callable[[], DataFrame], label: str) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    outer_context = copy_context()
    with temporary_tables():
        return outer_context.run(materialize, compute(), label)


def spread(materialized_df: DataFrame) -> DataFrame:
    """Repartition a stored table that has fewer files than cores, before expensive per-row work."""
    parallelism = materialized_df.sparkSession.sparkContext.defaultParallelism
    return (
        materialized_df.repartition(parallelism)
        if len(materialized_df.inputFiles()) < parallelism
        else materialized_df
    )


class IterationCheckpoint:
    """A checkpoint that a loop rewrites on each iteration. Only the latest version is retained."""

    def __init__(self, label: str):
        self._label = label
        self._own_folder: str | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint the next state. The DataFrame from the previous call must not be reused."""
        previous_path = self._own_folder
        state_df, self._own_folder = _write_and_read(df, self._label)
        if previous_path is not None:
            _delete_directory(df.sparkSession, previous_path)
        return state_df

    def advance_by(self, compute: Callable[[], DataFrame]) -> DataFrame:
        """Call :meth:`advance` on the result of ``compute`` and delete its intermediate tables."""
        outer_context = copy_context()
        with temporary_tables():
            return outer_context.run(self.advance, compute())


def _write_and_read(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, label)
    df.write.parquet(scratch_path)
    if (temp_tables := _scoped_temp_tables.get()) is not None:
        temp_tables.append((spark, scratch_path))
    return spark.read.schema(df.schema).parquet(scratch_path), scratch_path


def _delete_directory(spark: SparkSession, scratch_path: str) -> None:
    file_system, hadoop_path = files.resolve_hadoop_path(spark, scratch_path)
    file_system.delete(hadoop_path, True)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise StakelineError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write."
        )
    temp_dir = tempfile.mkdtemp(prefix="stakeline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()
