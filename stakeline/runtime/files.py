"""Read and write small metadata files on any file system that Spark is configured for."""

import json
import uuid

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path or URI."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def read_marker(spark: SparkSession, path: str) -> dict:
    """Read a JSON marker file written by :func:`write_marker`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, content: dict) -> None:
    """Create a JSON marker file atomically."""
    write_bytes(spark, path, json.dumps(content).encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically by writing to a temporary path and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.tmp"
    file_system, hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    commit_path(spark, temp_path, path)


def commit_path(spark: SparkSession, temp_path: str, path: str) -> None:
    """Commit a fully written file or directory by renaming it to its final path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, temp_path)
    if not file_system.rename(hadoop_path, resolve_hadoop_path(spark, path)[1]):
        raise OSError(
            f"Could not create {path}. Is another job writing to the same folder?"
        )
