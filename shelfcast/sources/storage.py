"""File helpers built on the Hadoop FileSystem API, so paths work on both HDFS and object stores."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the on-disk size of the tables ``df`` reads; very large if Spark has no statistics.

    Unlike ``df.inputFiles()``, the cost does not grow with the number of files.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def write_bytes(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, content: Any) -> None:
    """Write progress metadata to a small JSON file."""
    write_bytes(spark, path, json.dumps(content).encode())


def read_metadata(spark: SparkSession, path: str) -> Any:
    """Read JSON written by :func:`write_note`; return ``None`` if it is missing or truncated."""
    try:
        return json.loads(read_bytes(spark, path)) if exists(spark, path) else None
    except json.JSONDecodeError:
        return None


@contextmanager
def finishing(spark: SparkSession, folder: str, receipt: Any = True) -> Iterator[None]:
    """Mark a folder as incomplete on entry, and as complete when the ``with`` block succeeds.

    The marker is stored outside the folder, because one inside could survive a partial overwrite.
    """
    write_note(spark, _completion_marker_path(folder), None)
    yield
    write_note(spark, _completion_marker_path(folder), receipt)


def read_completion_marker(spark: SparkSession, folder: str) -> Any:
    """Return the value :func:`finishing` wrote, or ``None`` if the folder is incomplete or missing."""
    return (
        read_metadata(spark, _completion_marker_path(folder))
        if exists(spark, folder)
        else None
    )


def _completion_marker_path(folder: str) -> str:
    parent, _, name = folder.rpartition("/")
    return f"{parent}/_finished/{name}"
