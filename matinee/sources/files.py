"""Utilities for paths and small text files on any file system Spark is configured for."""

import re
from collections.abc import Iterator
from posixpath import join

from pyspark.sql import SparkSession


class MissingInputError(FileNotFoundError):
    """Raised when a job's required inputs are missing."""


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the file or folder at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def require_paths(spark: SparkSession, *paths: str) -> None:
    """Check that all paths exist, raising a single `MissingInputError` that lists any missing ones."""
    missing = [path for path in paths if not exists(spark, path)]
    if missing:
        raise MissingInputError("missing input: " + ", ".join(missing))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under `folder` that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, join(escape_glob(folder), pattern))
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def iter_names_descending(spark: SparkSession, folder: str) -> Iterator[str]:
    """Iterate over a folder's entry names in descending order, fetching each lazily from the JVM."""
    fs, hadoop_path = resolve_hadoop_path(spark, join(escape_glob(folder), "*"))
    statuses = fs.globStatus(hadoop_path) or []
    return (statuses[i].getPath().getName() for i in reversed(range(len(statuses))))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    require_paths(spark, path)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
