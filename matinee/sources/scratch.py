"""Materialize intermediate tables in the cluster's shared folder, `spark.checkpoint.dir`.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives
downstream steps column pruning and accurate size statistics. Each application creates its own
subfolder and deletes only that. If the setting is absent, a local session creates a temporary
shared folder and also deletes it on exit.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from posixpath import join
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession

from matinee.session import is_local, unless_set
from matinee.sources.files import resolve_hadoop_path

FREE_SHUFFLE_FILES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_active_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and use it as Spark's checkpoint directory if none is set."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="matinee-")
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.deleteOnExit(hadoop_path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


@cache
def _application_folder(application_id: str, shared: str) -> str:
    folder = join(shared, f"matinee-{application_id}-{uuid4().hex}")
    fs, hadoop_path = resolve_hadoop_path(SparkSession.active(), folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is deleted when the enclosing `scratch_scope` or the application exits."""
    parent = _active_scope.get() or _application_folder(
        spark.sparkContext.applicationId, shared_folder(spark)
    )
    return join(parent, f"{prefix}-{uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit so they don't accumulate in long-running jobs."""
    folder = scratch_folder(spark, "scope")
    token = _active_scope.set(folder)
    try:
        yield
    finally:
        _active_scope.reset(token)
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def first_row(df: DataFrame) -> Row | None:
    """Eagerly compute a DataFrame's first row and clean up the query's shuffle files."""
    with unless_set(df.sparkSession, FREE_SHUFFLE_FILES):
        return df.first()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to a scratch table and read it back. Cleans up the query's shuffle files."""
    spark = df.sparkSession
    path = scratch_folder(spark, "table")
    with unless_set(spark, FREE_SHUFFLE_FILES):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
