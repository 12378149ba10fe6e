"""Spark session setup and helpers for running independent jobs concurrently."""

import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Condition
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS = 4

# Static settings that cannot change once the session has started.
START_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Enlarge the codegen cache: a job runs hundreds of short queries, many of them similar.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MERGED_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# A rating takes about 7 bytes on disk and 20 in a shuffle, but over 100 in an aggregation hash table.
# These sizes give each task about a million ratings.
TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "512k",
    MERGED_SIZE: "16m",
}

# AQE coalesces small shuffle partitions but never splits an aggregation's partitions, so shuffles start
# with one partition per this many bytes of input.
BYTES_PER_PARTITION = 2**22
FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# AQE coalesces by compressed size, so a large partition can hold aggregates for millions of users. With a large
# advisory size, this minimum preserves the partition count; partitions under 1 MB are still coalesced.
FEWEST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.minPartitionNum"
# Keys that record the values this library set for those settings; any other value is user-configured.
SIZED_PARTITIONS = {
    FIRST_PARTITIONS: "spark.matinee.sizedPartitions",
    FEWEST_PARTITIONS: "spark.matinee.sizedFewestPartitions",
}

# Defaults that spark-submit or the cluster configuration can override.
QUERY_SETTINGS = TASK_SETTINGS | {
    "spark.sql.session.timeZone": "UTC",
    # Ratings compress to a few bytes each, so even a 1 MB partition justifies its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def _set_defaults(spark: SparkSession, settings: dict[str, str]) -> list[str]:
    """Apply the settings that are not already configured, and return their keys."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    return unset_keys


def start_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for this library's jobs. `master` defaults to the one passed to spark-submit.

    These settings do not affect results, so any existing session also works.
    """
    builder = SparkSession.builder.appName("matinee").config(
        map=START_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _set_defaults(spark, QUERY_SETTINGS)
    if is_local(spark):
        _set_defaults(
            spark,
            {
                "spark.sql.shuffle.partitions": str(
                    spark.sparkContext.defaultParallelism
                )
            },
        )
    return spark


def _increase_partitions(
    spark: SparkSession, name: str, default: int, wanted: int
) -> None:
    """Raise a partition count setting above Spark's default, unless the user has configured it."""
    current = spark.conf.get(name, None)
    auto_sized = spark.conf.get(SIZED_PARTITIONS[name], None)
    if current not in (None, auto_sized):
        return
    num_partitions = max(default, int(auto_sized or 0), wanted)
    if num_partitions > int(current or default):
        for setting in (SIZED_PARTITIONS[name], name):
            spark.conf.set(setting, str(num_partitions))


def limit_partition_size(spark: SparkSession, table_bytes: int = 0) -> None:
    """Keep input and shuffle partitions small without overriding user-configured settings.

    The partition count never decreases, since queries on previously opened tables may not have run yet.
    """
    _set_defaults(spark, TASK_SETTINGS)
    wanted = table_bytes // BYTES_PER_PARTITION
    _increase_partitions(
        spark,
        FIRST_PARTITIONS,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        wanted,
    )
    if _exceeds_default_size(spark, MERGED_SIZE):
        _increase_partitions(
            spark, FEWEST_PARTITIONS, spark.sparkContext.defaultParallelism, wanted
        )


def _parse_size_bytes(size: str) -> int:
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)


def _exceeds_default_size(spark: SparkSession, name: str) -> bool:
    return _parse_size_bytes(
        spark.conf.get(name, TASK_SETTINGS[name])
    ) > _parse_size_bytes(TASK_SETTINGS[name])


def has_large_partitions(spark: SparkSession) -> bool:
    """Return whether any configured partition size exceeds the default that `limit_partition_size` applies."""
    return any(_exceeds_default_size(spark, name) for name in TASK_SETTINGS)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    return int(
        spark.conf.get(FIRST_PARTITIONS, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


@contextmanager
def unless_set(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply settings for the duration of a `with` block, skipping any that are already configured."""
    applied_keys = _set_defaults(spark, settings)
    try:
        yield
    finally:
        for name in applied_keys:
            spark.conf.unset(name)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


class ResourceBudget:
    """A resource quota, such as disk bytes, shared by concurrent jobs. A job that exceeds the total runs alone."""

    def __init__(self, total: int):
        self._total = total
        self._taken = 0
        self._changed = Condition()

    @contextmanager
    def taking(self, amount: int) -> Iterator[None]:
        """Wait until `amount` is available, then reserve it for the duration of a `with` block."""
        with self._changed:
            self._changed.wait_for(
                lambda: self._taken == 0 or self._taken + amount <= self._total
            )
            self._taken += amount
        try:
            yield
        finally:
            with self._changed:
                self._taken -= amount
                self._changed.notify_all()
