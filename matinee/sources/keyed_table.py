"""Idempotent upserts on plain Parquet.

Each write goes to its own versioned folder and is committed by creating a marker file. An interrupted
write therefore leaves the table unchanged, and a replayed write is detected by its version and skipped.
Concurrent writers are not supported.

Rows are hash-bucketed on the first key column and sorted by key. Each commit records the folders that
make up every bucket at that version, so lookups and compactions read only the relevant buckets.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from posixpath import basename, join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from matinee.frames import create_literal_df
from matinee.functions.numeric import bucket
from matinee.session import get_shuffle_partitions
from matinee.sizes import broadcast_if_small
from matinee.sources.exports import read_json, write_json
from matinee.sources.files import exists, glob_paths, iter_names_descending, write_text
from matinee.sources.scratch import materialize

MARKER = "_COMMITTED"
LAYOUT_FILE = "_layout.json"
FULL, CHANGES = "full", "changes"
MIN_BUCKETS = 8
PARTITIONS_PER_BUCKET = 16

# For each bucket, the folder names of the commits that contain its rows, oldest first.
BucketLayout = list[list[str]]


def _parse_version(write: str) -> int:
    return int(write.partition("-")[0])


@dataclass(frozen=True)
class KeyedTable:
    """A versioned Parquet table with one row per key.

    An upsert writes only the changed rows; once a bucket has `compact_after` incremental writes, the
    next upsert to that bucket compacts it. A full write creates `n_buckets` buckets, which by default
    scales with the session's shuffle partition count. Data is never deleted: `superseded` lists the
    folders that a retention job may remove.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    compact_after: int = 16
    n_buckets: int | None = None

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding version `before`."""
        layout = list(enumerate(self._layout(before)))
        base_df = self._newest(
            [(bucket_id, commits[:1]) for bucket_id, commits in layout]
        )
        deltas = [
            (bucket_id, commits[1:]) for bucket_id, commits in layout if commits[1:]
        ]
        return self.overlay(base_df, self._newest(deltas)) if deltas else base_df

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of `read` whose keys appear in `keys_df`.

        `keys_df` should be materialized and may omit all but the first key column. Only the matching
        buckets are scanned, and they are not shuffled unless the keys are too large to broadcast.
        """
        layout = self._layout(before)
        distinct_keys_df = keys_df.select(
            [key for key in self.keys if key in keys_df.columns]
        ).distinct()
        return self._newest(
            [
                (bucket_id, layout[bucket_id])
                for bucket_id in self._touched(keys_df, layout)
            ],
            distinct_keys_df,
        )

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if the table has no commits."""
        return next(map(_parse_version, self._writes()), -1) + 1

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents with `rows`."""
        n_buckets = self.n_buckets or max(
            MIN_BUCKETS, get_shuffle_partitions(self.spark) // PARTITIONS_PER_BUCKET
        )
        self._write(rows, version, FULL, [[] for _ in range(n_buckets)])

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Insert `rows`, replacing existing rows with the same key. Keys must be unique in `rows`."""
        layout = self._layout()
        if not layout:
            return self.replace(rows, version)
        if any(len(commits) > self.compact_after for commits in layout):
            rows = materialize(rows)
            to_compact = [
                bucket_id
                for bucket_id in self._touched(rows, layout)
                if len(layout[bucket_id]) > self.compact_after
            ]
            rows = self.overlay(
                self._newest(
                    [(bucket_id, layout[bucket_id]) for bucket_id in to_compact]
                ),
                rows,
            )
            for bucket_id in to_compact:
                layout[bucket_id] = []
        return self._write(rows, version, CHANGES, layout)

    def add(
        self,
        increments_df: DataFrame,
        version: int | None = None,
        maxima: tuple[str, ...] = (),
    ) -> None:
        """Merge `increments_df`, at most one row per key, into the table's running aggregates.

        Columns listed in `maxima` keep their maximum; all other value columns are summed.
        """
        increments_df = materialize(increments_df)
        agg_exprs = [
            (F.max if name in maxima else F.sum)(name).alias(name)
            for name in self._value_columns()
        ]
        self.upsert(
            self.lookup(increments_df)
            .unionByName(increments_df)
            .groupBy(*self.keys)
            .agg(*agg_exprs),
            version,
        )

    def overlay(self, base_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Return `base_df` with `rows` upserted into it. Both may have columns outside the table schema."""
        unchanged_df = base_df.join(
            broadcast_if_small(rows.select(*self.keys)), list(self.keys), "left_anti"
        )
        return rows.select(*base_df.columns).unionByName(unchanged_df)

    def superseded(self) -> list[str]:
        """List the folders no longer needed to read the table or replay the latest write."""
        retained = set(islice(self._writes(), 2))
        retained |= {
            commit
            for recent in retained
            for commits in self._layout(_parse_version(recent) + 1)
            for commit in commits
        }
        return sorted(
            join(self.path, commit)
            for commit in self._writes()
            if commit not in retained
        )

    def _write(
        self, rows: DataFrame, version: int | None, kind: str, layout: BucketLayout
    ) -> None:
        next_version = self.next_version()
        if version is not None and version < next_version:
            return
        version = next_version if version is None else version
        commit = f"{version:012d}-{kind}"
        folder = join(self.path, commit)
        metadata_columns = {
            "_write": lit(version).cast("bigint"),
            "bucket": self._bucket(layout),
        }
        bucketed_df = (
            rows.to(StructType.fromDDL(self.schema))
            .withColumns(metadata_columns)
            .hint("rebalance", "bucket")
        )
        bucketed_df.sortWithinPartitions("bucket", *self.keys).write.mode(
            "overwrite"
        ).partitionBy("bucket").parquet(folder)
        for bucket_path in glob_paths(self.spark, folder, "bucket=*"):
            layout[int(basename(bucket_path).removeprefix("bucket="))].append(commit)
        write_json(self.spark, join(folder, LAYOUT_FILE), {"buckets": layout})
        write_text(self.spark, join(folder, MARKER), "")

    def _bucket(self, layout: BucketLayout) -> Column:
        return bucket(
            len(layout),
            col(self.keys[0]).cast(
                StructType.fromDDL(self.schema)[self.keys[0]].dataType
            ),
        )

    def _touched(self, rows: DataFrame, layout: BucketLayout) -> Iterable[int]:
        if len(layout) <= 1:
            return range(len(layout))
        return sorted(
            bucket_id
            for (bucket_id,) in rows.select(self._bucket(layout)).distinct().collect()
        )

    def _newest(
        self, buckets: list[tuple[int, list[str]]], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key from the given buckets' commits, optionally filtered by `keys_df`."""
        folders = [
            join(self.path, commit, f"bucket={bucket_id}")
            for bucket_id, commits in buckets
            for commit in commits
        ]
        if not folders:
            return create_literal_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(f"{self.schema}, _write bigint").option(
            "recursiveFileLookup", True
        )
        df = reader.parquet(*folders)
        columns = df.columns[:-1]
        if keys_df is not None:
            df = df.join(broadcast_if_small(keys_df), keys_df.columns, "left_semi")
        if any(len(commits) > 1 for _, commits in buckets):
            latest_values = max_by(struct(*self._value_columns()), "_write").alias(
                "newest"
            )
            df = (
                df.groupBy(*self.keys).agg(latest_values).select(*self.keys, "newest.*")
            )
        return df.select(columns)

    def _writes(self) -> Iterator[str]:
        """Iterate over committed folder names, newest first, checking commit markers lazily."""
        names = (
            name
            for name in iter_names_descending(self.spark, self.path)
            if name[0].isdigit()
        )
        return (
            name for name in names if exists(self.spark, join(self.path, name, MARKER))
        )

    def _layout(self, before: int | None = None) -> BucketLayout:
        last_commit = next(
            (
                commit
                for commit in self._writes()
                if before is None or _parse_version(commit) < before
            ),
            None,
        )
        return (
            read_json(self.spark, join(self.path, last_commit, LAYOUT_FILE))["buckets"]
            if last_commit
            else []
        )

    def _value_columns(self) -> list[str]:
        return [
            name
            for name in StructType.fromDDL(self.schema).names
            if name not in self.keys
        ]
