"""Load cleaned ratings and movies from a directory containing either cleaned or raw tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from matinee.frames import USER_MOVIE_KEYS, repartition_for_aggregation
from matinee.operators.cleaning import clean_movies, clean_ratings
from matinee.operators.joins import find_hot_keys
from matinee.session import run_concurrently, get_shuffle_partitions
from matinee.sources.files import MissingInputError, exists
from matinee.sources.scratch import materialize
from matinee.sources.tables import read_table, table_path, write_table

CLEANERS = {"ratings": clean_ratings, "movies": clean_movies}

# Below this row count, ratings span so few files that clustering by user has no benefit.
GATHERED_FROM = 1_000_000


def _apply_cleaner(
    raw: DataFrame, cleaner: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return cleaner(
        repartition_for_aggregation(raw, *USER_MOVIE_KEYS)
        if "user_id" in raw.columns
        else raw
    )


def clean_for_write(
    raw: DataFrame, cleaner: Callable[[DataFrame], DataFrame] = clean_ratings
) -> DataFrame:
    """Clean a stored table for writing, clustering large ratings tables by user.

    Without clustering, every downstream aggregation would produce one partial result per user per file.
    Hot users, with more than a partition's share of the rows, stay spread across partitions to avoid skew.
    """
    if "user_id" not in raw.columns or raw.count() < GATHERED_FROM:
        return cleaner(raw)
    non_null_df = raw.filter(isnotnull("user_id"))
    hot_keys = list(
        find_hot_keys(non_null_df, "user_id", get_shuffle_partitions(raw.sparkSession))
    )
    is_hot = col("user_id").isin(hot_keys)
    partitioned_df = repartition_for_aggregation(
        non_null_df.filter(~is_hot).repartition("user_id"), "user_id"
    )
    clustered_df = cleaner(partitioned_df).sortWithinPartitions(*USER_MOVIE_KEYS)
    return (
        clustered_df.union(_apply_cleaner(non_null_df.filter(is_hot), cleaner))
        if hot_keys
        else clustered_df
    )


@dataclass(frozen=True)
class CleanSource:
    """A stored table's `rows` and the cleaning function still to be applied, if any."""

    rows: DataFrame
    cleaner: Callable[[DataFrame], DataFrame] | None = None
    is_whole: bool = True

    def narrowed(self, filter_fn: Callable[[DataFrame], DataFrame]) -> "CleanSource":
        """Filter the source to a subset of users or movies, so that excluded rows are never cleaned."""
        return replace(self, rows=filter_fn(self.rows), is_whole=False)

    def clean(self) -> DataFrame:
        """Return the cleaned rows lazily, for a single scan."""
        return _apply_cleaner(self.rows, self.cleaner) if self.cleaner else self.rows

    def for_storing(self) -> DataFrame:
        """Return the cleaned rows for writing, laid out for downstream reads."""
        return (
            clean_for_write(self.rows, self.cleaner)
            if self.cleaner and self.is_whole
            else self.clean()
        )

    def stored(self, drop_columns: Sequence[str] = ()) -> DataFrame:
        """Return the cleaned rows without `drop_columns`, materialized for repeated scans if they needed cleaning."""
        return (
            materialize(self.for_storing().drop(*drop_columns))
            if self.cleaner
            else self.rows.drop(*drop_columns)
        )


def open_clean(spark: SparkSession, folder: str, *names: str) -> list[CleanSource]:
    """Open each NAME_clean, falling back to the raw table NAME. Raise one error listing all missing inputs."""
    sources, missing = [], []
    for name in names:
        if exists(spark, table_path(folder, f"{name}_clean")):
            sources.append(CleanSource(read_table(spark, folder, f"{name}_clean")))
        elif exists(spark, table_path(folder, name)):
            sources.append(CleanSource(read_table(spark, folder, name), CLEANERS[name]))
        else:
            missing.append(f"{table_path(folder, name + '_clean')} or {name}.parquet")
    if missing:
        raise MissingInputError("missing input: " + ", ".join(missing))
    return sources


def write_clean(spark: SparkSession, folder: str, **raw: DataFrame) -> list[DataFrame]:
    """Clean each raw table NAME, overwrite NAME_clean, and read the written tables back."""
    cleaned_tables = {
        name: clean_for_write(df, CLEANERS[name]) for name, df in raw.items()
    }
    write_jobs = (
        partial(write_table, df, folder, f"{name}_clean")
        for name, df in cleaned_tables.items()
    )
    return run_concurrently(spark, *write_jobs)
