"""Upsert a batch of new ratings into the stored clean table."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit, when

from matinee.frames import USER_MOVIE_KEYS
from matinee.operators.cleaning import clean_ratings, detect_rating_changes
from matinee.sources.keyed_table import KeyedTable
from matinee.sources.scratch import materialize
from matinee.sources.tables import RATINGS_SCHEMA, read_table


def current_ratings(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the table holding the latest valid rating for each user-movie pair."""
    return KeyedTable(
        spark, join(base_dir, "current_ratings"), RATINGS_SCHEMA, tuple(USER_MOVIE_KEYS)
    )


def merge_ratings(
    table: KeyedTable, raw_ratings: DataFrame, version: int | None = None
) -> DataFrame:
    """Upsert new or more recent ratings, and return the changes from `detect_rating_changes`.

    Replaying a versioned merge is idempotent: it writes nothing and returns the same changes.
    """
    incoming_ratings = materialize(clean_ratings(raw_ratings))
    changes = materialize(
        detect_rating_changes(
            table.lookup(incoming_ratings, before=version), incoming_ratings
        )
    )
    table.upsert(changes, version)
    return changes


def merge_delivery(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Upsert `new_ratings` into the stored table, initializing it from cleaned `ratings` on the first run only.

    Returns the merged table with each row's `outcome`: 'inserted', 'updated' or 'unchanged'.
    The merge is idempotent, and an interrupted merge leaves the table unchanged.
    """
    new_ratings = read_table(spark, input_dir, "new_ratings")
    table = current_ratings(spark, output_dir)
    if table.next_version() == 0:
        table.replace(clean_ratings(read_table(spark, input_dir, "ratings")))
    existing_ratings = table.read().withColumn("outcome", lit("unchanged"))
    outcome = when(isnull("previous_rating"), "inserted").otherwise("updated")
    return table.overlay(
        existing_ratings,
        merge_ratings(table, new_ratings).withColumn("outcome", outcome),
    )
