"""Test that task count scales with ratings volume while task size and partial aggregates per user stay bounded."""

from pathlib import Path

import pytest
from pyspark.sql.functions import input_file_name

from matinee import queries, session
from matinee.operators.cleaning import clean_ratings
from matinee.queries import inputs
from matinee.sources import clean_tables
from matinee.sources.tables import write_table
from tests.support import assert_same_rows

N_PARTITIONS = 37
AGGREGATING_QUERIES = [
    "profile_raw_tables",
    "bias_baseline_rmse",
    "cast_interactions",
    "cold_start_report",
    "evaluation_ground_truth",
    "explore_and_split",
    "explore_and_split_large",
]


def test_user_ratings_are_colocated_in_one_file_unless_key_is_skewed(
    spark, tmp_path, without_broadcast, monkeypatch
):
    monkeypatch.setattr(clean_tables, "GATHERED_FROM", 1000)
    user_id_expr = (
        "CASE WHEN id % 2 = 0 THEN -1 WHEN id % 101 > 0 THEN id % 101 END AS user_id"
    )
    df = spark.range(40_000).selectExpr(
        user_id_expr, "id % 997 AS movie_id", "id % 12 / 2 AS rating", "id AS ts"
    )
    raw_df = write_table(df, str(tmp_path), "ratings")
    materialized_df = inputs.load_materialized_ratings(spark, str(tmp_path))
    assert_same_rows(materialized_df, clean_ratings(raw_df))
    user_files_df = materialized_df.select("user_id", input_file_name()).distinct()
    n_files_by_user = dict(user_files_df.groupBy("user_id").count().collect())
    assert n_files_by_user.pop(-1) == 8 and set(n_files_by_user.values()) == {1}


def test_shuffle_partitions_scale_with_largest_table_unless_overridden(spark):
    isolated_spark = spark.newSession()
    for size_multiplier, expected in [(1, 8), (50, 50), (20, 50), (300, 300)]:
        session.limit_partition_size(
            isolated_spark, size_multiplier * session.BYTES_PER_PARTITION
        )
        assert session.get_shuffle_partitions(isolated_spark) == expected
    isolated_spark.conf.set(session.FIRST_PARTITIONS, "10")
    session.limit_partition_size(isolated_spark, 500 * session.BYTES_PER_PARTITION)
    assert session.get_shuffle_partitions(isolated_spark) == 10
