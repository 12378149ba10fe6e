"""Test that aggregations over nearly all ratings keep tasks small in a session configured for large partitions."""

from pathlib import Path

import pytest

from matinee import queries, session
from matinee.operators.joins import LookupJoin

N_PARTITIONS = 11
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ONE_PASS_QUERIES = [
    "profile_raw_tables",
    "cast_interactions",
]
MATERIALIZING_QUERIES = [
    "bias_baseline_rmse",
    "cold_start_report",
    "evaluation_ground_truth",
    "explore_and_split",
    "explore_and_split_large",
]


@pytest.fixture
def coarse(spark, small_dir, monkeypatch):
    table_bytes = Path(small_dir, "ratings.parquet").stat().st_size
    monkeypatch.setattr(session, "BYTES_PER_PARTITION", table_bytes // N_PARTITIONS)
    new_session = spark.newSession()
    new_session.conf.set(MAX_PARTITION_BYTES_KEY, "128m")
    new_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    return new_session


@pytest.mark.parametrize(
    "size, is_large",
    [("5000", False), ("8MB", False), ("8388609b", True), ("1g", True)],
)
def test_has_large_partitions_handles_size_units(spark, size, is_large):
    new_session = spark.newSession()
    assert not session.has_large_partitions(new_session)
    new_session.conf.set(MAX_PARTITION_BYTES_KEY, size)
    assert session.has_large_partitions(new_session) == is_large


def test_fan_out_join_keeps_hot_key_spread_across_partitions(coarse):
    facts = coarse.range(0, 400, numPartitions=8).selectExpr("0L AS key")
    lookup = coarse.range(3).selectExpr("0L AS key", "id")
    joined = LookupJoin("key", broadcast=False, hot={0: 8})(
        facts, lookup, fans_out=True
    )
    sizes = [
        row["count"]
        for row in joined.selectExpr("spark_partition_id() AS n")
        .groupBy("n")
        .count()
        .collect()
    ]
    assert sum(sizes) == 1200 and max(sizes) <= 600
