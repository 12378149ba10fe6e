"""Test that no single task receives all per-user aggregates, even when AQE coalesces into large partitions."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from matinee import queries, session
from matinee.sources.files import stored_bytes
from matinee.sources.tables import table_path, write_table
from tests import datasets

N_USERS = 20_000


@pytest.fixture(scope="module")
def crowd_dir(spark, tmp_path_factory):
    movies = [
        (movie, f"Movie {movie}", "Drama|Comedy" if movie % 2 else "Drama")
        for movie in range(5)
    ]
    data_dir = datasets.write_tables(
        tmp_path_factory.mktemp("crowd"), movies=movies, links=[], served_recs=[]
    )
    columns = (
        "id div 2 AS user_id",
        "id % 5 AS movie_id",
        "4 + id % 3 / 2 AS rating",
        "id AS ts",
    )
    write_table(
        spark.range(2 * N_USERS).selectExpr(*columns).coalesce(1), data_dir, "ratings"
    )
    return data_dir


@pytest.fixture
def n_partitions(spark):
    return spark.sparkContext.defaultParallelism + 8


@pytest.fixture
def merging(spark, crowd_dir, n_partitions, monkeypatch):
    table_bytes = stored_bytes(spark, table_path(crowd_dir, "ratings"))
    monkeypatch.setattr(session, "BYTES_PER_PARTITION", table_bytes // n_partitions)
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    new_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.parallelismFirst", "false"
    )
    new_session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return new_session


def test_min_partitions_scale_with_largest_table_unless_overridden(spark, merging):
    def update_min_partitions(spark_session, n_splits: int) -> str | None:
        session.limit_partition_size(
            spark_session, n_splits * session.BYTES_PER_PARTITION
        )
        return spark_session.conf.get(session.FEWEST_PARTITIONS, None)

    assert [update_min_partitions(merging, n) for n in (1, 5000, 2000, 9000)] == [
        None,
        "5000",
        "5000",
        "9000",
    ]
    merging.conf.set(session.FEWEST_PARTITIONS, "3")
    assert update_min_partitions(merging, 10_000) == "3"
    assert update_min_partitions(spark.newSession(), 10_000) is None
