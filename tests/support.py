"""Helpers for running SQL on the test tables and comparing results."""

import csv
from concurrent.futures import ThreadPoolExecutor
from math import isclose
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from matinee.frames import create_literal_df
from matinee.sources.tables import RATINGS_SCHEMA


def sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'"
                )
        return connection.sql(statement).to_arrow_table()


def sql_rows(data_dir: str, statement: str) -> list[tuple]:
    return as_tuples(sql(data_dir, statement))


def as_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def make_df(spark, rows: list[tuple], schema: str = RATINGS_SCHEMA) -> DataFrame:
    columns = create_literal_df(spark, [], schema).columns
    return create_literal_df(spark, (dict(zip(columns, row)) for row in rows), schema)


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    return (
        (0, 0)
        if value is None
        else (1, round(value, 5) if isinstance(value, float) else value)
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return _values_equal(list(left.items()), list(right.items()))
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that both sides contain the same multiset of rows, with a float tolerance of 1e-9.

    Either side may be a DataFrame, an Arrow table or a list of tuples.
    """
    actual, expected = (
        sorted(rows if isinstance(rows, list) else as_tuples(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row!r:.600} != {expected_row!r:.600}"
    assert len(actual) == len(expected)


class ConcurrentQueryRunner:
    """Run all of a test's queries concurrently on the first request, since a single small query leaves cores idle."""

    def __init__(self, spark, queries: dict):
        self.spark = spark
        self.queries = queries
        self.results = {}

    def __call__(self, request, data_dir: str) -> pa.Table:
        """Return the query result for a test parametrised by the query's `name`."""

        @inheritable_thread_target(self.spark)
        def run_query(name: str) -> pa.Table:
            return self.queries[name](self.spark, data_dir).toArrow()

        if request.node not in self.results:
            test_items = (
                item
                for item in request.session.items
                if item.function is request.function
            )
            with ThreadPoolExecutor(5) as pool:
                self.results = {
                    item: pool.submit(run_query, item.callspec.params["name"])
                    for item in test_items
                }
        return self.results.pop(request.node).result()


def read_report_rows(path: Path) -> list[dict]:
    """Read the rows of a CSV export without Spark."""
    rows = []
    for part_file in sorted(path.glob("part-*")):
        with part_file.open(newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def vectors(factors: DataFrame) -> dict[int, np.ndarray]:
    return {key: np.array(features) for key, features in as_tuples(factors)}


def lists_by_user(df: DataFrame, *columns: str) -> dict[int, list[tuple]]:
    """Return each user's entries ordered by `pos`, asserting that positions are consecutive from 1."""
    entries_by_user = {}
    for user_id, pos, *entry in sorted(
        as_tuples(df.select("user_id", "pos", *columns)), key=lambda row: row[:2]
    ):
        entries_by_user.setdefault(user_id, []).append(tuple(entry))
        assert pos == len(entries_by_user[user_id])
    return entries_by_user
