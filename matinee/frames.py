"""General-purpose helpers for building and reshaping DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee.session import has_large_partitions, get_shuffle_partitions

USER_MOVIE_KEYS = ["user_id", "movie_id"]


def create_literal_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from dicts. Keys not in the schema are ignored, and missing keys become null."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    ).coalesce(1)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda acc, frame: acc.unionByName(frame, allowMissingColumns=True), frames
    )


def merge_single_rows(*frames: DataFrame) -> DataFrame:
    """Merge single-row DataFrames with different columns into one row."""
    unioned = union_all(frames)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def group_by_all_combinations(frame: DataFrame, **values: Sequence) -> GroupedData:
    """Group by the named columns, with a group for every combination of the given values.

    Each group gets one placeholder row of nulls, which column aggregates ignore but `count("*")` includes.
    """
    combinations = (
        dict(zip(values, combination)) for combination in product(*values.values())
    )
    placeholders = create_literal_df(
        frame.sparkSession, combinations, frame.select(*values).schema
    )
    return union_all([frame, placeholders]).groupBy(*values)


def repartition_for_aggregation(frame: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition before a high-cardinality aggregation, which needs a hash table entry for almost every row.

    If the session uses large partitions, repartition by `keys` into small ones that Spark won't coalesce.
    """
    spark = frame.sparkSession
    return (
        frame.repartition(get_shuffle_partitions(spark), *keys)
        if has_large_partitions(spark)
        else frame
    )


def one_task_each(
    frame: DataFrame, number: str, n_groups: int, *traits: str
) -> GroupedData:
    """Group by the zero-based index column `number`, placing each group in its own partition.

    Hash partitioning would put some groups in the same task, and Spark would coalesce small partitions
    regardless of their compute cost. `traits` are extra grouping columns, functionally dependent on `number`.
    """
    return frame.repartitionById(n_groups, number).groupBy(number, *traits)


def n_parts(total: int, part_size: int) -> int:
    """Return `total / part_size` rounded up, with a minimum of 1."""
    return max(1, -(-total // part_size))
