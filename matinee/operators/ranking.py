"""Rank rows per group or globally without moving a whole group or table into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    raise_error,
    row_number,
    sort_array,
    spark_partition_id,
    split,
    struct,
    when,
)

from matinee.sources.scratch import materialize

Order = Sequence[Column | str]


def top_per_group(
    df: DataFrame, partition_by: str | list[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based row number `pos`.

    Spark also applies the limit before the shuffle, so even a skewed group shuffles at most `k` rows per partition.
    """
    pos = row_number().over(Window.partitionBy(partition_by).orderBy(*order_by))
    return df.withColumn("pos", pos).filter(col("pos") <= k)


def top_rows(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top `k` rows overall, with a 1-based row number `pos`."""
    top_k = df.orderBy(*order_by).limit(k)
    return top_k.withColumn("pos", row_number().over(Window.orderBy(*order_by)))


def collect_ordered(*columns: str, first: int | None = None) -> Column:
    """Aggregate `top_per_group` rows into an array of structs sorted by `pos`, optionally up to position `first`."""
    entry = struct("pos", struct(*columns).alias("entry"))
    return sort_array(
        collect_list(entry if first is None else when(col("pos") <= first, entry))
    )["entry"]


def with_position(
    df: DataFrame, order_by: Order, within: str | None = None, wide: bool = False
) -> DataFrame:
    """Add a 1-based row number `pos` following a total order, restarting for each value of `within`.

    Rows are range-partitioned, sorted and materialized. Each partition numbers its rows locally,
    offset by the row counts of the preceding partitions. `within` must be low-cardinality and non-null.
    `pos` is a 32-bit integer that raises on overflow; set `wide` for a 64-bit one.
    """
    group_key = col(within) if within else lit(0)
    sort_keys = [within, *order_by] if within else order_by
    partitioned = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                "_group": group_key,
                "_range": spark_partition_id(),
                "_serial": monotonically_increasing_id(),
            }
        )
    )
    # Safe to collect: the number of segments depends on the partition and group counts, not the row count.
    segments = (
        partitioned.groupBy("_range", "_group")
        .agg(F.min("_serial").alias("first"), count("*"))
        .collect()
    )

    n_preceding, group_offsets = 0, {}
    partition_offsets = [0] * (
        1 + max((segment["_range"] for segment in segments), default=0)
    )
    for partition_id, value, first_row_id, n_rows in sorted(
        segments, key=lambda segment: segment.first
    ):
        partition_offsets[partition_id] = n_preceding - first_row_id
        group_offsets.setdefault(value, n_preceding)
        n_preceding += n_rows

    # Spark constant-folds this into a single array, which is faster than building one from many literals.
    partition_offset = split(lit(" ".join(map(str, partition_offsets))), " ").cast(
        "array<bigint>"
    )[col("_range")]
    group_offset_cases = (
        when(col("_group") == value, offset) for value, offset in group_offsets.items()
    )
    pos = col("_serial") + partition_offset - coalesce(*group_offset_cases, lit(0)) + 1
    if not wide:
        pos = coalesce(
            pos.try_cast("int"), raise_error("too many rows to number with 32 bits")
        )
    return partitioned.select(*df.columns, pos.alias("pos"))
