"""DataFrame size estimation for broadcast decisions.

The threshold is the session's `spark.matinee.broadcastBytes`. Every caller has a fallback for
DataFrames that exceed it, and a negative threshold forces that fallback.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    coalesce,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import ArrayType, DataType, NumericType, StringType, StructType

BROADCAST_SETTING = "spark.matinee.broadcastBytes"
BROADCAST_BYTES = 64 * 2**20


def _estimate_value_bytes(column: Column, dtype: DataType) -> Column:
    """Estimate the bytes that a value occupies in a Spark row."""
    if isinstance(dtype, StructType):
        return sum(
            (
                _estimate_value_bytes(column[field.name], field.dataType)
                for field in dtype
            ),
            lit(8),
        )
    if isinstance(dtype, StringType):
        data_bytes = octet_length(column)
    elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        data_bytes = array_size(column) * (
            4 if dtype.elementType.simpleString() in ("int", "float") else 8
        )
    elif isinstance(dtype, ArrayType):
        data_bytes = aggregate(
            column,
            lit(0),
            lambda acc, x: acc + _estimate_value_bytes(x, dtype.elementType),
        )
    else:
        return lit(8)
    return coalesce(data_bytes, lit(0)) + 16


def measure_size_bytes(df: DataFrame) -> int:
    """Measure a DataFrame's uncompressed size, which neither file sizes nor optimizer estimates reflect."""
    return (
        df.agg(F.sum(_estimate_value_bytes(struct(*df.columns), df.schema))).first()[0]
        or 0
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is within the broadcast threshold. This triggers a Spark job that evaluates `df`."""
    return measure_size_bytes(df) <= int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small enough. Use for join keys that can't skew, such as user-movie pairs."""
    return broadcast(df) if fits_broadcast(df) else df
