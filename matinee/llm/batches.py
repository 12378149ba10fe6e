"""Helpers for computing columns in Python from bounded-size Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes to handle long texts, unless the session already configures a limit."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert DDL to an Arrow schema. Requires a session, so call it on the driver and pass the result to tasks."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert row tuples to an Arrow record batch."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def with_arrow_columns(
    frame: DataFrame,
    inputs: Sequence[Column | str],
    compute: Callable[..., Sequence],
    added_ddl: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the columns defined by `added_ddl`, replacing existing columns with the same names.

    `compute` takes one Arrow array per input and returns one sequence of values per added column.
    Other columns pass through regardless of their names, except those in `drop`.
    """
    limit_arrow_batch_size(frame.sparkSession)
    added_schema = StructType.fromDDL(added_ddl)
    dropped_names = {name.lower() for name in (*added_schema.names, *drop)}
    passthrough = {
        f"_{i}": field
        for i, field in enumerate(frame.schema)
        if field.name.lower() not in dropped_names
    }
    aliases = [f"_{i}" for i in range(len(frame.columns) + len(inputs))]
    source = (
        frame.select("*", *inputs)
        .toDF(*aliases)
        .select(*passthrough, *aliases[len(frame.columns) :])
    )
    n_passthrough = len(passthrough)
    schema = StructType(source.schema.fields[:n_passthrough] + added_schema.fields)
    output_names = schema.names
    added_types = to_arrow_schema(added_schema).types

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            results = zip(
                compute(*batch.columns[n_passthrough:]), added_types, strict=True
            )
            arrays = [
                col.cast(dtype) if isinstance(col, pa.Array) else pa.array(col, dtype)
                for col, dtype in results
            ]
            yield pa.RecordBatch.from_arrays(
                batch.columns[:n_passthrough] + arrays, output_names
            )

    return source.mapInArrow(append_columns, schema).toDF(
        *(field.name for field in passthrough.values()), *added_schema.names
    )
