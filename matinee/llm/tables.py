"""Helpers for reading corpus tables and materialising intermediate results."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from matinee.llm.batches import text_or_empty
from matinee.session import unless_set
from matinee.sizes import broadcast_if_small, fits_broadcast
from matinee.sources.files import resolve_hadoop_path, require_paths
from matinee.sources.scratch import FREE_SHUFFLE_FILES, scratch_folder, scratch_scope
from matinee.sources.tables import read_parquet, table_path, write_parquet

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}
ROW_GROUP_BYTES = 128 * 2**20


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table. A single small file is repartitioned, since one row group would run as only one task."""
    path = table_path(data_dir, table_name)
    require_paths(spark, path)
    table = read_parquet(spark, path, SCHEMAS[table_name])
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    if status.isFile() and status.getLen() <= ROW_GROUP_BYTES:
        return table.repartition(spark.sparkContext.defaultParallelism)
    return table


def _write(frame: DataFrame, path: str) -> DataFrame:
    with unless_set(frame.sparkSession, FREE_SHUFFLE_FILES):
        return write_parquet(frame, path)


def store(frame: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared scratch directory and clean up its shuffle files immediately."""
    return _write(frame, scratch_folder(frame.sparkSession, "table"))


def materialise_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the DataFrame returned by `build`, then clean up the intermediate tables it created."""
    path = scratch_folder(spark, "table")
    with scratch_scope(spark):
        return _write(build(), path)


def with_texts(selected_docs: DataFrame, docs: DataFrame) -> DataFrame:
    """Join `text` onto a materialised DataFrame unique on `doc_id`. Broadcast a small ID set to avoid shuffling other texts."""
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    ids = selected_docs.select("doc_id")
    if fits_broadcast(ids):
        texts = texts.join(broadcast(ids), "doc_id", "left_semi")
    return selected_docs.join(texts, "doc_id")


def with_edits(docs: DataFrame, edits: DataFrame) -> tuple[DataFrame, str]:
    """Left-join the materialised `edits` onto `docs` by `row_key`. Return the result and the name of its edit column."""
    key_col = unused_column_name(docs, "row_key")
    edit_col = unused_column_name(docs, "edit")
    renamed_edits = edits.select(
        col("row_key").alias(key_col), col("edit").alias(edit_col)
    )
    return (
        docs.join(
            broadcast_if_small(renamed_edits), row_key() == col(key_col), "left"
        ).drop(key_col),
        edit_col,
    )


def row_key() -> Column:
    """Build a composite key of `doc_id` and text hash that distinguishes texts even if `doc_id` is null or duplicated."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def unused_column_name(frame: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `frame`."""
    existing_names = {name.lower() for name in frame.columns}
    return next(
        name for n in count(1) if (name := "_" * n + base_name) not in existing_names
    )
