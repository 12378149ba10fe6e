"""Discover and read raw data deliveries.

CSV input for a table NAME arrives as NAME.csv (a file or a folder), as NAME_*.csv, or as the table
NAME_csv.parquet, in which an upstream collector has already numbered the lines.
"""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)

from matinee.sources.csv_records import LAYOUTS, get_well_formed_records, parse_lines
from matinee.sources.files import MissingInputError, exists, glob_paths, escape_glob
from matinee.sources.scratch import materialize
from matinee.sources.tables import FILES_PER_BATCH, read_table, stream_table, table_path


def read_text_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read text files into `file_name`, `line_no` and `line` columns.

    Large files are still read in parallel: each input split numbers its own lines, offset by the
    line counts of the preceding splits. The lines are materialized between these steps, because
    Spark would split the files differently if the cluster gained or lost executors.
    """
    text_df = spark.read.text([escape_glob(path) for path in paths], lineSep="\n")
    # Spark returns a URI-encoded name. Escape literal plus signs so they aren't decoded as spaces.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    lines_df = materialize(
        text_df.select(
            col("_metadata.file_path").alias("path"),
            file_name.alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line"),
        )
    )
    last_line_no = F.sum("n_lines").over(Window.partitionBy("path").orderBy("split"))
    offsets_df = (
        lines_df.groupBy("path", "split")
        .agg(count("*").alias("n_lines"), F.max("serial").alias("last_serial"))
        .select("path", "split", (last_line_no - col("last_serial")).alias("shift"))
    )
    joined_df = lines_df.join(materialize(offsets_df), ["path", "split"])
    return joined_df.select(
        "file_name", (col("serial") + col("shift")).alias("line_no"), "line"
    )


def _csv_pattern(name: str) -> str:
    return f"{{{name}.csv,{name}_*.csv}}"


def has_csv(spark: SparkSession, folder: str, name: str) -> bool:
    """Check whether a folder contains a CSV delivery for the table in any supported format."""
    return exists(spark, table_path(folder, f"{name}_csv")) or bool(
        glob_paths(spark, folder, _csv_pattern(name))
    )


def read_csv_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the CSV delivery for 'ratings', 'movies' or 'links' as numbered lines."""
    if not has_csv(spark, folder, name):
        raise MissingInputError(f"missing input: no {name} CSV in {folder}")
    paths = glob_paths(spark, folder, _csv_pattern(name))
    return (
        read_text_lines(spark, paths)
        if paths
        else read_table(spark, folder, f"{name}_csv")
    )


def read_csv_records(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a CSV delivery as typed records, flagging malformed lines."""
    return parse_lines(read_csv_lines(spark, folder, name), LAYOUTS[name])


def stream_csv_delivery(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a CSV delivery as a stream; use `delivered_lines` to get each micro-batch's numbered lines.

    A streaming query can't assign line numbers, so for text files the stream contains only paths.
    """
    if exists(spark, table_path(folder, f"{name}_csv")):
        return stream_table(spark, folder, f"{name}_csv")
    if not has_csv(spark, folder, name):
        raise MissingInputError(f"missing input: no {name} CSV in {folder}")
    files_df = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .load(join(escape_glob(folder), _csv_pattern(name)))
    )
    return files_df.select("path")


def delivered_lines(batch_df: DataFrame) -> DataFrame:
    """Return the numbered lines for one micro-batch from `stream_csv_delivery`."""
    if "line" in batch_df.columns:
        return batch_df
    return read_text_lines(
        batch_df.sparkSession, [row.path for row in batch_df.collect()]
    )


def read_raw_tables(
    spark: SparkSession, folder: str, *names: str
) -> dict[str, DataFrame]:
    """Read raw tables by name, preferring Parquet and falling back to well-formed CSV records."""
    csv_names = [name for name in names if not exists(spark, table_path(folder, name))]
    missing = [name for name in csv_names if not has_csv(spark, folder, name)]
    if missing:
        raise MissingInputError(f"missing input: no {', '.join(missing)} in {folder}")
    parsed_dfs = {
        name: materialize(read_csv_records(spark, folder, name)) for name in csv_names
    }
    return {
        name: (
            get_well_formed_records(parsed_dfs[name], LAYOUTS[name])
            if name in parsed_dfs
            else read_table(spark, folder, name)
        )
        for name in names
    }
