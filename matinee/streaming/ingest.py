"""Streaming ingestion: parse CSV lines into typed rows and deduplicate incoming ratings."""

from posixpath import join

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull

from matinee.frames import USER_MOVIE_KEYS, union_all
from matinee.operators.cleaning import get_latest_ratings, filter_valid_ratings
from matinee.session import run_concurrently
from matinee.sources.csv_records import (
    LAYOUTS,
    get_well_formed_records,
    is_record_line,
    parse_lines,
    get_malformed_lines,
)
from matinee.sources.deliveries import delivered_lines
from matinee.sources.keyed_table import KeyedTable
from matinee.sources.scratch import materialize
from matinee.sources.tables import RATINGS_SCHEMA, table_path, write_parquet
from matinee.streaming.runner import run_stream

FILE_COUNTS_SCHEMA = "file_name string, n_skipped bigint, n_written bigint, n_malformed bigint, max_ts bigint"


def ingest_csv(
    delivery_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> DataFrame:
    """Append records from `stream_csv_delivery` to `ratings`, routing malformed lines to `ratings_malformed`.

    Each micro-batch writes its own partition in both tables, which is overwritten on replay. Returns
    each file's skipped, written and malformed line counts, and its maximum `ts`.
    """
    spark = delivery_df.sparkSession
    layout = LAYOUTS["ratings"]
    file_counts = KeyedTable(
        spark,
        join(output_dir, "file_counts"),
        FILE_COUNTS_SCHEMA,
        ("file_name",),
        n_buckets=1,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_partition(df: DataFrame, table_name: str) -> None:
            write_parquet(
                df, join(table_path(output_dir, table_name), f"batch={batch_id}")
            )

        lines_df = delivered_lines(batch_df)
        parsed_df = materialize(parse_lines(lines_df, layout))
        skipped_df = lines_df.filter(~is_record_line()).select("file_name")
        counts_df = (
            union_all([parsed_df, skipped_df])
            .groupBy("file_name")
            .agg(
                count_if(isnull("malformed")).alias("n_skipped"),
                count_if(~col("malformed")).alias("n_written"),
                count_if("malformed").alias("n_malformed"),
                F.max("ts").alias("max_ts"),
            )
        )
        run_concurrently(
            spark,
            lambda: write_partition(
                get_well_formed_records(parsed_df, layout), "ratings"
            ),
            lambda: write_partition(
                get_malformed_lines(parsed_df), "ratings_malformed"
            ),
            lambda: file_counts.add(counts_df, batch_id, maxima=("max_ts",)),
        )

    run_stream(delivery_df, output_dir, process_batch, trigger_interval)
    return file_counts.read()


def track_current_ratings(
    ratings_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> DataFrame:
    """Maintain and return the latest valid rating and the valid delivery count for each user-movie pair."""
    schema = f"{RATINGS_SCHEMA}, n_deliveries bigint"
    table = KeyedTable(
        ratings_df.sparkSession,
        join(output_dir, "current_ratings"),
        schema,
        tuple(USER_MOVIE_KEYS),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(materialize(batch_df), batch_id)

    run_stream(
        get_latest_ratings(filter_valid_ratings(ratings_df), n_deliveries=count("*")),
        output_dir,
        upsert_batch,
        trigger_interval,
    )
    return table.read()
