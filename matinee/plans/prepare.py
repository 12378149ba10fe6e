"""Convert raw CSV files to typed Parquet tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from matinee.frames import create_literal_df, merge_single_rows
from matinee.operators.profiling import union_table_reports
from matinee.session import run_concurrently
from matinee.sources.csv_records import (
    LAYOUTS,
    get_well_formed_records,
    get_malformed_lines,
)
from matinee.sources.deliveries import has_csv, read_csv_records
from matinee.sources.scratch import materialize, scratch_scope
from matinee.sources.tables import write_table

log = logging.getLogger(__name__)

COUNT_SCHEMA = "n_written bigint, n_movie_ids bigint, n_malformed bigint"


def _convert_to_parquet(
    spark: SparkSession, input_dir: str, output_dir: str, name: str
) -> DataFrame:
    if not has_csv(spark, input_dir, name):
        log.error("no %s CSV in %s: that table is not converted", name, input_dir)
        return create_literal_df(spark, [{}], COUNT_SCHEMA)
    with scratch_scope(spark):
        records = materialize(read_csv_records(spark, input_dir, name))
        table = write_table(
            get_well_formed_records(records, LAYOUTS[name]), output_dir, name
        )
        malformed = write_table(
            get_malformed_lines(records), output_dir, f"{name}_malformed"
        )
    return merge_single_rows(
        table.agg(
            count("*").alias("n_written"),
            count_distinct("movie_id").alias("n_movie_ids"),
        ),
        malformed.agg(count("*").alias("n_malformed")),
    )


def prepare(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    table_names: tuple[str, ...] = ("ratings", "movies"),
) -> DataFrame:
    """Write each CSV input to the table NAME and its malformed lines to NAME_malformed.

    No cleaning is applied, so duplicates and out-of-range ratings are retained. Returns counts per table.
    A missing input is logged and reported with null counts; the other tables are still converted.
    """
    counts = run_concurrently(
        spark,
        *(
            partial(_convert_to_parquet, spark, input_dir, output_dir, name)
            for name in table_names
        ),
    )
    return union_table_reports(dict(zip(table_names, counts)))
