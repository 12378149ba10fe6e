"""Clean and profile a raw dataset, and split it chronologically for the modelling jobs.

Writes `ratings_clean`, `movies_clean`, `splits/` and CSV files in `reports/` to the processed directory.
"""

import logging
from dataclasses import dataclass
from itertools import pairwise
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from matinee.frames import create_literal_df, merge_single_rows
from matinee.operators import activity
from matinee.operators.profiling import preview
from matinee.operators.splits import SPLIT_NAMES, Splits, split_by_time, split_periods
from matinee.operators.trends import Trends
from matinee.session import run_concurrently
from matinee.sources.clean_tables import write_clean
from matinee.sources.deliveries import read_raw_tables
from matinee.sources.exports import write_reports
from matinee.sources.scratch import materialize, scratch_scope
from matinee.sources.splits import write_splits
from matinee.sources.tables import write_table

log = logging.getLogger(__name__)

RAW_TABLES = ("ratings", "movies", "links")

# Relative rank error allowed when approximating the split cutoffs on the large dataset.
LARGE_RANK_ERROR = 0.001


@dataclass(frozen=True)
class ExplorationResult:
    """The output of an exploration run: a single-row summary, one row per split, and the trends."""

    summary: DataFrame
    periods: DataFrame
    trends: Trends


def describe_inputs(
    spark: SparkSession, tables: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Build a schema report for the given tables and a ten-row preview of each."""
    columns = (
        {"table_name": name, "column_name": column, "data_type": data_type}
        for name, table in tables.items()
        for column, data_type in table.dtypes
    )
    schemas = create_literal_df(
        spark, columns, "table_name string, column_name string, data_type string"
    )
    return {"schemas": schemas} | {
        f"{name}_preview": preview(table) for name, table in tables.items()
    }


def _validate_periods(splits: Splits) -> DataFrame:
    periods = split_periods(splits)
    rows = sorted(periods.collect(), key=lambda row: SPLIT_NAMES.index(row.split_name))
    for earlier, later in pairwise(row for row in rows if row.n_ratings):
        if earlier.max_ts >= later.min_ts:
            raise RuntimeError(
                f"the periods of {earlier.split_name} and {later.split_name} overlap"
            )
    return create_literal_df(
        periods.sparkSession, (row.asDict() for row in rows), periods.schema
    )


def _summarize(
    tables_to_count: dict[str, DataFrame],
    distribution: DataFrame,
    splits: Splits,
    periods: DataFrame,
) -> DataFrame:
    row_counts = [
        table.agg(count("*").alias(name)) for name, table in tables_to_count.items()
    ]
    matrix_stats = activity.rating_matrix_stats(distribution).select(
        "n_users",
        col("n_movies").alias("n_rated_movies"),
        "density",
        "rare_users",
        "rare_movies",
    )
    split_stats = periods.agg(
        *(
            lit(cutoff).cast("bigint").alias(name)
            for name, cutoff in zip(("t80", "t90"), splits.cuts)
        ),
        *(
            F.max(when(col("split_name") == name, col("n_ratings"))).alias(f"n_{name}")
            for name in SPLIT_NAMES
        ),
    )
    return materialize(merge_single_rows(*row_counts, matrix_stats, split_stats))


def _report_trends(ratings: DataFrame, movies: DataFrame, report_dir: str) -> Trends:
    trends = Trends.of(ratings, movies)
    reports = {
        "rarity_rates": activity.rarity_rates(trends.distribution),
        "activity_summary": activity.activity_summary(trends.distribution),
        "activity_histograms": activity.activity_histograms(
            trends.distribution
        ).orderBy("side", "bin_no"),
        "top_rated_movies": trends.top_movies,
        "most_rated_genres": trends.top_genres,
    }
    write_reports(ratings.sparkSession, report_dir, reports)
    return trends


def explore(
    spark: SparkSession, raw_dir: str, processed_dir: str, rank_error: float = 0.0
) -> ExplorationResult:
    """Clean, profile and split a raw dataset 80/10/10, overwriting any previous output."""
    raw_tables = read_raw_tables(spark, raw_dir, *RAW_TABLES)
    report_dir = join(processed_dir, "reports")
    ratings, movies = write_clean(
        spark, processed_dir, ratings=raw_tables["ratings"], movies=raw_tables["movies"]
    )

    def write_and_validate_splits() -> tuple[Splits, DataFrame]:
        splits = write_splits(
            split_by_time(ratings, rank_error=rank_error), processed_dir
        )
        return splits, _validate_periods(splits)

    (splits, periods), trends, _ = run_concurrently(
        spark,
        write_and_validate_splits,
        lambda: _report_trends(ratings, movies, report_dir),
        lambda: write_reports(spark, report_dir, describe_inputs(spark, raw_tables)),
    )
    log.info(
        "wrote the clean tables and their splits, cut at %s, to %s",
        splits.cuts,
        processed_dir,
    )
    tables_to_count = {
        "n_ratings_raw": raw_tables["ratings"],
        "n_movies_raw": raw_tables["movies"],
        "n_links": raw_tables["links"],
        "n_ratings_clean": ratings,
        "n_movies_clean": movies,
    }
    summary = _summarize(tables_to_count, trends.distribution, splits, periods)
    write_reports(spark, report_dir, {"summary": summary, "split_periods": periods})
    return ExplorationResult(summary, periods, trends)


def explore_large(
    spark: SparkSession, raw_dir: str, processed_dir: str
) -> ExplorationResult:
    """Run `explore` with approximate cutoffs, then write the six trend reports with `write_trend_metrics`."""
    result = explore(spark, raw_dir, processed_dir, rank_error=LARGE_RANK_ERROR)
    write_trend_metrics(result.trends, processed_dir)
    return result


def write_trend_metrics(trends: Trends, processed_dir: str) -> DataFrame:
    """Overwrite and return the `figures` table, which holds the six trend reports in a common schema."""
    return write_table(trends.figures(), processed_dir, "figures")


def report_trend_metrics(
    spark: SparkSession, raw_dir: str, processed_dir: str
) -> DataFrame:
    """Write the clean tables and the `figures` table for a raw dataset, without creating splits."""
    raw_tables = read_raw_tables(spark, raw_dir, "ratings", "movies")
    with scratch_scope(spark):
        return write_trend_metrics(
            Trends.of(*write_clean(spark, processed_dir, **raw_tables)), processed_dir
        )
