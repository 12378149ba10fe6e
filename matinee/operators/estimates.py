"""Approximate distinct counts with HyperLogLog. The input is scanned once and only sketches are shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
    year,
)

from matinee.defaults import LIKE_THRESHOLD
from matinee.frames import group_by_all_combinations
from matinee.functions.dates import utc_date
from matinee.functions.numeric import density
from matinee.operators.catalog import movie_genres
from matinee.operators.joins import join_lookup

# 2^15 registers give a standard error of about 0.6% at 32 kB per sketch.
HLL_LG_CONFIG_K = 15


def _hll_sketch(col: Column) -> Column:
    return hll_sketch_agg(col, HLL_LG_CONFIG_K)


def estimate_matrix_size(valid_ratings: DataFrame) -> DataFrame:
    """Count rows and estimate distinct users, movies, rated pairs and density, per year and overall (period 'all')."""
    sketch_cols = {
        "n_users": F.col("user_id"),
        "n_movies": F.col("movie_id"),
        "n_pairs": xxhash64("user_id", "movie_id"),
    }
    yearly = valid_ratings.groupBy(year(utc_date(F.col("ts"))).alias("year")).agg(
        count("*").alias("n_rows"),
        *(_hll_sketch(col).alias(name) for name, col in sketch_cols.items()),
    )
    periods = array(coalesce(F.col("year").cast("string"), lit("other")), lit("all"))
    estimates = group_by_all_combinations(
        yearly.withColumn("period_name", explode(periods)), period_name=["all"]
    ).agg(
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        *(
            hll_sketch_estimate(hll_union_agg(name, True)).alias(name)
            for name in sketch_cols
        ),
    )
    return estimates.withColumn("density", density("n_pairs", "n_users", "n_movies"))


def estimate_genre_audience(
    valid_ratings: DataFrame, movies: DataFrame, like_threshold: float = LIKE_THRESHOLD
) -> DataFrame:
    """Count each genre's ratings and estimate how many distinct users rated and liked its movies."""
    user_id_if_liked = when(F.col("rating") >= like_threshold, F.col("user_id"))
    return (
        join_lookup(valid_ratings, movie_genres(movies), "movie_id")
        .groupBy("genre")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_estimate(_hll_sketch(F.col("user_id"))).alias("n_users"),
            hll_sketch_estimate(_hll_sketch(user_id_if_liked)).alias("n_fans"),
        )
    )
