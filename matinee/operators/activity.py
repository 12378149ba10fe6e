"""Rating distributions across users and movies, used to assess whether the data suits a recommender."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    least,
    lit,
    posexplode,
    when,
)

from matinee.defaults import RARE_THRESHOLD
from matinee.frames import group_by_all_combinations, merge_single_rows
from matinee.functions.numeric import density, explode_buckets, safe_divide
from matinee.operators.ranking import with_position

SIDES = ("user", "movie")
QUARTILES = {"p25": 1, "p50": 2, "p75": 3}


def compute_activity(
    ratings: DataFrame, key: str, rare_threshold: int = RARE_THRESHOLD
) -> DataFrame:
    """Compute `n_ratings` and `is_rare` per `user_id` or `movie_id`."""
    counts = ratings.groupBy(key).agg(count("*").alias("n_ratings"))
    return counts.withColumn("is_rare", col("n_ratings") < rare_threshold)


def activity(ratings: DataFrame) -> DataFrame:
    """Compute `n_ratings` per `side` ('user' or 'movie') and `original_id` in a single pass."""
    ids = ratings.select(
        posexplode(array("user_id", "movie_id")).alias("side_no", "original_id")
    )
    counts = ids.groupBy("side_no", "original_id").agg(count("*").alias("n_ratings"))
    return counts.select(
        lit(list(SIDES))[col("side_no")].alias("side"), "original_id", "n_ratings"
    )


def select_side(df: DataFrame, side: str) -> DataFrame:
    """Filter to one `side`, drop that column and rename `original_id` to `user_id` or `movie_id`."""
    return (
        df.filter(col("side") == side)
        .drop("side")
        .withColumnRenamed("original_id", f"{side}_id")
    )


def union_sides(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union user and movie tables with matching non-key columns into one keyed by `side` and `original_id`."""
    user_rows, movie_rows = (
        df.select(lit(side).alias("side"), "*").withColumnRenamed(
            f"{side}_id", "original_id"
        )
        for side, df in zip(SIDES, (users, movies))
    )
    return user_rows.unionByName(movie_rows)


def dense_ids(ratings: DataFrame) -> DataFrame:
    """Map each side's 64-bit ids to contiguous, zero-based 32-bit ids, preserving order."""
    ranked = with_position(
        activity(ratings).drop("n_ratings"), ["original_id"], within="side"
    )
    return ranked.select("side", "original_id", (col("pos") - 1).alias("dense_id"))


def global_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return a single row with the total counts of users, catalogue movies and ratings."""
    rating_stats = ratings.agg(
        count_distinct("user_id").alias("total_users"),
        count("*").alias("total_ratings"),
    )
    movie_stats = movies.agg(count("*").alias("total_movies"))
    return merge_single_rows(rating_stats, movie_stats).select(
        "total_users", "total_movies", "total_ratings"
    )


def activity_distribution(ratings: DataFrame) -> DataFrame:
    """Count the ids (`n_ids`) with each rating count (`n_ratings`), per side.

    With n ratings there are at most sqrt(2n) distinct counts per side, so the result is small enough
    for the reports below to compute exact statistics with window functions.
    """
    return activity(ratings).groupBy("side", "n_ratings").agg(count("*").alias("n_ids"))


def _count_ids_where(condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col("n_ids"))), lit(0))


def rating_matrix_stats(
    distribution: DataFrame, rare_threshold: int = RARE_THRESHOLD
) -> DataFrame:
    """Return a single row with the user-movie matrix's size, density and counts of rare users and movies."""
    is_user = col("side") == "user"
    is_rare = col("n_ratings") < rare_threshold
    n_interactions = F.sum(when(is_user, col("n_ids") * col("n_ratings")))
    return distribution.agg(
        _count_ids_where(is_user).alias("n_users"),
        _count_ids_where(~is_user).alias("n_movies"),
        coalesce(n_interactions, lit(0)).alias("n_interactions"),
        _count_ids_where(is_user & is_rare).alias("rare_users"),
        _count_ids_where(~is_user & is_rare).alias("rare_movies"),
    ).withColumn("density", density("n_interactions", "n_users", "n_movies"))


def rarity_rates(
    distribution: DataFrame, rare_threshold: int = RARE_THRESHOLD
) -> DataFrame:
    """Return the count and fraction of ids with too few ratings to train on, per side."""
    counts = group_by_all_combinations(distribution, side=SIDES).agg(
        _count_ids_where(lit(True)).alias("n_ids"),
        _count_ids_where(col("n_ratings") < rare_threshold).alias("n_rare"),
    )
    return counts.withColumn("rare_rate", safe_divide("n_rare", "n_ids"))


def activity_summary(distribution: DataFrame) -> DataFrame:
    """Return each side's id count and the min, max, exact quartiles and mean of its ratings per id."""
    window = Window.partitionBy("side")
    cumulative = distribution.withColumns(
        {
            "reached": F.sum("n_ids").over(window.orderBy("n_ratings")),
            "total": F.sum("n_ids").over(window),
        }
    )
    quartiles = (
        F.min(
            when(col("reached") * 4 >= col("total") * quartile, col("n_ratings"))
        ).alias(name)
        for name, quartile in QUARTILES.items()
    )
    return group_by_all_combinations(cumulative, side=SIDES).agg(
        _count_ids_where(lit(True)).alias("n_ids"),
        F.min("n_ratings").alias("min_ratings"),
        *quartiles,
        F.max("n_ratings").alias("max_ratings"),
        (F.sum(col("n_ids") * col("n_ratings")) / F.sum("n_ids")).alias("mean_ratings"),
    )


def activity_histograms(distribution: DataFrame, n_bins: int = 30) -> DataFrame:
    """Build an equal-width histogram per side from the min to the max rating count, including empty bins.

    If all ids have the same rating count, the bins span one unit centred on that value.
    """
    window = Window.partitionBy("side")
    min_count = F.min("n_ratings").over(window)
    max_count = F.max("n_ratings").over(window)
    # Work in half units so bin indices use exact integer arithmetic, even when min equals max.
    padding = (min_count == max_count).cast("bigint")
    bounded = distribution.withColumns(
        {"low": 2 * min_count - padding, "span": 2 * (max_count - min_count + padding)}
    )
    low = col("low")
    span = col("span")
    bin_no = col("bin_no")
    assigned_bin = least(
        call_function("div", n_bins * (2 * col("n_ratings") - low), span),
        lit(n_bins - 1),
    )
    bins = (
        bounded.withColumn("bin_no", explode_buckets(n_bins))
        .groupBy("side", "bin_no", "low", "span")
        .agg(_count_ids_where(bin_no == assigned_bin).alias("n_ids"))
    )
    return bins.select(
        "side",
        "bin_no",
        ((low + bin_no * span / n_bins) / 2).alias("bin_start"),
        ((low + (bin_no + 1) * span / n_bins) / 2).alias("bin_end"),
        "n_ids",
    )
