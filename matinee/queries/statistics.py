"""Queries for dataset size and user and movie activity statistics."""

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import activity, estimates
from matinee.queries import inputs
from matinee.queries.inputs import CATALOG_CTE, CLEAN_CTE

ACTIVITY_CTE = f"""{CLEAN_CTE}, activity AS (
    SELECT 'user' AS side, count(*) AS n FROM clean GROUP BY user_id
    UNION ALL SELECT 'movie', count(*) FROM clean GROUP BY movie_id
), sides AS (SELECT unnest(['user', 'movie']) AS side)"""


def _load_activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.activity_distribution(inputs.ratings(spark, data_dir))


def global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total counts of users, catalog movies and ratings."""
    return activity.global_stats(
        inputs.ratings(spark, data_dir), inputs.movies(spark, data_dir)
    )


GLOBAL_STATS_SQL = f"""
WITH {CLEAN_CTE}, {CATALOG_CTE}
SELECT count(DISTINCT user_id) AS total_users, (SELECT count(*) FROM catalog) AS total_movies, count(*) AS total_ratings
FROM clean"""


def interaction_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and density of the user-movie interaction matrix."""
    return activity.rating_matrix_stats(
        _load_activity_distribution(spark, data_dir)
    ).drop("rare_users", "rare_movies")


INTERACTION_BASELINE_SQL = f"""
WITH {CLEAN_CTE}
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies, count(*) AS n_interactions,
    n_interactions / greatest(n_users * n_movies, 1) AS density
FROM clean"""


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per user and flag rare users."""
    return activity.compute_activity(inputs.ratings(spark, data_dir), "user_id")


USER_ACTIVITY_SQL = f"""
WITH {CLEAN_CTE} SELECT user_id, count(*) AS n_ratings, n_ratings < 5 AS is_rare FROM clean GROUP BY user_id"""


def movie_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per movie and flag rare movies."""
    return activity.compute_activity(inputs.ratings(spark, data_dir), "movie_id")


MOVIE_ACTIVITY_SQL = f"""
WITH {CLEAN_CTE} SELECT movie_id, count(*) AS n_ratings, n_ratings < 5 AS is_rare FROM clean GROUP BY movie_id"""


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rating counts per user and per movie: count, min, max, quartiles and mean."""
    return activity.activity_summary(_load_activity_distribution(spark, data_dir))


ACTIVITY_SUMMARY_SQL = f"""
WITH {ACTIVITY_CTE}
SELECT side, count(n) AS n_ids, min(n) AS min_ratings, quantile_disc(n, 0.25) AS p25, quantile_disc(n, 0.5) AS p50,
    quantile_disc(n, 0.75) AS p75, max(n) AS max_ratings, avg(n) AS mean_ratings
FROM sides LEFT JOIN activity USING (side) GROUP BY side"""


def rarity_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number and share of users and movies with fewer than five ratings."""
    return activity.rarity_rates(_load_activity_distribution(spark, data_dir))


RARITY_RATES_SQL = f"""
WITH {ACTIVITY_CTE}
SELECT side, count(n) AS n_ids, count(*) FILTER (n < 5) AS n_rare, n_rare / greatest(n_ids, 1) AS rare_rate
FROM sides LEFT JOIN activity USING (side) GROUP BY side"""


def activity_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 30-bin histograms of the rating counts per user and per movie."""
    return activity.activity_histograms(_load_activity_distribution(spark, data_dir))


ACTIVITY_HISTOGRAMS_SQL = f"""
WITH {ACTIVITY_CTE}, bins AS (
    SELECT side, lo, hi, unnest(range(30))::INT AS bin_no
    FROM (
        SELECT side, if(min(n) = max(n), 0.5, 0)::DOUBLE AS padding, min(n) - padding AS lo, max(n) + padding AS hi
        FROM activity GROUP BY side
    )
)
SELECT side, bin_no, lo + bin_no * (hi - lo) / 30 AS bin_start, lo + (bin_no + 1) * (hi - lo) / 30 AS bin_end,
    count(*) FILTER (least(29, floor(30 * (n - lo) / (hi - lo))) = bin_no) AS n_ids
FROM bins JOIN activity USING (side) GROUP BY side, bin_no, lo, hi"""


def approx_dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, movies, rated pairs and density, overall and per year, in a single scan."""
    return estimates.estimate_matrix_size(inputs.load_valid_ratings(spark, data_dir))


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct users rated, and how many liked, movies of each genre."""
    valid_ratings = inputs.load_valid_ratings(spark, data_dir)
    return estimates.estimate_genre_audience(
        valid_ratings, inputs.movies(spark, data_dir)
    )
