"""Queries that split the ratings and report on the splits."""

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import splits
from matinee.plans.explore import explore, explore_large, report_trend_metrics
from matinee.queries import inputs
from matinee.queries.catalog import GENRE_RATING_COUNTS_SQL, TOP_RATED_MOVIES_SQL
from matinee.queries.inputs import CATALOG_CTE, SPLITS_CTE, resolve_output_dir
from matinee.queries.statistics import ACTIVITY_HISTOGRAMS_SQL, ACTIVITY_SUMMARY_SQL
from matinee.sources.splits import write_splits


def temporal_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the cleaned ratings 80/10/10 chronologically, write the three sets, and read them back."""
    return write_splits(
        inputs.splits(spark, data_dir), resolve_output_dir(spark, output_dir)
    ).labelled


TEMPORAL_SPLIT_SQL = f"WITH {SPLITS_CTE} SELECT * FROM labelled"


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cleaned ratings 80/20 at random. The split is reproducible on any cluster."""
    return splits.split_at_random(inputs.ratings(spark, data_dir)).labelled


def split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each temporal split's cutoff, size, time range, and distinct user and movie counts."""
    return splits.build_split_report(inputs.splits(spark, data_dir))


SPLIT_REPORT_SQL = f"""
WITH {SPLITS_CTE}, parts AS (
    SELECT unnest(['train', 'validation', 'test', 'train_validation']) AS split_name,
        unnest([t80, t90, NULL, t90]) AS upper_cut
    FROM cuts
), members AS (SELECT * FROM labelled UNION ALL SELECT * REPLACE ('train_validation' AS split_name) FROM history)
SELECT split_name, upper_cut, count(ts) AS n_ratings, count(ts) / (SELECT greatest(count(*), 1) FROM clean) AS share,
    min(ts) AS min_ts, max(ts) AS max_ts, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM parts LEFT JOIN members USING (split_name) GROUP BY split_name, upper_cut"""


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the held-out ratings that cannot be scored because their user or movie is new."""
    return splits.cold_start_report(inputs.splits(spark, data_dir))


COLD_START_REPORT_SQL = f"""
WITH {SPLITS_CTE}, earlier AS (
    SELECT user_id, movie_id, 'validation' AS split_name FROM labelled WHERE split_name = 'train'
    UNION ALL SELECT user_id, movie_id, 'test' FROM history
), held_out AS (
    SELECT split_name, CASE
        WHEN known_user AND known_movie THEN 'warm' WHEN known_movie THEN 'cold_user'
        WHEN known_user THEN 'cold_movie' ELSE 'cold_both' END AS status, ts
    FROM labelled
    LEFT JOIN (SELECT DISTINCT split_name, user_id, true AS known_user FROM earlier) USING (split_name, user_id)
    LEFT JOIN (SELECT DISTINCT split_name, movie_id, true AS known_movie FROM earlier) USING (split_name, movie_id)
)
SELECT split_name, status, count(ts) AS n_ratings,
    count(ts) / greatest(sum(count(ts)) OVER (PARTITION BY split_name), 1) AS share
FROM (
    SELECT split_name, unnest(['warm', 'cold_user', 'cold_movie', 'cold_both']) AS status
    FROM unnest(['validation', 'test']) AS names(split_name)
) LEFT JOIN held_out USING (split_name, status)
GROUP BY split_name, status"""


def explore_and_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean, profile and split the raw tables, save the outputs for modelling, and return summary statistics."""
    return explore(spark, data_dir, resolve_output_dir(spark, output_dir)).summary


EXPLORE_AND_SPLIT_SQL = f"""
WITH {SPLITS_CTE}, {CATALOG_CTE}
SELECT (SELECT count(*) FROM ratings) AS n_ratings_raw, (SELECT count(*) FROM movies) AS n_movies_raw,
    (SELECT count(*) FROM links) AS n_links, count(*) AS n_ratings_clean,
    (SELECT count(*) FROM catalog) AS n_movies_clean,
    count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_rated_movies,
    count(*) / greatest(n_users * n_rated_movies, 1) AS density,
    (SELECT count(*) FROM (SELECT 1 FROM clean GROUP BY user_id HAVING count(*) < 5)) AS rare_users,
    (SELECT count(*) FROM (SELECT 1 FROM clean GROUP BY movie_id HAVING count(*) < 5)) AS rare_movies,
    (SELECT t80 FROM cuts) AS t80, (SELECT t90 FROM cuts) AS t90, count(*) FILTER (split_name = 'train') AS n_train,
    count(*) FILTER (split_name = 'validation') AS n_validation, count(*) FILTER (split_name = 'test') AS n_test
FROM labelled"""


def explore_and_split_large(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and split the raw tables at approximate cutoffs, save them for modelling, and summarize the splits."""
    return explore_large(spark, data_dir, resolve_output_dir(spark, output_dir)).periods


def explore_large_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned tables and their activity summaries, histograms, top-rated movies and most-rated genres."""
    return report_trend_metrics(spark, data_dir, resolve_output_dir(spark, output_dir))


EXPLORE_LARGE_REPORTS_SQL = f"""
SELECT side || '_summary' AS report_name, unnest(range(1, 7))::INT AS pos,
    unnest(['min', 'p25', 'p50', 'p75', 'max', 'mean']) AS label, NULL::BIGINT AS movie_id, n_ids AS n_counted,
    unnest([min_ratings, p25, p50, p75, max_ratings, mean_ratings]) AS figure
FROM ({ACTIVITY_SUMMARY_SQL}) WHERE n_ids > 0
UNION ALL SELECT side || '_histogram', bin_no + 1, NULL, NULL, n_ids, bin_start FROM ({ACTIVITY_HISTOGRAMS_SQL})
UNION ALL SELECT 'top_movies', pos, title, movie_id, n_ratings, mean_rating FROM ({TOP_RATED_MOVIES_SQL})
UNION ALL SELECT 'top_genres', pos, genre, NULL, n_ratings, mean_rating FROM ({GENRE_RATING_COUNTS_SQL})
WHERE pos <= 10"""
