"""Streaming queries that process all available input and return the stored result.

When rerun with the same `output_dir`, a query processes only the files added since the last run.
Setting `every` to a trigger interval, such as '1 minute', keeps it running.
"""

from pyspark.sql import DataFrame, SparkSession

from matinee.queries import inputs
from matinee.queries.catalog import RANKING_CTE
from matinee.queries.ingestion import READ_RATINGS_CSV_SQL
from matinee.queries.inputs import (
    CATALOG_CTE,
    IS_LATEST,
    IS_VALID,
    SCORE_EXPR,
    UTC_DATE_EXPR,
    resolve_output_dir,
)
from matinee.queries.scoring import COUNT_EXPRS, PASSED_EXPR, RMSE_EXPR
from matinee.queries.serving import NEWEST, PROFILE
from matinee.sources.deliveries import stream_csv_delivery
from matinee.sources.models import load_model
from matinee.sources.tables import stream_table
from matinee.streaming import ingest, model_updates, monitoring, trends


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest ratings CSV lines as they arrive, and count the skipped, written and malformed lines per file."""
    return ingest.ingest_csv(
        stream_csv_delivery(spark, data_dir, "ratings"),
        resolve_output_dir(spark, output_dir),
        every,
    )


STREAM_CSV_INGEST_SQL = f"""
SELECT file_name, count(*) FILTER (malformed IS NULL) AS n_skipped, count(*) FILTER (NOT malformed) AS n_written,
    count(*) FILTER (malformed) AS n_malformed, max(ts) AS max_ts
FROM ratings_csv LEFT JOIN ({READ_RATINGS_CSV_SQL}) USING (file_name, line_no) GROUP BY file_name"""


def stream_clean_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest rating for each user-movie pair from the stream of new ratings."""
    ratings = stream_table(spark, data_dir, "new_ratings")
    return ingest.track_current_ratings(
        ratings, resolve_output_dir(spark, output_dir), every
    )


STREAM_CLEAN_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating, ts, count(*) OVER (PARTITION BY user_id, movie_id) AS n_deliveries
FROM new_ratings WHERE {IS_VALID} QUALIFY {IS_LATEST}"""


def stream_top_rated_movies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the ranking of top-rated movies as ratings are added or updated."""
    ratings = stream_table(spark, data_dir, "ratings")
    movies = inputs.movies(spark, data_dir)
    return trends.track_top_rated(
        ratings, movies, resolve_output_dir(spark, output_dir), every
    )


STREAM_TOP_RATED_MOVIES_SQL = f"WITH {RANKING_CTE} SELECT * FROM ranking"


def stream_daily_genre_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the count and mean of new ratings per genre and day."""
    ratings = stream_table(spark, data_dir, "new_ratings")
    movies = inputs.movies(spark, data_dir)
    return trends.track_daily_genres(
        ratings, movies, resolve_output_dir(spark, output_dir), every
    )


STREAM_DAILY_GENRE_ACTIVITY_SQL = f"""
WITH {CATALOG_CTE}, sent AS (SELECT DISTINCT user_id, movie_id, rating, ts FROM new_ratings WHERE {IS_VALID})
SELECT {UTC_DATE_EXPR} AS rating_day, genre, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM sent JOIN movie_genres USING (movie_id) WHERE rating_day IS NOT NULL GROUP BY ALL"""


def stream_user_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each user's profile and recently rated movies as ratings arrive."""
    return trends.track_profiles(
        stream_table(spark, data_dir, "ratings"),
        resolve_output_dir(spark, output_dir),
        every,
    )


STREAM_USER_PROFILES_SQL = f"""
WITH {NEWEST}
SELECT user_id, {PROFILE}, max(ts) AS last_ts, list(movie_id ORDER BY pos) FILTER (pos <= 15) AS recent_movies
FROM newest WHERE pos <= 100 GROUP BY user_id"""


def stream_model_rmse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track the saved model's daily RMSE on new ratings."""
    ratings = stream_table(spark, data_dir, "new_ratings")
    model = load_model(spark, data_dir)
    return monitoring.track_model_error(
        ratings, model, resolve_output_dir(spark, output_dir), every
    )


STREAM_MODEL_RMSE_SQL = f"""
SELECT received_at::DATE AS received_day, {COUNT_EXPRS}, {RMSE_EXPR}, {PASSED_EXPR}
FROM (
    SELECT received_at, rating, {SCORE_EXPR} AS prediction
    FROM new_ratings LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)
    WHERE {IS_VALID}
)
GROUP BY received_day"""


def stream_model_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update user factors and top-10 lists from new ratings, retraining when the error drifts."""
    ratings = stream_table(spark, data_dir, "new_ratings")
    history = inputs.ratings(spark, data_dir)
    model = load_model(spark, data_dir)
    return model_updates.run_model_updates(
        ratings, history, model, resolve_output_dir(spark, output_dir), every
    )
