"""Queries that evaluate the saved model's predictions against actual ratings."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matinee.operators import scoring
from matinee.operators.splits import TEST
from matinee.queries import inputs
from matinee.queries.inputs import (
    CATALOG_CTE,
    SCORE_EXPR,
    SPLITS_CTE,
    UTC_DATE_EXPR,
    resolve_output_dir,
)
from matinee.sources.exports import read_rmse, write_rmse
from matinee.sources.models import load_model
from matinee.sources.scratch import materialize

log = logging.getLogger(__name__)

SCORED_CTE = f"""{SPLITS_CTE}, scored AS (
    SELECT labelled.*, {SCORE_EXPR} AS prediction
    FROM labelled LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)
)"""
COUNT_EXPRS = "count(rating) AS n_ratings, count(prediction) AS n_scored"
RMSE_EXPR = "sqrt(avg((rating - prediction) ** 2)) AS rmse"
PASSED_EXPR = "coalesce(rmse < 1.2, false) AS passed"


def score_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cleaned rating that the saved model can score, with its prediction and error."""
    ratings = inputs.load_materialized_ratings(spark, data_dir)
    movies = inputs.movies(spark, data_dir)
    return scoring.compute_prediction_errors(
        load_model(spark, data_dir), ratings, movies
    )


SCORE_RATINGS_SQL = f"""
WITH {SCORED_CTE}, {CATALOG_CTE}
SELECT user_id, movie_id, title, rating, prediction, abs(rating - prediction) AS abs_error
FROM scored LEFT JOIN catalog USING (movie_id) WHERE prediction IS NOT NULL"""


def saved_model_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the saved model's RMSE on each temporal split, and write the test RMSE for the release check."""
    split_metrics = materialize(
        scoring.error_by_split(
            load_model(spark, data_dir), inputs.splits(spark, data_dir)
        )
    )
    output_dir = resolve_output_dir(spark, output_dir)
    write_rmse(
        spark, output_dir, split_metrics.filter(col("split_name") == TEST).first().rmse
    )
    log.info("stored the test RMSE %s in %s", read_rmse(spark, output_dir), output_dir)
    return split_metrics


SAVED_MODEL_GATE_SQL = f"""
WITH {SCORED_CTE}
SELECT split_name, {COUNT_EXPRS}, {RMSE_EXPR}, {PASSED_EXPR}
FROM unnest(['train', 'validation', 'test']) AS names(split_name) LEFT JOIN scored USING (split_name)
GROUP BY split_name"""


def model_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's RMSE and the share of cold-start ratings per month."""
    return scoring.error_by_month(
        load_model(spark, data_dir), inputs.load_materialized_ratings(spark, data_dir)
    )


MODEL_DRIFT_BY_MONTH_SQL = f"""
WITH {SCORED_CTE}
SELECT strftime({UTC_DATE_EXPR}, '%Y-%m') AS rating_month, {COUNT_EXPRS}, (n_ratings - n_scored) / n_ratings AS cold_share,
    {RMSE_EXPR}, {PASSED_EXPR}
FROM scored WHERE rating_month IS NOT NULL GROUP BY rating_month"""


def rmse_by_rarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's test error, grouped by whether the user and the movie are rare."""
    return scoring.error_by_rarity(
        load_model(spark, data_dir), inputs.splits(spark, data_dir)
    )


RMSE_BY_RARITY_SQL = f"""
WITH {SCORED_CTE}, marked AS (
    SELECT rating, prediction,
        user_id NOT IN (SELECT user_id FROM history GROUP BY user_id HAVING count(*) >= 5) AS rare_user,
        movie_id NOT IN (SELECT movie_id FROM history GROUP BY movie_id HAVING count(*) >= 5) AS rare_movie
    FROM scored WHERE split_name = 'test'
)
SELECT rare_user, rare_movie, {COUNT_EXPRS}, {RMSE_EXPR}, avg(abs(rating - prediction)) AS mean_abs_error
FROM (VALUES (false, false), (false, true), (true, false), (true, true)) AS kinds(rare_user, rare_movie)
LEFT JOIN marked USING (rare_user, rare_movie)
GROUP BY rare_user, rare_movie"""


def prediction_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 randomly sampled test ratings with title, prediction and error."""
    test_df = inputs.splits(spark, data_dir).test
    return scoring.sample_predictions(
        load_model(spark, data_dir), test_df, inputs.movies(spark, data_dir)
    )


def sampled_user_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all test ratings for five randomly sampled users, with the saved model's predictions."""
    test_df = inputs.splits(spark, data_dir).test
    return scoring.sample_user_predictions(
        load_model(spark, data_dir), test_df, inputs.movies(spark, data_dir)
    )
