"""Monitor a model's prediction error on incoming ratings."""

from posixpath import join

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, to_date, try_divide

from matinee.defaults import RMSE_LIMIT
from matinee.frames import USER_MOVIE_KEYS
from matinee.functions.numeric import is_below_error_limit, squared_error
from matinee.model import FactorModel
from matinee.operators.cleaning import filter_valid_ratings
from matinee.operators.scoring import narrowed, predict
from matinee.sources.keyed_table import KeyedTable
from matinee.streaming.runner import run_stream

DAILY_ERRORS_SCHEMA = (
    "received_day date, n_ratings bigint, n_scored bigint, squared_errors double"
)


def track_model_error(
    ratings_df: DataFrame,
    model: FactorModel,
    output_dir: str,
    trigger_interval: str | None = None,
    rmse_limit: float = RMSE_LIMIT,
) -> DataFrame:
    """Maintain and return metrics per arrival date: valid and scored rating counts, RMSE and a pass/fail flag."""
    daily_errors = KeyedTable(
        ratings_df.sparkSession,
        join(output_dir, "daily_errors"),
        DAILY_ERRORS_SCHEMA,
        ("received_day",),
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = predict(narrowed(model, batch_df), batch_df, keep_unknown=True)
        daily_totals_df = scored_df.groupBy("received_day").agg(
            count("*").alias("n_ratings"),
            count("prediction").alias("n_scored"),
            F.sum(squared_error(col("prediction"))).alias("squared_errors"),
        )
        daily_errors.add(daily_totals_df, batch_id)

    valid_df = filter_valid_ratings(ratings_df).select(
        to_date("received_at").alias("received_day"), *USER_MOVIE_KEYS, "rating"
    )
    run_stream(valid_df, output_dir, score_batch, trigger_interval)
    metrics_df = (
        daily_errors.read()
        .withColumn("rmse", sqrt(try_divide("squared_errors", "n_scored")))
        .drop("squared_errors")
    )
    return metrics_df.withColumn("passed", is_below_error_limit("rmse", rmse_limit))
