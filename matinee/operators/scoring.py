"""Predict ratings with a model and report the prediction errors."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from matinee.defaults import MAX_RATING, MIN_RATING, RARE_THRESHOLD, RMSE_LIMIT, SEED
from matinee.frames import USER_MOVIE_KEYS, group_by_all_combinations
from matinee.functions.dates import utc_month
from matinee.functions.numeric import dot, is_below_error_limit, rmse
from matinee.model import FactorModel
from matinee.operators.activity import SIDES, activity, select_side
from matinee.operators.catalog import with_titles
from matinee.operators.joins import LookupJoin, join_lookup
from matinee.operators.ranking import with_position
from matinee.operators.sampling import sample_rows, sample_users
from matinee.operators.splits import SPLIT_NAMES, Splits
from matinee.sizes import broadcast_if_small
from matinee.sources.scratch import first_row, materialize

ERROR_COLUMNS = [*USER_MOVIE_KEYS, "title", "rating", "prediction", "abs_error"]


def predict(
    model: FactorModel, pairs: DataFrame, keep_unknown: bool = False, clip: bool = False
) -> DataFrame:
    """Add the model's `prediction` to rows with a `user_id` and `movie_id`.

    Rows whose user or movie is not in the model are dropped, or get a null prediction if
    `keep_unknown` is set; no default is imputed. Predictions can fall outside the rating range
    unless `clip` is set. If the model is too large to broadcast, `pairs` is sampled for hot keys,
    so it should be materialized.
    """
    how = "left" if keep_unknown else "inner"
    # Join the user factors first, while the rows are still narrow, because this join may shuffle.
    with_user_factors = join_lookup(
        pairs,
        model.user_factors.withColumnRenamed("features", "user_vector"),
        "user_id",
        how,
    )
    movie_factors = model.movie_factors.withColumnRenamed("features", "movie_vector")
    joined = LookupJoin.choose(pairs, movie_factors, "movie_id")(
        with_user_factors, movie_factors, how
    )
    scored = joined.select(
        *pairs.columns,
        dot("user_vector", "movie_vector", model.rank).alias("prediction"),
    )
    if not clip:
        return scored
    clipped = least(greatest("prediction", lit(MIN_RATING)), lit(MAX_RATING))
    return scored.withColumn("prediction", when(isnotnull("prediction"), clipped))


def narrowed(model: FactorModel, df: DataFrame) -> FactorModel:
    """Return a model with factors materialized only for the users in a small `df`, to avoid shuffling the rest."""
    user_ids = broadcast_if_small(df.select("user_id").distinct())
    return replace(
        model,
        user_factors=materialize(
            model.user_factors.join(user_ids, "user_id", "left_semi")
        ),
    )


def filter_scorable(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Return the rows whose user and movie are both in the model, without reading the factor vectors."""
    known_user_pairs = join_lookup(
        pairs, model.user_factors.select("user_id"), "user_id", "left_semi"
    )
    movie_ids = model.movie_factors.select("movie_id")
    return LookupJoin.choose(pairs, movie_ids, "movie_id")(
        known_user_pairs, movie_ids, "left_semi"
    )


def compute_prediction_errors(
    model: FactorModel, ratings: DataFrame, movies: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each scorable rating with its movie title, prediction and absolute error."""
    scored = predict(model, ratings).withColumn(
        "abs_error", F.abs(col("rating") - col("prediction"))
    )
    return with_titles(scored, movies).select(*extra_columns, *ERROR_COLUMNS)


def sample_predictions(
    model: FactorModel,
    ratings: DataFrame,
    movies: DataFrame,
    n: int = 20,
    seed: int = SEED,
) -> DataFrame:
    """Run `compute_prediction_errors` on `n` randomly sampled ratings. Only the sample is scored."""
    sampled = materialize(
        sample_rows(filter_scorable(model, ratings), USER_MOVIE_KEYS, n, seed)
    )
    return compute_prediction_errors(
        narrowed(model, sampled), sampled, movies, "draw_no"
    )


def sample_user_predictions(
    model: FactorModel,
    ratings: DataFrame,
    movies: DataFrame,
    n: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Return all scorable ratings of `n` randomly sampled users, ranked per user by descending prediction."""
    users = materialize(sample_users(filter_scorable(model, ratings), n, seed))
    ranked = with_position(
        predict(narrowed(model, users), ratings),
        [desc("prediction"), "movie_id"],
        "user_id",
    )
    return with_titles(ranked, movies).select(
        *USER_MOVIE_KEYS, "pos", "title", "rating", "prediction"
    )


@dataclass(frozen=True)
class HoldoutMetrics:
    """RMSE of a model and of a constant mean-rating baseline on the scorable ratings."""

    n_scored: int
    rmse: float | None
    baseline_rmse: float | None


def evaluate_holdout(
    model: FactorModel, holdout: DataFrame, mean_rating: float | None = None
) -> HoldoutMetrics:
    """Eagerly evaluate the model on held-out ratings. The baseline is `mean_rating`, usually the training mean."""
    aggregates = count("*"), rmse(col("prediction")), rmse(lit(mean_rating))
    return HoldoutMetrics(*first_row(predict(model, holdout).agg(*aggregates)))


def _error_aggregates() -> list[Column]:
    return [
        count("rating").alias("n_ratings"),
        count("prediction").alias("n_scored"),
        rmse(col("prediction")).alias("rmse"),
    ]


def error_by_split(
    model: FactorModel, splits: Splits, rmse_limit: float = RMSE_LIMIT
) -> DataFrame:
    """Compute RMSE on the train, validation and test splits and check each against the release threshold."""
    scored = predict(model, splits.labelled, keep_unknown=True)
    errors = group_by_all_combinations(scored, split_name=SPLIT_NAMES).agg(
        *_error_aggregates()
    )
    return errors.withColumn("passed", is_below_error_limit("rmse", rmse_limit))


def error_by_month(
    model: FactorModel, ratings: DataFrame, rmse_limit: float = RMSE_LIMIT
) -> DataFrame:
    """Compute RMSE and the fraction of unscorable (cold-start) ratings for each month."""
    with_month = ratings.withColumn("rating_month", utc_month(col("ts"))).filter(
        isnotnull("rating_month")
    )
    errors = (
        predict(model, with_month, keep_unknown=True)
        .groupBy("rating_month")
        .agg(*_error_aggregates())
    )
    return errors.select(
        "rating_month",
        "n_ratings",
        "n_scored",
        ((col("n_ratings") - col("n_scored")) / col("n_ratings")).alias("cold_share"),
        "rmse",
        is_below_error_limit("rmse", rmse_limit).alias("passed"),
    )


def error_by_rarity(
    model: FactorModel, splits: Splits, rare_threshold: int = RARE_THRESHOLD
) -> DataFrame:
    """Compute test errors grouped by whether the user and movie have fewer than `rare_threshold` historical ratings."""
    frequent_ids = materialize(
        activity(splits.history).filter(col("n_ratings") >= rare_threshold)
    )
    flagged = splits.test
    for side in SIDES:
        flagged = join_lookup(
            flagged, select_side(frequent_ids, side), f"{side}_id", "left"
        )
        flagged = flagged.withColumn(f"rare_{side}", isnull("n_ratings")).drop(
            "n_ratings"
        )
    scored = predict(model, flagged, keep_unknown=True)
    groups = group_by_all_combinations(
        scored, rare_user=(False, True), rare_movie=(False, True)
    )
    return groups.agg(
        *_error_aggregates(),
        avg(F.abs(col("rating") - col("prediction"))).alias("mean_abs_error"),
    )
