"""Baseline predictors and recommenders, used to benchmark trained models and as a fallback without one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_size,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
)

from matinee.defaults import LIKE_THRESHOLD, DEFAULT_TOP_K, MIN_VOTES, RMSE_LIMIT
from matinee.frames import USER_MOVIE_KEYS, union_all
from matinee.functions.numeric import is_below_error_limit, rmse
from matinee.operators.activity import SIDES, union_sides
from matinee.operators.catalog import movie_votes, rank_movies
from matinee.operators.evaluation import Evaluation
from matinee.operators.joins import LookupJoin, join_lookup
from matinee.operators.ranking import top_per_group, with_position
from matinee.session import run_concurrently
from matinee.sources.scratch import materialize

PLACES_PER_CHUNK = 65_536


def evaluate_mean_predictors(
    history: DataFrame, holdout: DataFrame, limit: float = RMSE_LIMIT
) -> DataFrame:
    """Return the RMSE of four mean-based predictors on holdout ratings whose user and movie appear in `history`."""
    scored = holdout
    for side in SIDES:
        means = materialize(
            history.groupBy(f"{side}_id").agg(avg("rating").alias(f"{side}_mean"))
        )
        scored = join_lookup(scored, means, f"{side}_id")
    scored = scored.withColumn("global_mean", history.agg(avg("rating")).scalar())
    scored = scored.withColumn(
        "user_plus_movie", col("user_mean") + col("movie_mean") - col("global_mean")
    )

    methods = ("global_mean", "user_mean", "movie_mean", "user_plus_movie")
    metrics = scored.agg(
        count("*").alias("n_scored"),
        *(rmse(col(method)).alias(method) for method in methods),
    )
    by_method = metrics.unpivot("n_scored", methods, "method_name", "rmse")
    return by_method.select(
        "method_name",
        "n_scored",
        "rmse",
        is_below_error_limit("rmse", limit).alias("passed"),
    )


def fit_biases(
    ratings: DataFrame, n_iterations: int = 10, damping: float = 5.0
) -> DataFrame:
    """Fit user and movie rating biases with alternating updates.

    Each iteration estimates the movie biases given the user biases, then the reverse. `damping` is a
    pseudo-count of zero-bias ratings that shrinks users and movies with few ratings toward the global mean.
    `adjusted_rating` is the global mean plus the bias.
    """
    global_mean = ratings.agg(avg("rating")).first()[0]

    def estimate_biases(ratings_with_bias: DataFrame, key: str) -> DataFrame:
        bias = F.sum(col("rating") - global_mean - col("bias")) / (count("*") + damping)
        return ratings_with_bias.groupBy(key).agg(
            count("*").alias("n_ratings"), bias.alias("bias")
        )

    movie_biases = materialize(
        estimate_biases(ratings.withColumn("bias", lit(0.0)), "movie_id")
    )
    # The bias tables stay the same size across iterations, so each join strategy is chosen once.
    movie_join = LookupJoin.choose(ratings, movie_biases, "movie_id")
    train = ratings.select(*USER_MOVIE_KEYS, "rating")
    if movie_join.broadcast:
        # With few movies, no user can have many ratings. The ratings can then stay partitioned by user,
        # so each iteration shuffles only the partial sums per movie.
        train = train.repartition("user_id").sortWithinPartitions("user_id").persist()
        train.count()
        user_join = LookupJoin("user_id", broadcast=False)
    else:
        user_join = LookupJoin.salted(ratings, "user_id")
    try:
        for _ in range(n_iterations - 1):
            user_biases = estimate_biases(movie_join(train, movie_biases), "user_id")
            movie_biases = materialize(
                estimate_biases(user_join(train, user_biases.hint("merge")), "movie_id")
            )
    finally:
        train.unpersist()

    biases = union_sides(
        estimate_biases(movie_join(ratings, movie_biases), "user_id"), movie_biases
    )
    return biases.select(
        "side",
        "original_id",
        "n_ratings",
        (col("bias") + global_mean).alias("adjusted_rating"),
    )


def _find_unseen_ranks(users: DataFrame, seen_ranks: DataFrame, k: int) -> DataFrame:
    """Return candidate unseen ranks for each user, guaranteed to include their first `k`.

    Seen ranks are collected per chunk of the ranking to bound the array size. A chunk can only be exhausted
    if one of its last `k` ranks has been seen, so such a rank also adds candidates from the next chunk.
    """
    chunk_size = max(PLACES_PER_CHUNK, k)
    rank, start = col("place"), col("start")
    chunk_starts = array_distinct(
        array(*(pos - (pos - 1) % chunk_size for pos in (rank, rank + k)))
    )
    chunk_dfs = [
        users.withColumn("start", lit(1)),
        seen_ranks.withColumn("start", explode(chunk_starts)),
    ]
    chunks = (
        union_all(chunk_dfs)
        .groupBy("user_id", "start")
        .agg(collect_list("place").alias("taken"))
    )
    candidates = sequence(
        start, start + least(array_size("taken") + k, lit(chunk_size)) - 1
    )
    return chunks.select(
        "user_id",
        explode(F.slice(array_except(candidates, "taken"), 1, k)).alias("place"),
    )


def top_k_unseen(
    ranking: DataFrame, users: DataFrame, seen: DataFrame | None, k: int
) -> DataFrame:
    """Return each user's top `k` unseen movies from a global ranking.

    For a user who has seen n ranked movies, the results lie within the first k + n ranks, so the cost
    scales with users plus ratings rather than users times movies. `pos` is renumbered for each user.
    """
    ranks = ranking.withColumnRenamed("pos", "place")
    if seen is None:
        candidates = users.withColumn("place", explode(sequence(lit(1), lit(k))))
        return join_lookup(
            candidates.withColumn("pos", col("place")), ranks, "place"
        ).drop("place")

    user_history = join_lookup(
        seen.select(*USER_MOVIE_KEYS), users, "user_id", "left_semi"
    )
    seen_ranks = join_lookup(
        user_history, ranks.select("movie_id", "place"), "movie_id"
    )
    top_unseen_ranks = top_per_group(
        _find_unseen_ranks(users, seen_ranks, k), "user_id", ["place"], k
    )
    return join_lookup(top_unseen_ranks, ranks, "place").drop("place")


def top_rated_fallback(
    ratings: DataFrame,
    movies: DataFrame,
    served: DataFrame,
    k: int = DEFAULT_TOP_K,
    min_votes: int = MIN_VOTES,
) -> DataFrame:
    """Recommend the top-rated unseen movies to users who have ratings but no served recommendations."""
    all_users, served_users = (
        df.select("user_id").distinct() for df in (ratings, served)
    )
    ranking, unserved_users = run_concurrently(
        ratings.sparkSession,
        lambda: rank_movies(movie_votes(ratings), movies, min_votes).select(
            "pos", "movie_id", "mean_rating"
        ),
        lambda: materialize(all_users.join(served_users, "user_id", "left_anti")),
    )
    return top_k_unseen(ranking, unserved_users, ratings, k).select(
        "user_id", "pos", "movie_id", "mean_rating"
    )


def popularity_metrics(
    evaluation: Evaluation, k: int = DEFAULT_TOP_K, threshold: float = LIKE_THRESHOLD
) -> DataFrame:
    """Return ranking metrics for recommending the most-rated movies to all users, with and without seen movies."""
    history = evaluation.history
    ranking = with_position(
        history.groupBy("movie_id").count(), [desc("count"), "movie_id"]
    )

    def evaluate(exclude_seen: bool) -> DataFrame:
        recs = top_k_unseen(
            ranking, evaluation.evaluable_users, history if exclude_seen else None, k
        )
        return evaluation.list_metrics(recs, threshold).select(
            lit(exclude_seen).alias("exclude_seen"), "*"
        )

    return union_all(
        run_concurrently(
            history.sparkSession, lambda: evaluate(False), lambda: evaluate(True)
        )
    )
