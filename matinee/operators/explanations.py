"""'Because you liked' explanations that match each recommendation to the user's most similar liked movie."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, sqrt, struct, zeroifnull

from matinee.defaults import LIKE_THRESHOLD
from matinee.frames import USER_MOVIE_KEYS
from matinee.functions.numeric import dot, round_score
from matinee.operators.catalog import with_titles
from matinee.operators.joins import LookupJoin
from matinee.sources.scratch import materialize


def explain_lists(
    recommendations: DataFrame,
    ratings: DataFrame,
    movie_factors: DataFrame,
    movies: DataFrame,
    like_threshold: float = LIKE_THRESHOLD,
) -> DataFrame:
    """Return the user's liked movie with the highest cosine similarity to each recommendation.

    Every other liked movie with a non-zero vector is a candidate. Recommendations with no candidate are retained.
    Likes stay distributed across tasks and are joined there to the user's few recommendations. Each task
    shuffles only its best candidate per recommendation, so a user can have any number of likes.
    """
    size_row = movie_factors.select(array_size("features")).first()
    rank = size_row[0] if size_row else 0
    factors_with_norm = movie_factors.withColumn(
        "length", sqrt(dot("features", "features", rank))
    )
    vectors = materialize(factors_with_norm).filter(col("length") > 0)
    likes = materialize(
        ratings.filter(col("rating") >= like_threshold).select(
            *USER_MOVIE_KEYS, "rating"
        )
    )
    recs = materialize(
        recommendations.select("user_id", "pos", col("movie_id").alias("listed_id"))
    )

    pairs = LookupJoin.choose(likes, recs, "user_id")(likes, recs, fans_out=True)
    pairs = pairs.filter(col("movie_id") != col("listed_id"))
    rec_vectors = vectors.toDF("listed_id", "listed_features", "listed_length")
    pairs = LookupJoin.choose(likes, vectors, "movie_id")(pairs, vectors)
    pairs = LookupJoin.choose(recs, rec_vectors, "listed_id")(pairs, rec_vectors)
    cosine_similarity = dot("features", "listed_features", rank) / (
        col("length") * col("listed_length")
    )
    sort_key = struct(
        (-round_score("similarity")).alias("order"), "movie_id", "rating", "similarity"
    )
    best_matches = (
        pairs.withColumn("similarity", cosine_similarity)
        .groupBy("user_id", "pos")
        .agg(count("*").alias("n_candidates"), F.min(sort_key).alias("best"))
    )
    explanations = with_titles(
        best_matches.select("user_id", "pos", "n_candidates", "best.*"), movies
    )
    return recs.join(explanations, ["user_id", "pos"], "left").select(
        "user_id",
        "pos",
        col("listed_id").alias("movie_id"),
        zeroifnull("n_candidates").alias("n_candidates"),
        *(
            explanations[name].alias(f"because_{name}")
            for name in ("movie_id", "title", "rating")
        ),
        "similarity",
    )
