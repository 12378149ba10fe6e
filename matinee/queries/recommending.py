"""Queries that generate recommendations from the saved model."""

from pyspark.sql import DataFrame, SparkSession

from matinee.defaults import DEFAULT_TOP_K, PUBLISHED_TOP_K
from matinee.operators.cleaning import clean_ratings
from matinee.operators.fold_in import fold_in_new_users
from matinee.operators.lookups import on_route
from matinee.operators.recommend import nest_lists, recommend, recommend_from_shortlist
from matinee.operators.served import compare_lists, get_served_lists
from matinee.plans import publish
from matinee.queries import inputs
from matinee.queries.inputs import (
    CATALOG_CTE,
    CLEAN_CTE,
    IS_VALID,
    SCORE_EXPR,
    SERVED_CTE,
    resolve_output_dir,
)
from matinee.sources.models import load_model
from matinee.sources.tables import read_table

# Top `k` movies per user from the cross join of `user_factors u` and `movie_factors m`, filtered by `allowed`.
TOP_K_CTE_TEMPLATE = f"""best AS (
    SELECT user_id, generate_subscripts(entries, 1)::INT AS pos, unnest(entries, recursive := true)
    FROM (
        SELECT user_id, min_by({{{{'movie_id': movie_id, 'score': score}}}}, (-score, movie_id), {{k}}) AS entries
        FROM (SELECT user_id, movie_id, {SCORE_EXPR} AS score FROM user_factors u, movie_factors m) {{allowed}}
        GROUP BY user_id
    )
)"""


def recommend_from_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the top 50 movies, with titles, for every user in the saved model."""
    return publish.publish_from_model(
        spark, data_dir, resolve_output_dir(spark, output_dir)
    )


RECOMMEND_FROM_SAVED_MODEL_SQL = f"""
WITH {CATALOG_CTE}, {TOP_K_CTE_TEMPLATE.format(k=50, allowed="")}
SELECT user_id, pos, movie_id, title, score AS predicted_rating FROM best LEFT JOIN catalog USING (movie_id)"""


def recommend_for_requested_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nested top-10 lists for only the users who requested recommendations."""
    requests = on_route(
        read_table(spark, data_dir, "lookup_requests"), "recommendations"
    )
    return nest_lists(
        recommend(load_model(spark, data_dir).for_users(requests), DEFAULT_TOP_K),
        "movie_id",
        "score",
    )


RECOMMEND_FOR_REQUESTED_USERS_SQL = f"""
WITH askers AS (SELECT user_id FROM lookup_requests WHERE route = 'recommendations'),
{TOP_K_CTE_TEMPLATE.format(k=10, allowed="SEMI JOIN askers USING (user_id)")}
SELECT user_id, list({{'movie_id': movie_id, 'score': score}} ORDER BY pos) AS recommendations
FROM best GROUP BY user_id"""


def recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 movies, excluding those they have already rated."""
    seen = inputs.load_valid_ratings(spark, data_dir)
    return recommend(load_model(spark, data_dir), DEFAULT_TOP_K, seen)


RECOMMEND_UNSEEN_SQL = f"""
WITH {CLEAN_CTE}, {TOP_K_CTE_TEMPLATE.format(k=10, allowed="ANTI JOIN clean USING (user_id, movie_id)")} SELECT * FROM best"""


def approx_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's approximate top 50 movies from a shortlist of candidates."""
    return recommend_from_shortlist(load_model(spark, data_dir), PUBLISHED_TOP_K)


def release_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's currently served top 10 with the saved model's top 10."""
    served_recs = get_served_lists(
        read_table(spark, data_dir, "served_recs").drop("title"), DEFAULT_TOP_K
    )
    return compare_lists(
        served_recs, recommend(load_model(spark, data_dir), DEFAULT_TOP_K)
    )


RELEASE_IMPACT_SQL = f"""
WITH {SERVED_CTE}, {TOP_K_CTE_TEMPLATE.format(k=10, allowed="")}
SELECT user_id, count(online.pos + best.pos)::INT AS n_kept, count(best.pos)::INT - n_kept AS n_added,
    count(online.pos)::INT - n_kept AS n_dropped, count(*) FILTER (online.pos = 1 AND best.pos = 1) = 1 AS same_first
FROM (SELECT * FROM served WHERE pos <= 10) AS online FULL JOIN best USING (user_id, movie_id) GROUP BY user_id"""


def refresh_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the stored top-10 lists of users with new ratings, and return all lists."""
    return publish.refresh(spark, data_dir, resolve_output_dir(spark, output_dir))


REFRESH_RECOMMENDATIONS_SQL = f"""
WITH {SERVED_CTE}, delivered AS (SELECT user_id, movie_id FROM new_ratings WHERE {IS_VALID}),
seen AS (SELECT user_id, movie_id FROM ratings WHERE {IS_VALID} UNION SELECT * FROM delivered),
renewed AS (SELECT user_id FROM user_factors SEMI JOIN delivered USING (user_id)),
{TOP_K_CTE_TEMPLATE.format(k=10, allowed="SEMI JOIN renewed USING (user_id) ANTI JOIN seen USING (user_id, movie_id)")}
SELECT user_id, pos, movie_id, score AS predicted_rating, true AS refreshed FROM best
UNION ALL
SELECT user_id, pos, movie_id, predicted_rating, false FROM served ANTI JOIN renewed USING (user_id) WHERE pos <= 10"""


def fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute factor vectors for users missing from the saved model, using only their new ratings."""
    return fold_in_new_users(
        load_model(spark, data_dir),
        clean_ratings(read_table(spark, data_dir, "new_ratings")),
    )
