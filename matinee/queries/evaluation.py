"""Queries that evaluate recommendations and rating predictors on the most recent 10% of ratings."""

from pyspark.sql import DataFrame, SparkSession

from matinee.defaults import LIKE_THRESHOLD, DEFAULT_TOP_K, PUBLISHED_TOP_K
from matinee.operators import baselines
from matinee.operators.evaluation import LIST_METRICS, Evaluation
from matinee.operators.served import get_served_lists
from matinee.plans.tune import LONG_RUN_K, LONG_RUN_THRESHOLD
from matinee.queries import inputs
from matinee.queries.inputs import SERVED_CTE, SPLITS_CTE, resolve_output_dir
from matinee.queries.recommending import TOP_K_CTE_TEMPLATE
from matinee.queries.scoring import PASSED_EXPR, RMSE_EXPR, SCORED_CTE
from matinee.sources.exports import write_reports
from matinee.sources.models import load_model
from matinee.sources.tables import read_table

EVALUATION_SETTINGS = (
    (DEFAULT_TOP_K, LIKE_THRESHOLD),
    (LONG_RUN_K, LONG_RUN_THRESHOLD),
)

USER_METRICS_TEMPLATE = """
SELECT user_id, count(*)::INT AS n_rec, coalesce(any_value(n), 0) AS n_rel,
    coalesce(list(movie_id ORDER BY movie_id) FILTER (rating >= {threshold}), []) AS hit_movies,
    len(hit_movies)::INT AS n_hits, n_hits / n_rec AS precision_at_k, n_hits / greatest(n_rel, 1) AS recall_at_k
FROM (SELECT user_id, movie_id FROM {lists}) SEMI JOIN evaluable USING (user_id)
LEFT JOIN test USING (user_id, movie_id)
LEFT JOIN (SELECT user_id, count(*) AS n FROM test WHERE rating >= {threshold} GROUP BY user_id) USING (user_id)
GROUP BY user_id"""

MEAN_METRICS_TEMPLATE = f"""
SELECT count(*) AS n_listed_users, avg(precision_at_k) AS precision_at_k, avg(recall_at_k) AS recall_at_k,
    (SELECT count(DISTINCT movie_id) FROM (SELECT * FROM {{lists}}) SEMI JOIN evaluable USING (user_id))
    / (SELECT greatest(count(DISTINCT movie_id), 1) FROM history) AS coverage_at_k
FROM ({USER_METRICS_TEMPLATE})"""


def _load_served_lists(
    spark: SparkSession, data_dir: str, evaluation: Evaluation
) -> DataFrame:
    served_recs = read_table(spark, data_dir, "served_recs").drop("title")
    return get_served_lists(evaluation.of_evaluable_users(served_recs), DEFAULT_TOP_K)


def evaluation_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test user's relevant movies and whether the user can be evaluated."""
    return inputs.evaluation(spark, data_dir).ground_truth()


EVALUATION_GROUND_TRUTH_SQL = f"""
WITH {SPLITS_CTE}
SELECT user_id, count(*) FILTER (split_name <> 'test') AS n_history, count(*) FILTER (split_name = 'test') AS n_test,
    n_history > 0 AS evaluable,
    coalesce(list(movie_id ORDER BY movie_id) FILTER (split_name = 'test' AND rating >= 4), []) AS relevant_movies
FROM labelled GROUP BY user_id HAVING n_test > 0"""


def topk_user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user hits, precision and recall for the served top-10 recommendations."""
    evaluation = inputs.evaluation(spark, data_dir)
    return evaluation.user_metrics(_load_served_lists(spark, data_dir, evaluation))


TOPK_USER_METRICS_SQL = f"WITH {SPLITS_CTE}, {SERVED_CTE} {USER_METRICS_TEMPLATE.format(lists='served WHERE pos <= 10', threshold=4.0)}"


def topk_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and coverage of the served recommendations under both evaluation settings."""
    evaluation = inputs.evaluation(spark, data_dir)
    return evaluation.metrics_by_setting(
        _load_served_lists(spark, data_dir, evaluation), EVALUATION_SETTINGS
    )


TOPK_METRICS_SQL = f"WITH {SPLITS_CTE}, {SERVED_CTE}" + " UNION ALL ".join(
    f"""
    SELECT {k} AS k, {threshold}::DOUBLE AS relevance_threshold, users.*,
        n_eval_users / greatest(n_users_test, 1) AS eval_user_coverage, means.*
    FROM (
        SELECT (SELECT count(DISTINCT user_id) FROM history) AS n_users_history,
            (SELECT count(DISTINCT user_id) FROM test) AS n_users_test, (SELECT count(*) FROM evaluable) AS n_eval_users
    ) AS users, ({MEAN_METRICS_TEMPLATE.format(lists=f"served WHERE pos <= {k}", threshold=threshold)}) AS means"""
    for k, threshold in ((10, 4.0), (5, 3.8))
)


def saved_model_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the saved model's test RMSE and its precision, recall and coverage at 10, and write them as CSV."""
    model_metrics = inputs.evaluation(spark, data_dir).model_metrics(
        load_model(spark, data_dir)
    )
    metrics = model_metrics.select(
        "method_name",
        "k",
        "relevance_threshold",
        "rmse_test",
        "n_eval_users",
        *LIST_METRICS,
    )
    write_reports(spark, resolve_output_dir(spark, output_dir), {"metrics": metrics})
    return metrics


SAVED_MODEL_METRICS_SQL = f"""
WITH {SCORED_CTE}, {TOP_K_CTE_TEMPLATE.format(k=10, allowed="SEMI JOIN evaluable USING (user_id)")}
SELECT 'ALS' AS method_name, 10 AS k, 4.0::DOUBLE AS relevance_threshold,
    (SELECT {RMSE_EXPR} FROM scored WHERE split_name = 'test') AS rmse_test,
    (SELECT count(*) FROM evaluable) AS n_eval_users, precision_at_k, recall_at_k, coverage_at_k
FROM ({MEAN_METRICS_TEMPLATE.format(lists="best", threshold=4.0)})"""


def list_length_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's precision, recall and coverage at each k from 1 to 50."""
    return inputs.evaluation(spark, data_dir).metrics_by_length(
        load_model(spark, data_dir), PUBLISHED_TOP_K
    )


LIST_LENGTH_TRADEOFF_SQL = f"""
WITH {SPLITS_CTE}, {TOP_K_CTE_TEMPLATE.format(k=50, allowed="SEMI JOIN evaluable USING (user_id)")},
lengths AS (SELECT unnest(range(1, 51))::INT AS k),
cut AS (SELECT * FROM lengths JOIN best ON pos <= k LEFT JOIN test USING (user_id, movie_id)),
per_user AS (SELECT k, user_id, count(*) AS n_rec, count(*) FILTER (rating >= 4) AS hits FROM cut GROUP BY ALL),
liked AS (SELECT user_id, count(*) AS n_rel FROM test WHERE rating >= 4 GROUP BY user_id),
listed AS (SELECT k, count(DISTINCT movie_id) AS n FROM cut GROUP BY k)
SELECT k, coalesce(sum(hits), 0)::BIGINT AS n_hits, avg(hits / n_rec) AS precision_at_k,
    avg(hits / coalesce(n_rel, 1)) AS recall_at_k, coalesce(n, 0) AS n_listed_movies,
    coalesce(n, 0) / (SELECT greatest(count(DISTINCT movie_id), 1) FROM history) AS coverage_at_k
FROM lengths LEFT JOIN listed USING (k) LEFT JOIN per_user USING (k) LEFT JOIN liked USING (user_id) GROUP BY k, n"""


def bias_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of four mean-rating baselines that any trained model should outperform."""
    splits = inputs.splits(spark, data_dir)
    return baselines.evaluate_mean_predictors(splits.history, splits.test)


MEAN_PREDICTORS = {
    "global_mean": "g",
    "user_mean": "u",
    "movie_mean": "m",
    "user_plus_movie": "u + m - g",
}
BIAS_BASELINE_RMSE_SQL = f"""
WITH {SPLITS_CTE}, known AS (
    SELECT rating, u, m, (SELECT avg(rating) FROM history) AS g
    FROM test
    JOIN (SELECT user_id, avg(rating) AS u FROM history GROUP BY user_id) USING (user_id)
    JOIN (SELECT movie_id, avg(rating) AS m FROM history GROUP BY movie_id) USING (movie_id)
)""" + " UNION ALL ".join(
    f"""
    SELECT '{method}' AS method_name, count(*) AS n_scored, {RMSE_EXPR}, {PASSED_EXPR}
    FROM (SELECT rating, {formula} AS prediction FROM known)"""
    for method, formula in MEAN_PREDICTORS.items()
)


def popularity_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-k metrics for the most-rated-movies baseline, with and without already-rated movies."""
    return baselines.popularity_metrics(inputs.evaluation(spark, data_dir))


POPULARITY_BASELINE_METRICS_SQL = f"""
WITH {SPLITS_CTE}, popular AS (SELECT movie_id, count(*) AS n FROM history GROUP BY movie_id),
offers AS (SELECT * FROM evaluable, popular),
common AS (SELECT * FROM offers QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, movie_id) <= 10),
unseen AS (
    SELECT * FROM offers ANTI JOIN history USING (user_id, movie_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, movie_id) <= 10
)
SELECT false AS exclude_seen, * FROM ({MEAN_METRICS_TEMPLATE.format(lists="common", threshold=4.0)})
UNION ALL SELECT true, * FROM ({MEAN_METRICS_TEMPLATE.format(lists="unseen", threshold=4.0)})"""
