"""Look up recommendations and rating histories for a single user or a batch of requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from matinee.frames import union_all
from matinee.operators import lookups
from matinee.operators.served import get_served_lists
from matinee.session import run_concurrently
from matinee.sources.clean_tables import open_clean
from matinee.sources.files import exists
from matinee.sources.scratch import scratch_scope
from matinee.sources.tables import read_table, table_path, write_table


def read_lists(spark: SparkSession, lists_dir: str) -> DataFrame:
    """Read the published `recommendations` table, falling back to `served_recs` if it does not exist."""
    is_published = exists(spark, table_path(lists_dir, "recommendations"))
    return read_table(
        spark, lists_dir, "recommendations" if is_published else "served_recs"
    )


def recommendations_for(
    spark: SparkSession, lists_dir: str, user_id: int, limit: int | None = None
) -> DataFrame:
    """Return a user's top recommendations in rank order, or an empty DataFrame if there are none."""
    limit = lookups.checked_limit("recommendations", limit)
    entries = get_served_lists(
        read_lists(spark, lists_dir).filter(col("user_id") == user_id), limit
    )
    return entries.select(
        "pos", *lookups.LIST_ENTRY, lit(lookups.SOURCE).alias("source")
    ).orderBy("pos")


def history_for(
    spark: SparkSession, input_dir: str, user_id: int, limit: int | None = None
) -> DataFrame:
    """Return a user's latest ratings with titles and dates. Only that user's rows are read and cleaned."""
    limit = lookups.checked_limit("history", limit)
    ratings, movies = open_clean(spark, input_dir, "ratings", "movies")
    user_ratings = ratings.narrowed(
        lambda df: df.filter(col("user_id") == user_id)
    ).clean()
    return (
        lookups.histories(user_ratings, movies.clean(), limit)
        .select("pos", *lookups.HISTORY_ENTRY)
        .orderBy("pos")
    )


def answer_requests(
    spark: SparkSession, input_dir: str, output_dir: str, lists_dir: str | None = None
) -> DataFrame:
    """Process all `lookup_requests` and return request counts by route and status.

    Writes `recommendations_answers` and `history_answers` to `output_dir`. Recommendations are read
    from `lists_dir`, which defaults to `input_dir`.
    """
    requests = read_table(spark, input_dir, "lookup_requests")
    ratings, movies = open_clean(spark, input_dir, "ratings", "movies")
    recommendations = read_lists(spark, lists_dir or input_dir)
    handlers = {
        "recommendations": partial(
            lookups.answer_recommendation_requests, requests, recommendations
        ),
        "history": partial(
            lookups.answer_history_requests, requests, ratings, movies.clean()
        ),
    }

    def write_responses(route: str) -> DataFrame:
        return write_table(
            handlers[route](), output_dir, f"{route}_answers"
        ).withColumn("route", lit(route))

    with scratch_scope(spark):
        responses = union_all(
            run_concurrently(
                spark, *(partial(write_responses, route) for route in handlers)
            )
        )
    first_rows = responses.filter(col("pos") <= 1)
    return (
        first_rows.groupBy("route", "status")
        .agg(count("*").alias("n_requests"))
        .orderBy("route", "status")
    )
