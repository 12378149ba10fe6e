"""Impression and conversion metrics for served recommendations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    hour,
    isnotnull,
    minute,
    second,
    struct,
    to_date,
    unix_date,
    when,
)

from matinee.defaults import LIKE_THRESHOLD
from matinee.frames import USER_MOVIE_KEYS
from matinee.functions.dates import SECONDS_PER_DAY
from matinee.functions.numeric import safe_divide
from matinee.operators.joins import join_lookup
from matinee.operators.lookups import MAX_LIMIT, on_route
from matinee.operators.served import get_served_lists
from matinee.sources.scratch import materialize


def _unix_second(timestamp: Column) -> Column:
    """Convert a timezone-naive timestamp to whole Unix seconds, treating it as UTC."""
    epoch_day = unix_date(to_date(timestamp)).cast("bigint")
    return (
        epoch_day * SECONDS_PER_DAY
        + hour(timestamp) * 3600
        + minute(timestamp) * 60
        + second(timestamp)
    )


def compute_uptake(
    requests: DataFrame,
    served_recs: DataFrame,
    valid_ratings: DataFrame,
    like_threshold: float = LIKE_THRESHOLD,
) -> DataFrame:
    """Count impressions, already-rated impressions, and subsequent ratings and likes per day and list position.

    Only the first valid rating per user-movie pair counts, and it is attributed to the last impression before it.
    Impressions are pre-aggregated by day, so this scales to any number of requests per user.
    """
    rec_requests = on_route(requests, "recommendations", "requested_at").filter(
        isnotnull("limit")
    )
    users = materialize(rec_requests.select("user_id").distinct())
    recommendations = get_served_lists(
        join_lookup(served_recs.drop("title"), users, "user_id", "left_semi"), MAX_LIMIT
    )
    first_rating_agg = F.min(
        struct("ts", (-col("rating")).alias("negated_rating"))
    ).alias("first")
    first_ratings = (
        join_lookup(valid_ratings, users, "user_id", "left_semi")
        .groupBy(*USER_MOVIE_KEYS)
        .agg(first_rating_agg)
    )
    is_liked = (-col("first.negated_rating") >= like_threshold).alias("is_liked")
    entries = materialize(
        recommendations.join(first_ratings, USER_MOVIE_KEYS, "left").select(
            "user_id", "pos", "first.ts", is_liked
        )
    )

    is_already_rated = col("ts") <= _unix_second(col("requested_at"))
    daily_impressions = (
        join_lookup(rec_requests, entries, "user_id")
        .filter(col("pos") <= col("limit"))
        .groupBy(
            "user_id", "pos", "is_liked", to_date("requested_at").alias("request_day")
        )
        .agg(
            count("*").alias("n_shown"),
            count_if(is_already_rated).alias("n_seen"),
            bool_or(~is_already_rated).alias("is_early"),
        )
    )
    attribution_day = F.max(when(col("is_early"), col("request_day"))).over(
        Window.partitionBy("user_id", "pos")
    )
    attributed = daily_impressions.withColumn(
        "is_taken", col("request_day") == attribution_day
    )
    totals = attributed.groupBy("request_day", "pos").agg(
        F.sum("n_shown").alias("n_shown"),
        F.sum("n_seen").alias("n_seen"),
        count_if("is_taken").alias("n_taken"),
        count_if(col("is_taken") & col("is_liked")).alias("n_liked"),
    )
    return totals.withColumn(
        "uptake_rate", safe_divide("n_taken", col("n_shown") - col("n_seen"))
    )
