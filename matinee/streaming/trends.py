"""Movie rankings, genre statistics and user profiles, updated incrementally from a stream of raw ratings."""

from posixpath import join

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    inline,
    isnull,
    zeroifnull,
)

from matinee.defaults import MIN_VOTES
from matinee.functions.dates import utc_date
from matinee.operators.catalog import (
    aggregate_votes_by_genre,
    mean_rating,
    movie_votes,
    rank_movies,
)
from matinee.operators.cleaning import (
    RATING_COLUMNS,
    get_latest_ratings,
    filter_valid_ratings,
)
from matinee.operators.profiles import (
    N_REVIEWS,
    PROFILE_LENGTH,
    newest_ratings,
    profile_figures,
)
from matinee.operators.ranking import collect_ordered
from matinee.plans.merge import current_ratings, merge_ratings
from matinee.sources.keyed_table import KeyedTable
from matinee.sources.scratch import materialize
from matinee.streaming.runner import run_stream

VOTES_SCHEMA = "n_ratings bigint, rating_sum double"
RANKING_SCHEMA = (
    "movie_id bigint, title string, n_ratings bigint, mean_rating double, pos int"
)
PROFILES_SCHEMA = (
    "user_id bigint, n_rated int, mean_rating double, best_rating double, worst_rating double, last_ts bigint, "
    "recent_movies array<bigint>, newest array<struct<movie_id:bigint,rating:double,ts:bigint>>"
)


def track_top_rated(
    ratings: DataFrame,
    movies: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
    min_votes: int = MIN_VOTES,
) -> DataFrame:
    """Maintain and return the ranking of top-rated movies. An updated rating replaces the previous one.

    Per-movie totals are updated incrementally with each batch's deltas.
    """
    spark = ratings.sparkSession
    ratings_table = current_ratings(spark, output_dir)
    totals_table = KeyedTable(
        spark,
        join(output_dir, "movie_votes"),
        f"movie_id bigint, {VOTES_SCHEMA}",
        ("movie_id",),
    )
    ranking_table = KeyedTable(
        spark, join(output_dir, "ranking"), RANKING_SCHEMA, ("movie_id",), n_buckets=1
    )

    def update_ranking(batch_df: DataFrame, batch_id: int) -> None:
        deltas = (
            merge_ratings(ratings_table, batch_df, batch_id)
            .groupBy("movie_id")
            .agg(
                count_if(isnull("previous_rating")).alias("n_ratings"),
                F.sum(col("rating") - zeroifnull("previous_rating")).alias(
                    "rating_sum"
                ),
            )
        )
        totals_table.add(deltas, batch_id)
        ranking_table.replace(
            rank_movies(totals_table.read(), movies, min_votes), batch_id
        )

    run_stream(
        filter_valid_ratings(ratings).select(*RATING_COLUMNS),
        output_dir,
        update_ranking,
        trigger_interval,
    )
    return ranking_table.read()


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the batch where it first appears.

    `dropDuplicates` would send all duplicates of a row to one task, whereas an aggregation combines
    them before the shuffle. In a streaming query `current_timestamp` is the batch timestamp, so a
    row is new if all its occurrences have the same timestamp.
    """
    is_new = F.min("batch_time") == F.max("batch_time")
    timestamped_df = stream_df.withColumn("batch_time", current_timestamp())
    return (
        timestamped_df.groupBy(*stream_df.columns)
        .agg(is_new.alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def track_daily_genres(
    ratings: DataFrame,
    movies: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain and return the rating count and mean rating per genre and event date.

    Duplicate deliveries of a rating count once; re-rating a movie counts as a new event.
    """
    schema = f"rating_day date, genre string, {VOTES_SCHEMA}"
    daily_table = KeyedTable(
        ratings.sparkSession,
        join(output_dir, "daily_genres"),
        schema,
        ("rating_day", "genre"),
    )
    rating_day = utc_date(col("ts"))

    def update_daily_totals(batch_df: DataFrame, batch_id: int) -> None:
        votes = movie_votes(
            materialize(batch_df).withColumn("rating_day", rating_day), "rating_day"
        )
        daily_table.add(aggregate_votes_by_genre(votes, movies, "rating_day"), batch_id)

    events = _deduplicate_stream(
        filter_valid_ratings(ratings)
        .filter(rating_day.isNotNull())
        .select(*RATING_COLUMNS)
    )
    run_stream(events, output_dir, update_daily_totals, trigger_interval)
    return daily_table.read().select("rating_day", "genre", "n_ratings", mean_rating())


def track_profiles(
    ratings: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> DataFrame:
    """Maintain and return each user's profile and recently rated movies.

    Only a user's most recent ratings are stored as state. The cutoff only moves forward, so neither
    an evicted rating nor an older rating of the same movie can re-enter the state.
    """
    profiles_table = KeyedTable(
        ratings.sparkSession,
        join(output_dir, "profiles"),
        PROFILES_SCHEMA,
        ("user_id",),
    )

    def upsert_profiles(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = get_latest_ratings(
            profiles_table.lookup(batch_df)
            .select("user_id", inline("newest"))
            .unionByName(batch_df)
        )
        updates_df = (
            newest_ratings(latest_df, PROFILE_LENGTH)
            .groupBy("user_id")
            .agg(
                *profile_figures(),
                F.max("ts").alias("last_ts"),
                collect_ordered("movie_id", "rating", "ts").alias("newest"),
            )
        )
        profiles_table.upsert(
            updates_df.withColumn(
                "recent_movies", F.slice("newest.movie_id", 1, N_REVIEWS)
            ),
            batch_id,
        )

    run_stream(
        filter_valid_ratings(ratings).select(*RATING_COLUMNS),
        output_dir,
        upsert_profiles,
        trigger_interval,
    )
    return profiles_table.read().drop("newest")
