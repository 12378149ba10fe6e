"""Validation and deduplication of raw ratings, movies and links to one row per key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    try_multiply,
    try_subtract,
    when,
)

from matinee.defaults import MAX_RATING, MIN_RATING
from matinee.frames import USER_MOVIE_KEYS
from matinee.functions.text import has_text
from matinee.operators.ranking import top_per_group

RATING_COLUMNS = [*USER_MOVIE_KEYS, "rating", "ts"]


def _is_complete() -> Column:
    return (
        isnotnull("user_id")
        & isnotnull("movie_id")
        & isnotnull("rating")
        & isnotnull("ts")
    )


def _is_in_range() -> Column:
    # Spark orders NaN above every number, so the upper bound excludes it.
    return col("rating").between(MIN_RATING, MAX_RATING)


def filter_valid_ratings(raw: DataFrame) -> DataFrame:
    """Return rows with no null required fields and an in-range rating. Duplicates are retained."""
    return raw.filter(_is_complete() & _is_in_range())


def _latest_rating_agg() -> Column:
    """Return an aggregate that selects the rating with the latest `ts`, breaking ties by the higher rating.

    `max(struct(ts, rating))` is equivalent, but makes Spark sort all rows on both sides of the shuffle.
    A numeric max uses hash aggregation, which is twice as fast, so the timestamp and rating are packed
    into one number with the rating in the low bits. Half-star ratings with realistic timestamps fit in
    64 bits. Other rows fall back to a decimal, which is slower but encodes any timestamp and rating exactly.
    """
    ts, rating = col("ts"), col("rating")
    max_ts = F.max(ts)

    def shift_as_long(timestamp: Column) -> Column:
        return try_multiply(timestamp, lit(16))

    def shift_as_decimal(timestamp: Column) -> Column:
        return timestamp.cast("decimal(19)") * lit(2**56).cast("decimal(17)")

    half_stars = (rating * 2).cast("bigint")
    packed_long = when(half_stars == rating * 2, shift_as_long(ts) + half_stars)
    packed_decimal = when(
        packed_long.isNull(), shift_as_decimal(ts) + (rating * 2.0**53).cast("bigint")
    )
    # Subtracting the shifted latest timestamp recovers the rating, or gives a negative number for an older row.
    return greatest(
        try_subtract(F.max(packed_long), shift_as_long(max_ts)) / 2,
        (F.max(packed_decimal) - shift_as_decimal(max_ts)).cast("double") / 2.0**53,
    )


def get_latest_ratings(valid_ratings: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest rating per user-movie pair, plus any extra `aggregates`. Ties go to the higher rating."""
    aggregates = {"rating": _latest_rating_agg(), "ts": F.max("ts")} | aggregates
    return valid_ratings.groupBy(*USER_MOVIE_KEYS).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def clean_ratings(raw: DataFrame) -> DataFrame:
    """Return the latest valid rating per user-movie pair. A newer invalid row never supersedes a valid one."""
    return get_latest_ratings(filter_valid_ratings(raw))


def _deduplicate_by_movie(df: DataFrame, *columns: str) -> DataFrame:
    order = [asc_nulls_last(name) for name in columns]
    return top_per_group(df.filter(isnotnull("movie_id")), "movie_id", order, 1).select(
        "movie_id", *columns
    )


def clean_movies(raw: DataFrame) -> DataFrame:
    """Drop rows with blank titles and deduplicate by movie, keeping the alphabetically first row unmodified."""
    return _deduplicate_by_movie(raw.filter(has_text("title")), "title", "genres")


def clean_links(raw: DataFrame) -> DataFrame:
    """Deduplicate external ids by movie, keeping the alphabetically first row."""
    return _deduplicate_by_movie(raw, "imdb_id", "tmdb_id")


def cast_interactions(ratings: DataFrame) -> DataFrame:
    """Cast ratings to MLlib's types. Ids that overflow 32 bits become null and are flagged instead of wrapping."""
    downcast = ratings.select(
        col("user_id").try_cast("int"),
        col("movie_id").try_cast("int"),
        col("rating").cast("float"),
        "ts",
    )
    return downcast.withColumn("id_overflow", isnull("user_id") | isnull("movie_id"))


def detect_rating_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming ratings that are new or supersede an existing one, with the `previous_rating` they replace."""
    previous = existing.select(
        *USER_MOVIE_KEYS, struct("ts", "rating").alias("previous")
    )
    supersedes = isnull("previous") | (struct("ts", "rating") > col("previous"))
    changed = incoming.join(previous, USER_MOVIE_KEYS, "left").filter(supersedes)
    return changed.select(
        *RATING_COLUMNS, col("previous.rating").alias("previous_rating")
    )


def _audit_table(
    table_name: str, raw: DataFrame, keys: list[str], reject_rules: dict[str, Column]
) -> DataFrame:
    reason = coalesce(
        *(when(condition, name) for name, condition in reject_rules.items())
    )
    is_valid = isnull("fault")
    groups = (
        raw.withColumn("fault", reason)
        .groupBy("fault", *(when(is_valid, col(key)) for key in keys))
        .count()
    )
    counts = {
        **{
            name: F.sum(when(col("fault") == name, col("count")))
            for name in reject_rules
        },
        "duplicate": F.sum(when(is_valid, col("count") - 1)),
        "kept": count_if(is_valid),
        "n_before": F.sum("count"),
    }
    totals = groups.agg(
        *(coalesce(count, lit(0)).alias(name) for name, count in counts.items())
    )
    outcomes = totals.unpivot("n_before", None, "outcome", "n_rows")
    return outcomes.select(
        lit(table_name).alias("table_name"), "outcome", "n_rows", "n_before"
    )


def audit_cleaning(raw_ratings: DataFrame, raw_movies: DataFrame) -> DataFrame:
    """Count the raw rows that cleaning keeps and those it drops, by reason."""
    rating_reject_rules = {
        "null_field": ~_is_complete(),
        "out_of_range": ~_is_in_range(),
    }
    movie_reject_rules = {
        "null_id": isnull("movie_id"),
        "blank_title": ~has_text("title"),
    }
    return _audit_table(
        "ratings", raw_ratings, USER_MOVIE_KEYS, rating_reject_rules
    ).unionByName(_audit_table("movies", raw_movies, ["movie_id"], movie_reject_rules))
