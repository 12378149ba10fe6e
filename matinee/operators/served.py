"""Rank and audit the recommendation lists being served.

`served` is the raw serving table: it is unordered and may contain duplicate user-movie pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    zeroifnull,
)

from matinee.defaults import DEFAULT_TOP_K
from matinee.frames import USER_MOVIE_KEYS, repartition_for_aggregation, union_all
from matinee.functions.numeric import safe_divide
from matinee.operators.catalog import with_titles
from matinee.operators.ranking import collect_ordered, top_per_group
from matinee.sources.scratch import materialize

# The score range that the lookup service guarantees to its callers.
LOWEST_SCORE = 0
HIGHEST_SCORE = 10


def deduplicate_scores(served: DataFrame) -> DataFrame:
    """Deduplicate user-movie pairs, keeping the highest `predicted_rating`."""
    return (
        repartition_for_aggregation(served, *USER_MOVIE_KEYS)
        .groupBy(*USER_MOVIE_KEYS)
        .agg(F.max("predicted_rating").alias("predicted_rating"))
    )


def get_served_lists(served: DataFrame, k: int) -> DataFrame:
    """Return each user's top `k` distinct movies by descending score, with the stored `title` if present."""
    score_desc = desc("predicted_rating")
    if "title" in served.columns:
        deduplicated = top_per_group(
            served, USER_MOVIE_KEYS, [score_desc, asc_nulls_last("title")], 1
        )
    else:
        deduplicated = deduplicate_scores(served)
    return top_per_group(deduplicated, "user_id", [score_desc, "movie_id"], k)


def audit_lists(served: DataFrame, seen: DataFrame, movies: DataFrame) -> DataFrame:
    """Audit each user's list for duplicates, `seen` movies, missing or stale titles and out-of-range scores.

    `seen` may contain duplicate pairs: a single aggregation both deduplicates them and matches them
    to the served entries.
    """
    flagged_entries = with_titles(
        served.withColumnRenamed("title", "stored_title"), movies
    ).select(
        *USER_MOVIE_KEYS,
        isnull("title").alias("untitled"),
        (~col("stored_title").eqNullSafe(col("title"))).alias("wrong_title"),
        (~col("predicted_rating").between(LOWEST_SCORE, HIGHEST_SCORE)).alias(
            "bad_score"
        ),
    )
    combined = union_all(
        [flagged_entries, seen.select(*USER_MOVIE_KEYS, lit(True).alias("seen"))]
    )
    pair_stats = (
        repartition_for_aggregation(combined, *USER_MOVIE_KEYS)
        .groupBy(*USER_MOVIE_KEYS)
        .agg(
            count("untitled").alias("n_rows"),
            bool_or("seen").alias("seen"),
            bool_or("untitled").alias("untitled"),
            count_if("wrong_title").alias("n_wrong_title"),
            count_if("bad_score").alias("n_bad_score"),
        )
    )
    served_pairs = pair_stats.filter(col("n_rows") > 0)
    return served_pairs.groupBy("user_id").agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_movies"),
        count_if("seen").alias("n_seen"),
        count_if("untitled").alias("n_untitled"),
        F.sum("n_wrong_title").alias("n_wrong_title"),
        F.sum("n_bad_score").alias("n_bad_score"),
    )


def compare_lists(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count the movies kept, added and dropped from `old` to `new` for each user in either table.

    `same_first` indicates whether the top-ranked movie is unchanged.
    """
    old_by_user, new_by_user = (
        df.groupBy("user_id").agg(collect_ordered("movie_id")["movie_id"].alias(name))
        for name, df in (("old", old), ("new", new))
    )
    n_kept = zeroifnull(array_size(array_intersect("old", "new")))
    return old_by_user.join(new_by_user, "user_id", "full").select(
        "user_id",
        n_kept.alias("n_kept"),
        (zeroifnull(array_size("new")) - n_kept).alias("n_added"),
        (zeroifnull(array_size("old")) - n_kept).alias("n_dropped"),
        col("old")[0].eqNullSafe(col("new")[0]).alias("same_first"),
    )


def compute_exposure(
    served: DataFrame, ratings: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute each movie's share of the served top-`k` entries and its share of all ratings."""
    occurrence_dfs = [
        get_served_lists(served.drop("title"), k).select(
            "movie_id", lit(1).alias("listed")
        ),
        ratings.select("movie_id", lit(1).alias("rated")),
    ]
    aggregates = count("listed").alias("n_lists"), count("rated").alias("n_ratings")
    counts = materialize(union_all(occurrence_dfs).groupBy("movie_id").agg(*aggregates))
    total_entries, total_ratings = counts.agg(
        F.sum("n_lists"), F.sum("n_ratings")
    ).first()
    return counts.withColumns(
        {
            "exposure_share": safe_divide("n_lists", lit(total_entries)),
            "rating_share": safe_divide("n_ratings", lit(total_ratings)),
        }
    )
