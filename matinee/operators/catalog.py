"""Catalog operations and rating statistics for movies, genres and links.

Ratings are aggregated to one row per movie before being joined to the catalog, so popular movies
do not cause join skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
)

from matinee.defaults import MIN_VOTES
from matinee.frames import union_all
from matinee.functions.numeric import round_score
from matinee.functions.text import (
    display_title,
    split_genres,
    distinct_genres,
    release_year,
)
from matinee.operators.joins import LookupJoin
from matinee.operators.ranking import top_rows, with_position
from matinee.sizes import fits_broadcast
from matinee.sources.scratch import materialize

RANKING_COLUMNS = ["movie_id", "title", "n_ratings", "mean_rating"]


def with_titles(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join each movie's `title`, which is null for movies missing from the catalog."""
    titles = movies.select("movie_id", "title")
    if fits_broadcast(titles):
        return df.join(broadcast(titles), "movie_id", "left")
    # Titles are joined last. Materialize so that hot key detection doesn't recompute the expensive upstream stages.
    materialized = materialize(df)
    return LookupJoin.salted(materialized, "movie_id")(materialized, titles, "left")


def movie_genres(movies: DataFrame) -> DataFrame:
    """Return one row per movie and distinct non-empty `genre`."""
    return movies.select("movie_id", explode(distinct_genres("genres")).alias("genre"))


def movie_votes(ratings: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate `n_ratings` and `rating_sum` by movie and any additional `group_cols`."""
    aggregates = count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")
    return ratings.groupBy("movie_id", *group_cols).agg(*aggregates)


def aggregate_votes_by_genre(
    votes: DataFrame, movies: DataFrame, *group_cols: str
) -> DataFrame:
    """Sum the output of `movie_votes` by genre. A rating counts once for each genre of its movie."""
    aggregates = F.sum("n_ratings").alias("n_ratings"), F.sum("rating_sum").alias(
        "rating_sum"
    )
    return (
        votes.join(movie_genres(movies), "movie_id")
        .groupBy(*group_cols, "genre")
        .agg(*aggregates)
    )


def mean_rating() -> Column:
    """Return the mean rating computed from `rating_sum` and `n_ratings`."""
    return (col("rating_sum") / col("n_ratings")).alias("mean_rating")


def _filter_by_min_votes(
    votes: DataFrame, movies: DataFrame, min_votes: int
) -> DataFrame:
    eligible = votes.filter(col("n_ratings") >= min_votes).join(movies, "movie_id")
    return eligible.select("movie_id", "title", "n_ratings", mean_rating())


def _top_rated_order() -> list[Column]:
    return [round_score("mean_rating").desc(), desc("n_ratings"), asc("movie_id")]


def rank_movies(
    votes: DataFrame, movies: DataFrame, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Rank catalog movies with at least `min_votes` ratings by descending mean rating, adding the rank as `pos`."""
    return with_position(
        _filter_by_min_votes(votes, movies, min_votes), _top_rated_order()
    )


def top_rated_movies(
    votes: DataFrame, movies: DataFrame, n: int = 10, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Return the top `n` rows of `rank_movies` without a full sort."""
    return top_rows(
        _filter_by_min_votes(votes, movies, min_votes), _top_rated_order(), n
    ).select("pos", *RANKING_COLUMNS)


def rank_genres_by_ratings(votes: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each genre's rating count and mean rating, ranked by descending count."""
    genres = aggregate_votes_by_genre(votes, movies).select(
        "genre", "n_ratings", mean_rating()
    )
    return with_position(genres, [desc("n_ratings"), "genre"])


def rank_genres_by_movies(movies: DataFrame, page_size: int = 12) -> DataFrame:
    """Rank genres by movie count. `on_page` flags those shown on the display page.

    Genre tokens are counted without normalization to expose empty, duplicate and misspelled values.
    """
    tokens = movies.select(explode(split_genres("genres")).alias("genre"))
    ranked = with_position(
        tokens.groupBy("genre").agg(count("*").alias("n_movies")),
        [desc("n_movies"), "genre"],
    )
    return ranked.withColumn("on_page", col("pos") <= page_size)


def build_movie_catalog(
    movies: DataFrame, links: DataFrame, votes: DataFrame
) -> DataFrame:
    """Return one row per movie with its parsed title, genres, external ids and rating statistics."""
    return (
        movies.join(links, "movie_id", "left")
        .join(votes, "movie_id", "left")
        .select(
            "movie_id",
            "title",
            display_title("title").alias("display_title"),
            release_year("title").alias("release_year"),
            distinct_genres("genres").alias("genre_list"),
            "imdb_id",
            "tmdb_id",
            coalesce("n_ratings", lit(0)).alias("n_ratings"),
            mean_rating(),
        )
    )


def find_catalog_issues(
    movies: DataFrame, raw_links: DataFrame, votes: DataFrame
) -> DataFrame:
    """Find inconsistencies between ratings, catalog and links, returning one row per movie and issue."""
    links = raw_links.filter(isnotnull("movie_id")).distinct()
    source_dfs = [
        votes.select("movie_id", "n_ratings"),
        movies.select("movie_id", lit(1).alias("entry")),
        links.select("movie_id", lit(1).alias("link")),
    ]
    per_movie = (
        union_all(source_dfs)
        .groupBy("movie_id")
        .agg(
            coalesce(F.sum("n_ratings"), lit(0)).alias("n_ratings"),
            (count("entry") > 0).alias("listed"),
            count("link").alias("n_links"),
        )
    )
    has_ratings = col("n_ratings") > 0
    in_catalog = col("listed")
    n_links = col("n_links")
    issues = {
        "rated_not_in_catalog": has_ratings & ~in_catalog,
        "never_rated": in_catalog & ~has_ratings,
        "no_link": in_catalog & (n_links == 0),
        "link_not_in_catalog": ~in_catalog & (n_links > 0),
        "conflicting_links": n_links > 1,
    }
    checks = per_movie.withColumns(issues).unpivot(
        ["movie_id", "n_ratings"], list(issues), "issue", "applies"
    )
    return checks.filter("applies").select("movie_id", "issue", "n_ratings")
