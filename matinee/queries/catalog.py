"""Queries on movies and genres."""

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import catalog
from matinee.operators.cleaning import clean_links
from matinee.queries import inputs
from matinee.queries.inputs import CATALOG_CTE, CLEAN_CTE
from matinee.sources.tables import read_table

RANKING_CTE = f"""{CLEAN_CTE}, {CATALOG_CTE},
votes AS (SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM clean GROUP BY movie_id),
ranking AS (
    SELECT movie_id, title, n_ratings, mean_rating,
        row_number() OVER (ORDER BY round(mean_rating, 9) DESC, n_ratings DESC, movie_id)::INT AS pos
    FROM catalog JOIN votes USING (movie_id) WHERE n_ratings >= 50
)"""


def _load_movie_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.movie_votes(inputs.ratings(spark, data_dir))


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated movies among those with at least 50 ratings."""
    return catalog.top_rated_movies(
        _load_movie_votes(spark, data_dir), inputs.movies(spark, data_dir)
    )


TOP_RATED_MOVIES_SQL = f"""
WITH {RANKING_CTE} SELECT pos, movie_id, title, n_ratings, mean_rating FROM ranking WHERE pos <= 10"""


def genre_movie_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres by movie count."""
    return catalog.rank_genres_by_movies(inputs.movies(spark, data_dir))


GENRE_MOVIE_COUNTS_SQL = f"""
WITH {CATALOG_CTE}
SELECT genre, count(*) AS n_movies, row_number() OVER (ORDER BY count(*) DESC, genre)::INT AS pos, pos <= 12 AS on_page
FROM (SELECT unnest(string_split(genres, '|')) AS genre FROM catalog) GROUP BY genre"""


def genre_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres by the total rating count of their movies."""
    return catalog.rank_genres_by_ratings(
        _load_movie_votes(spark, data_dir), inputs.movies(spark, data_dir)
    )


GENRE_RATING_COUNTS_SQL = f"""
WITH {CLEAN_CTE}, {CATALOG_CTE}
SELECT genre, count(*) AS n_ratings, avg(rating) AS mean_rating,
    row_number() OVER (ORDER BY count(*) DESC, genre)::INT AS pos
FROM clean JOIN movie_genres USING (movie_id) GROUP BY genre"""


def movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per movie with its release year, genres, external ids and rating statistics."""
    links = clean_links(read_table(spark, data_dir, "links"))
    return catalog.build_movie_catalog(
        inputs.movies(spark, data_dir), links, _load_movie_votes(spark, data_dir)
    )


MOVIE_CATALOG_SQL = f"""
WITH {RANKING_CTE}, first_links AS (
    SELECT * FROM links
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY imdb_id NULLS LAST, tmdb_id NULLS LAST) = 1
), genre_lists AS (SELECT movie_id, list(genre ORDER BY genre) AS names FROM movie_genres GROUP BY movie_id)
SELECT movie_id, title, string_split(title, ' (')[1] AS display_title,
    try_cast(regexp_extract(title, '[(]([0-9]{{4}})[)] *$', 1) AS INT) AS release_year,
    coalesce(names, []) AS genre_list, imdb_id, tmdb_id, coalesce(n_ratings, 0) AS n_ratings, mean_rating
FROM catalog
LEFT JOIN genre_lists USING (movie_id) LEFT JOIN first_links USING (movie_id) LEFT JOIN votes USING (movie_id)"""


def catalog_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies with integrity issues across the ratings, catalog and links tables."""
    links = read_table(spark, data_dir, "links")
    return catalog.find_catalog_issues(
        inputs.movies(spark, data_dir), links, _load_movie_votes(spark, data_dir)
    )


CATALOG_INTEGRITY_SQL = f"""
WITH {RANKING_CTE}, linked AS (
    SELECT movie_id, count(*) AS n FROM (SELECT DISTINCT * FROM links) WHERE movie_id IS NOT NULL GROUP BY movie_id
), issues AS (
    SELECT movie_id, 'rated_not_in_catalog' AS issue FROM votes ANTI JOIN catalog USING (movie_id)
    UNION ALL SELECT movie_id, 'never_rated' FROM catalog ANTI JOIN votes USING (movie_id)
    UNION ALL SELECT movie_id, 'no_link' FROM catalog ANTI JOIN linked USING (movie_id)
    UNION ALL SELECT movie_id, 'link_not_in_catalog' FROM linked ANTI JOIN catalog USING (movie_id)
    UNION ALL SELECT movie_id, 'conflicting_links' FROM linked WHERE n > 1
)
SELECT movie_id, issue, coalesce(n_ratings, 0) AS n_ratings FROM issues LEFT JOIN votes USING (movie_id)"""
