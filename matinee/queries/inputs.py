"""Input loaders shared across queries, with their SQL equivalents."""

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import cleaning
from matinee.operators.evaluation import Evaluation
from matinee.operators.splits import Splits, split_by_time
from matinee.sources.clean_tables import CleanSource, open_clean
from matinee.sources.scratch import scratch_folder


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new scratch directory."""
    return output_dir or scratch_folder(spark, "output")


def open_rating_source(spark: SparkSession, data_dir: str) -> CleanSource:
    """Open the cleaned ratings table, falling back to the raw table."""
    return open_clean(spark, data_dir, "ratings")[0]


def load_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid ratings without deduplicating, for queries unaffected by duplicate user-movie pairs."""
    return cleaning.filter_valid_ratings(open_rating_source(spark, data_dir).rows)


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned ratings lazily, for queries that scan them once."""
    return open_rating_source(spark, data_dir).clean()


def load_materialized_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned ratings, materialized for queries that scan them several times."""
    return open_rating_source(spark, data_dir).stored()


IS_VALID = "user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL AND rating BETWEEN 0.5 AND 5"
IS_LATEST = "row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) = 1"
CLEAN_CTE = f"clean AS (SELECT user_id, movie_id, rating, ts FROM ratings WHERE {IS_VALID} QUALIFY {IS_LATEST})"


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned movies."""
    return open_clean(spark, data_dir, "movies")[0].clean()


CATALOG_CTE = """catalog AS (
    SELECT movie_id, title, genres FROM movies WHERE movie_id IS NOT NULL AND regexp_matches(title, '[^ ]')
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title, genres NULLS LAST) = 1
), movie_genres AS (
    SELECT DISTINCT * FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM catalog) WHERE genre <> ''
)"""


def splits(spark: SparkSession, data_dir: str) -> Splits:
    """Split the cleaned ratings chronologically into train, validation and test sets (80/10/10)."""
    return split_by_time(load_materialized_ratings(spark, data_dir))


def evaluation(spark: SparkSession, data_dir: str) -> Evaluation:
    """Build an evaluation that holds out the latest 10% of the cleaned ratings and uses the rest as history."""
    temporal_splits = splits(spark, data_dir)
    return Evaluation(temporal_splits.history, temporal_splits.test)


SPLITS_CTE = f"""{CLEAN_CTE}, cuts AS (
    SELECT min(ts) FILTER (place * 10 >= n * 8) AS t80, min(ts) FILTER (place * 10 >= n * 9) AS t90
    FROM (SELECT ts, row_number() OVER (ORDER BY ts) AS place, count(*) OVER () AS n FROM clean)
), labelled AS (
    SELECT clean.*, CASE WHEN ts <= t80 THEN 'train' WHEN ts <= t90 THEN 'validation' ELSE 'test' END AS split_name
    FROM clean, cuts
),
history AS (SELECT * FROM labelled WHERE split_name <> 'test'),
test AS (SELECT * FROM labelled WHERE split_name = 'test'),
evaluable AS (SELECT user_id FROM history INTERSECT SELECT user_id FROM test)"""

# Predicted score for a user-movie pair. Requires the aliases `user_factors u` and `movie_factors m`.
SCORE_EXPR = "list_dot_product(u.features::DOUBLE[], m.features::DOUBLE[])"
UTC_DATE_EXPR = "CASE WHEN ts BETWEEN 0 AND 253402300799 THEN DATE '1970-01-01' + (ts // 86400)::INT END"

SERVED_CTE = """served AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY predicted_rating DESC, movie_id)::INT AS pos
    FROM (
        SELECT * FROM served_recs
        QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY predicted_rating DESC, title NULLS LAST) = 1
    )
)"""
