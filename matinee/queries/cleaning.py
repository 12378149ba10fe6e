"""Queries that profile, clean and maintain the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import activity, cleaning, profiling, pruning
from matinee.plans.explore import RAW_TABLES, describe_inputs
from matinee.plans.merge import merge_delivery
from matinee.queries import inputs
from matinee.queries.inputs import (
    CATALOG_CTE,
    CLEAN_CTE,
    IS_LATEST,
    IS_VALID,
    resolve_output_dir,
)
from matinee.sources.clean_tables import write_clean
from matinee.sources.csv_records import LAYOUTS
from matinee.sources.deliveries import read_raw_tables
from matinee.sources.exports import write_reports
from matinee.sources.tables import read_table, read_tables, write_table


def profile_raw_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each raw column's type, missing count and distinct count, and write a preview of each table."""
    tables = read_raw_tables(spark, data_dir, *RAW_TABLES)
    write_reports(
        spark, resolve_output_dir(spark, output_dir), describe_inputs(spark, tables)
    )
    return profiling.union_table_reports(
        {name: profiling.profile_columns(table) for name, table in tables.items()}
    )


IS_PRESENT = {
    "bigint": "{} IS NOT NULL",
    "double": "NOT isnan({})",
    "string": "regexp_matches({}, '[^ ]')",
}
PROFILE_RAW_TABLES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type, count(*) AS n_rows,
        count(*) - count(*) FILTER ({IS_PRESENT[data_type].format(column)}) AS n_missing,
        count(DISTINCT {column}) FILTER ({IS_PRESENT[data_type].format(column)}) AS n_distinct,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_repeated_rows
    FROM {table}"""
    for table in RAW_TABLES
    for column, data_type in LAYOUTS[table].types.items()
)


def clean_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the latest valid rating for each user-movie pair."""
    return write_clean(
        spark,
        resolve_output_dir(spark, output_dir),
        ratings=read_table(spark, data_dir, "ratings"),
    )[0]


CLEAN_RATINGS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"


def clean_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the movies with non-blank titles, deduplicated by id."""
    return write_clean(
        spark,
        resolve_output_dir(spark, output_dir),
        movies=read_table(spark, data_dir, "movies"),
    )[0]


CLEAN_MOVIES_SQL = f"WITH {CATALOG_CTE} SELECT * FROM catalog"


def clean_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw ratings and movies that cleaning retains or drops, broken down by reason."""
    return cleaning.audit_cleaning(*read_tables(spark, data_dir, "ratings", "movies"))


CLEAN_AUDIT_SQL = f"""
WITH {CLEAN_CTE}, {CATALOG_CTE}, r AS (
    SELECT count(*) AS n, count(*) FILTER ({IS_VALID}) AS n_valid, (SELECT count(*) FROM clean) AS n_kept,
        count(*) FILTER (user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR ts IS NULL) AS n_null
    FROM ratings
), m AS (
    SELECT count(*) AS n, count(movie_id) FILTER (regexp_matches(title, '[^ ]')) AS n_valid,
        (SELECT count(*) FROM catalog) AS n_kept, count(*) - count(movie_id) AS n_null
    FROM movies
)
SELECT table_name, unnest(outcomes) AS outcome,
    unnest([n_null, n - n_null - n_valid, n_valid - n_kept, n_kept]) AS n_rows, n AS n_before
FROM (
    SELECT 'ratings' AS table_name, ['null_field', 'out_of_range', 'duplicate', 'kept'] AS outcomes, * FROM r
    UNION ALL SELECT 'movies', ['null_id', 'blank_title', 'duplicate', 'kept'], * FROM m
)"""


def cast_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the clean ratings to MLlib's types and flag ids that overflow 32 bits."""
    return cleaning.cast_interactions(inputs.ratings(spark, data_dir))


CAST_INTERACTIONS_SQL = f"""
WITH {CLEAN_CTE}
SELECT *, user_id IS NULL OR movie_id IS NULL AS id_overflow
FROM (
    SELECT try_cast(user_id AS INT) AS user_id, try_cast(movie_id AS INT) AS movie_id, rating::FLOAT AS rating, ts
    FROM clean
)"""


def index_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return an order-preserving mapping from user and movie ids to dense 32-bit ids."""
    valid_ratings = inputs.load_valid_ratings(spark, data_dir)
    return write_table(
        activity.dense_ids(valid_ratings),
        resolve_output_dir(spark, output_dir),
        "dense_ids",
    )


INDEX_IDS_SQL = f"""
WITH {CLEAN_CTE}
SELECT *, (row_number() OVER (PARTITION BY side ORDER BY original_id) - 1)::INT AS dense_id
FROM (SELECT 'user' AS side, user_id AS original_id FROM clean UNION SELECT 'movie', movie_id FROM clean)"""


def prune_rare_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-core: the largest subset of clean ratings with at least five per user and per movie."""
    return pruning.prune_rare(inputs.load_materialized_ratings(spark, data_dir))


PRUNE_RARE_CORE_SQL = f"""
WITH RECURSIVE {CLEAN_CTE}, passes AS (
    SELECT *, false AS settled FROM clean
    UNION ALL
    SELECT user_id, movie_id, rating, ts, bool_and(frequent) OVER ()
    FROM (
        SELECT *, least(count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY movie_id)) >= 5 AS frequent
        FROM passes WHERE NOT settled
    )
    QUALIFY frequent
)
SELECT user_id, movie_id, rating, ts FROM passes WHERE settled"""


def merge_new_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the new ratings into the stored clean table, and return it with each row's outcome."""
    return merge_delivery(spark, data_dir, resolve_output_dir(spark, output_dir))


MERGE_NEW_RATINGS_SQL = f"""
WITH {CLEAN_CTE}, merged AS (
    SELECT * FROM (SELECT * FROM ratings UNION ALL SELECT user_id, movie_id, rating, ts FROM new_ratings)
    WHERE {IS_VALID} QUALIFY {IS_LATEST}
)
SELECT merged.*, CASE
    WHEN clean.ts IS NULL THEN 'inserted'
    WHEN clean.ts = merged.ts AND clean.rating = merged.rating THEN 'unchanged'
    ELSE 'updated' END AS outcome
FROM merged LEFT JOIN clean USING (user_id, movie_id)"""
