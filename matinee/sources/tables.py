"""Schemas and I/O for the service's Parquet tables. Table NAME is stored as the file or folder NAME.parquet."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from matinee.session import limit_partition_size, unless_set
from matinee.sources.files import (
    MissingInputError,
    escape_glob,
    require_paths,
    stored_bytes,
)
from matinee.sources.scratch import FREE_SHUFFLE_FILES

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint"
MOVIES_SCHEMA = "movie_id bigint, title string, genres string"
LINKS_SCHEMA = "movie_id bigint, imdb_id string, tmdb_id string"
CSV_LINES_SCHEMA = "file_name string, line_no bigint, line string"

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "ratings_clean": RATINGS_SCHEMA,
    "new_ratings": f"{RATINGS_SCHEMA}, received_at timestamp_ntz",
    "movies": MOVIES_SCHEMA,
    "movies_clean": MOVIES_SCHEMA,
    "links": LINKS_SCHEMA,
    "ratings_csv": CSV_LINES_SCHEMA,
    "movies_csv": CSV_LINES_SCHEMA,
    "links_csv": CSV_LINES_SCHEMA,
    "user_factors": "user_id bigint, features array<float>",
    "movie_factors": "movie_id bigint, features array<float>",
    "id_mapping": "side string, original_id bigint, n_ratings bigint, n_parts int, part int, model_id int",
    "served_recs": "user_id bigint, movie_id bigint, title string, predicted_rating float",
    "recommendations": "user_id bigint, movie_id bigint, title string, predicted_rating double",
    "lookup_requests": "request_id bigint, requested_at timestamp_ntz, route string, user_id bigint, max_rows int",
}

# Maps column names to their CSV header names, which tables converted by other tools still use.
HEADER_NAMES = {
    "user_id": "userId",
    "movie_id": "movieId",
    "ts": "timestamp",
    "imdb_id": "imdbId",
    "tmdb_id": "tmdbId",
}

FILES_PER_BATCH = 1000


def column_types(schema: str) -> dict[str, str]:
    """Parse one of the DDL schemas above into a mapping of column name to data type."""
    return dict(column.split() for column in schema.split(","))


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in `folder`."""
    return join(folder, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet files with a schema, widening numeric types and accepting CSV header names as aliases.

    A missing column raises an error. Otherwise Spark would fill it with nulls, and the cleaning step
    would silently drop every row.
    """
    source_columns = spark.read.parquet(path).columns
    types = column_types(schema)
    column_mapping = {
        name: name if name in source_columns else HEADER_NAMES.get(name)
        for name in types
    }
    missing = [name for name in types if column_mapping[name] not in source_columns]
    if missing:
        raise MissingInputError(
            f"missing input: no column {', '.join(missing)} in {path}"
        )
    read_schema = ", ".join(
        f"`{column_mapping[name]}` {dtype}" for name, dtype in types.items()
    )
    return spark.read.schema(read_schema).parquet(path).toDF(*types)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables, raising a single `MissingInputError` that lists any missing ones."""
    require_paths(spark, *(table_path(folder, name) for name in names))
    limit_partition_size(
        spark, sum(stored_bytes(spark, table_path(folder, name)) for name in names)
    )
    return [
        read_parquet(spark, table_path(folder, name), SCHEMAS[name]) for name in names
    ]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, raising `MissingInputError` if it doesn't exist."""
    return read_tables(spark, folder, name)[0]


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a table as a stream, picking up new files as they arrive."""
    require_paths(spark, table_path(folder, name))
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The streaming file source needs a glob pattern to accept a single file as well as a folder.
    return reader.parquet(table_path(escape_glob(folder), "{" + name + "}"))


def write_parquet(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` and read it back. Cleans up the query's shuffle files."""
    with unless_set(frame.sparkSession, FREE_SHUFFLE_FILES):
        frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_table(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the named table and read it back."""
    return write_parquet(frame, table_path(folder, name))
