"""Queries that ingest raw CSV files."""

from pyspark.sql import DataFrame, SparkSession

from matinee.operators.profiling import union_table_reports, infer_csv_types
from matinee.plans.prepare import prepare
from matinee.queries.inputs import resolve_output_dir
from matinee.sources.csv_records import LAYOUTS
from matinee.sources.deliveries import read_csv_lines, read_csv_records

FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'
DECIMAL_PATTERN = "-?[0-9]+([.][0-9]+)?"
TYPE_PREDICATES = {
    "string": "true",
    "double": f"regexp_full_match({{value}}, '{DECIMAL_PATTERN}')",
    "bigint": "regexp_full_match({value}, '-?[0-9]+') AND try_cast({value} AS BIGINT) IS NOT NULL",
}


def _fields_sql(table_name: str) -> str:
    """Build SQL that parses each CSV data line into a `field` array, with `fits` true if it matches the layout."""
    num_fields = len(LAYOUTS[table_name].types)
    pattern = ",".join([FIELD_PATTERN] * num_fields)
    extract_exprs = ", ".join(
        f"regexp_extract(text, '^{pattern}$', {i + 1})" for i in range(num_fields)
    )
    return f"""
        SELECT file_name, line_no, text, regexp_full_match(text, '{pattern}') AS fits,
            [nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '') FOR f IN [{extract_exprs}]] AS field
        FROM (SELECT *, regexp_replace(line, '\\r$', '') AS text FROM {table_name}_csv)
        WHERE line_no <> 1 AND text <> ''"""


def _records_sql(table_name: str) -> str:
    columns = [
        (column, dtype, f"field[{i}]")
        for i, (column, dtype) in enumerate(LAYOUTS[table_name].types.items(), 1)
    ]
    type_checks = " AND ".join(
        f"({value} IS NULL OR {TYPE_PREDICATES[dtype].format(value=value)})"
        for _, dtype, value in columns
    )
    cast_exprs = ", ".join(
        f"if(malformed, NULL, try_cast({value} AS {dtype})) AS {column}"
        for column, dtype, value in columns
    )
    return f"""
        SELECT file_name, line_no, {cast_exprs}, malformed
        FROM (SELECT *, NOT (fits AND {type_checks}) AS malformed FROM ({_fields_sql(table_name)}))"""


def read_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ratings CSV into typed rows, flagging malformed records."""
    return read_csv_records(spark, data_dir, "ratings").drop("bad_line")


READ_RATINGS_CSV_SQL = _records_sql("ratings")


def read_movies_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the movies CSV into typed rows, flagging malformed records."""
    return read_csv_records(spark, data_dir, "movies").drop("bad_line")


READ_MOVIES_CSV_SQL = _records_sql("movies")


def read_links_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the links CSV into typed rows, flagging malformed records. External IDs remain strings."""
    return read_csv_records(spark, data_dir, "links").drop("bad_line")


READ_LINKS_CSV_SQL = _records_sql("links")


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all its values, and count the values of each type."""
    reports = {
        f"{table_name}_csv": infer_csv_types(
            read_csv_lines(spark, data_dir, table_name), layout.header
        )
        for table_name, layout in LAYOUTS.items()
    }
    return union_table_reports(reports)


INFER_CSV_SCHEMA_SQL = " UNION ALL ".join(f"""
    SELECT '{table_name}_csv' AS table_name, column_name,
        count(*) FILTER (kind = 0) AS n_empty, count(*) FILTER (kind = 1) AS n_int,
        count(*) FILTER (kind = 2) AS n_bigint, count(*) FILTER (kind = 3) AS n_double,
        count(*) FILTER (kind = 4) AS n_string,
        coalesce(['int', 'bigint', 'double', 'string'][max(kind)], 'string') AS inferred_type
    FROM unnest(string_split('{layout.header}', ',')) WITH ORDINALITY AS header(column_name, place)
    LEFT JOIN (
        SELECT place, CASE
            WHEN value IS NULL THEN 0
            WHEN NOT regexp_full_match(value, '{DECIMAL_PATTERN}') THEN 4
            WHEN contains(value, '.') OR try_cast(value AS BIGINT) IS NULL THEN 3
            WHEN try_cast(value AS INT) IS NULL THEN 2
            ELSE 1 END AS kind
        FROM (
            SELECT unnest(field) AS value, generate_subscripts(field, 1) AS place
            FROM ({_fields_sql(table_name)}) WHERE fits AND text <> '{layout.header}'
        )
    ) USING (place)
    GROUP BY column_name""" for table_name, layout in LAYOUTS.items())


def prepare_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the ratings and movies CSV files to Parquet, and count the written and malformed records."""
    return prepare(spark, data_dir, resolve_output_dir(spark, output_dir))


PREPARE_DATA_SQL = " UNION ALL ".join(f"""
    SELECT '{table_name}' AS table_name, count(*) FILTER (NOT malformed) AS n_written,
        count(DISTINCT movie_id) AS n_movie_ids, count(*) FILTER (malformed) AS n_malformed
    FROM ({_records_sql(table_name)})""" for table_name in ("ratings", "movies"))
