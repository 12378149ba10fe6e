"""Parse CSV lines into typed records.

Spark's CSV reader tolerates stray quotes, accepts 'NaN' and padded numbers, and doesn't report
line numbers. Deliveries are therefore read as numbered lines and validated against a strict
regex, so that each line is either parsed or can be reported back to the data provider.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    isnull,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

from matinee.sources.tables import (
    LINKS_SCHEMA,
    MOVIES_SCHEMA,
    RATINGS_SCHEMA,
    column_types,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
ANY_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
INTEGER = r"-?[0-9]++"
DECIMAL = rf"{INTEGER}(?:\.[0-9]++)?"
FIELD_PATTERNS = {
    "string": ANY_FIELD,
    "bigint": f'(?:{INTEGER}|"(?:{INTEGER})?"|)',
    "double": f'(?:{DECIMAL}|"(?:{DECIMAL})?"|)',
}


@dataclass(frozen=True)
class CsvLayout:
    """The header of an input CSV file and the schema of its target table."""

    header: str
    schema: str

    @property
    def types(self) -> dict[str, str]:
        """Mapping of column name to data type, in field order."""
        return column_types(self.schema)


LAYOUTS = {
    "ratings": CsvLayout("userId,movieId,rating,timestamp", RATINGS_SCHEMA),
    "movies": CsvLayout("movieId,title,genres", MOVIES_SCHEMA),
    "links": CsvLayout("movieId,imdbId,tmdbId", LINKS_SCHEMA),
}


def matches(text: Column, pattern: str) -> Column:
    """Return true if the entire text matches the pattern."""
    return text.rlike(rf"\A{pattern}\z")


def line_text() -> Column:
    """Return the `line` column without the trailing carriage return of a CRLF line ending."""
    line = col("line")
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def is_record_line() -> Column:
    """Return a predicate that excludes headers and empty lines."""
    return (col("line_no") != 1) & ~col("line").isin("", "\r")


def split_fields(text: Column) -> Column:
    """Split a well-formed line into fields, preserving their quotes."""
    quoted_fields = regexp_extract_all(concat(lit(","), text), lit(f",({ANY_FIELD})"))
    return when(text.contains('"'), quoted_fields).otherwise(split(text, ","))


def _is_empty(field: Column) -> Column:
    return field.isin("", '""')


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. Empty fields, quoted or not, become null."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(_is_empty(field), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def parse_lines(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse each record into `file_name`, `line_no`, the typed columns, `malformed` and `bad_line`.

    For a malformed line, the typed columns are null and `bad_line` holds the raw text.
    """
    text = col("text")
    pattern = ",".join(FIELD_PATTERNS[dtype] for dtype in layout.types.values())
    split_df = (
        lines_df.filter(is_record_line())
        .withColumn("text", line_text())
        .withColumn("fields", when(matches(text, pattern), split_fields(text)))
    )
    fields = {name: unquote(col("fields")[i]) for i, name in enumerate(layout.types)}
    typed_df = split_df.withColumns(
        {name: fields[name].try_cast(dtype) for name, dtype in layout.types.items()}
    )

    # The regex accepts any number of digits, so a failed cast indicates bigint overflow.
    is_malformed = isnull("fields")
    for i, (name, dtype) in enumerate(layout.types.items()):
        if dtype == "bigint":
            is_malformed |= isnull(name) & ~_is_empty(col("fields")[i])
    return typed_df.withColumn("malformed", is_malformed).select(
        "file_name",
        "line_no",
        *(when(~col("malformed"), col(name)).alias(name) for name in layout.types),
        "malformed",
        when(col("malformed"), text).alias("bad_line"),
    )


def get_well_formed_records(parsed_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Return the typed columns of the well-formed records."""
    return parsed_df.filter(~col("malformed")).select(*layout.types)


def get_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines with their file name and line number."""
    return parsed_df.filter("malformed").select(
        "file_name", "line_no", col("bad_line").alias("line")
    )
