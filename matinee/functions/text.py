"""Column expressions for titles, genres and display strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    call_function,
    coalesce,
    concat,
    floor,
    lit,
    regexp_extract,
    repeat,
    rpad,
    rtrim,
    sort_array,
    split,
    substring_index,
    trim,
)

FULL_STAR = "★"
EMPTY_STAR = "☆"


def has_text(text: Column | str) -> Column:
    """Check whether the text contains a non-space character. Never returns null."""
    return coalesce(trim(text) != "", lit(False))


def split_genres(genres: Column | str) -> Column:
    """Split a pipe-delimited genre string, leaving the values unchanged."""
    return split(genres, r"\|")


def distinct_genres(genres: Column | str) -> Column:
    """Return the sorted, distinct, non-empty genres, or an empty array if there are none."""
    genre_array = split_genres(coalesce(genres, lit("")))
    return sort_array(array_distinct(array_remove(genre_array, "")))


def display_title(title: Column | str) -> Column:
    """Truncate the title at the first " (", removing the year and any other trailing text."""
    return substring_index(title, " (", 1)


def release_year(title: Column | str) -> Column:
    """Extract the parenthesised year at the end of a title, or null if there is none."""
    return regexp_extract(rtrim(title), r"\(([0-9]{4})\)\z", 1).try_cast("int")


def format_stars(rating: Column | str, out_of: int = 5) -> Column:
    """Format a rating as one full star per whole point, padded with empty stars."""
    return rpad(repeat(lit(FULL_STAR), floor(rating).cast("int")), out_of, EMPTY_STAR)


def format_score(score: Column, decimals: int, out_of: int) -> Column:
    """Format a score, e.g. '4.50/10', using half-even rounding of the stored binary value."""
    formatted = call_function(
        "format_number", score.cast("double"), lit("0." + "0" * decimals)
    )
    return concat(formatted, lit(f"/{out_of}"))
