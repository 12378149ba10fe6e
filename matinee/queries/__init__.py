"""Named queries. Each takes a SparkSession and a directory of raw tables and returns a DataFrame.

Queries that run a job also accept `output_dir`. If it is omitted, output goes to scratch storage and
is kept for the lifetime of the application. Each NAME_SQL constant is the DuckDB SQL equivalent of
the query NAME over the same tables; the tests compare their results.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

TOPICS = (
    "ingestion",
    "cleaning",
    "statistics",
    "catalog",
    "splitting",
    "scoring",
    "recommending",
    "evaluation",
    "streams",
)


def get_queries_by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name, in topic order."""
    modules = (import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
