"""Read and write outputs for downstream consumers: CSV exports, JSON summaries and the RMSE file."""

import json
from datetime import UTC, datetime
from functools import partial
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matinee.session import run_concurrently
from matinee.sources.files import read_text, write_text

# Use RFC 4180 quoting and disable trimming so that every title round-trips unchanged.
CSV_DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
RMSE_FILE = "rmse.txt"


def write_csv(frame: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite the CSV export in the folder `path`. With `single_file`, the write runs as a single task."""
    (frame.coalesce(1) if single_file else frame).write.mode("overwrite").csv(
        path, **CSV_DIALECT
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read an export written by `write_csv`, failing on any record that doesn't match the schema."""
    return spark.read.csv(
        path, schema=schema, multiLine=True, mode="FAILFAST", **CSV_DIALECT
    )


def write_reports(
    spark: SparkSession, folder: str, reports: dict[str, DataFrame]
) -> None:
    """Export each report to NAME.csv. Row order is preserved when the part files are read in order."""
    run_concurrently(
        spark,
        *(
            partial(write_csv, df, join(folder, f"{name}.csv"))
            for name, df in reports.items()
        ),
    )


def write_json(spark: SparkSession, path: str, record: dict) -> None:
    """Write one record as JSON, overwriting any existing file."""
    write_text(spark, path, json.dumps(record, indent=2) + "\n")


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a JSON file written by `write_json`."""
    return json.loads(read_text(spark, path))


def write_run_summary(spark: SparkSession, folder: str, source: str, **results) -> None:
    """Write a run's completion time, source and results to `run_summary.json`."""
    record = {"finished_at": datetime.now(UTC).isoformat(), "source": source, **results}
    write_json(spark, join(folder, "run_summary.json"), record)


def write_rmse(spark: SparkSession, folder: str, rmse: float | None) -> None:
    """Write the RMSE to four decimal places for the release check, or an empty file if it is None."""
    write_text(spark, join(folder, RMSE_FILE), "" if rmse is None else f"{rmse:.4f}")


def read_rmse(spark: SparkSession, folder: str) -> float | None:
    """Return the RMSE stored in a folder, or None if it could not be computed."""
    text = read_text(spark, join(folder, RMSE_FILE)).strip()
    return float(text) if text else None
