"""Profile the columns of raw data before cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnan,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from matinee.frames import (
    group_by_all_combinations,
    repartition_for_aggregation,
    create_literal_df,
    union_all,
)
from matinee.functions.text import has_text
from matinee.sources import csv_records as csv

# Ordered from narrowest to widest. A column takes the widest type required by any of its values.
CSV_TYPES = ("int", "bigint", "double", "string")


def preview(df: DataFrame, n_rows: int = 10) -> DataFrame:
    """Return the first `n_rows` rows in storage order without scanning the full table."""
    return create_literal_df(
        df.sparkSession, (row.asDict() for row in df.take(n_rows)), df.schema
    )


def _is_missing(column_name: str, data_type: str) -> Column:
    if data_type == "string":
        return ~has_text(column_name)
    return (
        isnull(column_name) | isnan(column_name)
        if data_type in ("float", "double")
        else isnull(column_name)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type, missing count and distinct count, plus the table's duplicate row count."""

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("_copies"))), lit(0))

    n_rows = count_rows_where(lit(True))
    profiles = [
        struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            n_rows.alias("n_rows"),
            count_rows_where(_is_missing(name, data_type)).alias("n_missing"),
            count_distinct(when(~_is_missing(name, data_type), col(name))).alias(
                "n_distinct"
            ),
            (n_rows - count("*")).alias("n_repeated_rows"),
        )
        for name, data_type in df.dtypes
    ]
    distinct_rows = (
        repartition_for_aggregation(df, *df.columns)
        .groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
    )
    return distinct_rows.agg(array(*profiles).alias("profiles")).select(
        inline("profiles")
    )


def _narrowest_type(value: Column) -> Column:
    whole_number_type = (
        when(value.try_cast("int").isNotNull(), "int")
        .when(value.try_cast("bigint").isNotNull(), "bigint")
        .otherwise("double")
    )
    return (
        when(value.isNull(), "empty")
        .when(~csv.matches(value, csv.DECIMAL), "string")
        .when(value.contains("."), "double")
        .otherwise(whole_number_type)
    )


def infer_csv_types(lines: DataFrame, header: str) -> DataFrame:
    """Count each CSV column's values by type and infer the narrowest type that fits them all."""
    column_names = header.split(",")
    text = col("text")
    records = (
        lines.filter(csv.is_record_line())
        .select(csv.line_text().alias("text"))
        .filter(
            (text != header)
            & csv.matches(text, ",".join([csv.ANY_FIELD] * len(column_names)))
        )
    )
    value_types = (
        records.select(posexplode(csv.split_fields(text)).alias("place", "field"))
        .select(
            lit(column_names)[col("place")].alias("column_name"),
            csv.unquote(col("field")).alias("value"),
        )
        .select("column_name", _narrowest_type(col("value")).alias("kind"))
    )
    type_counts = group_by_all_combinations(value_types, column_name=column_names).agg(
        *(
            count_if(col("kind") == dtype).alias(f"n_{dtype}")
            for dtype in ("empty", *CSV_TYPES)
        )
    )
    widest_type = coalesce(
        *(when(col(f"n_{dtype}") > 0, dtype) for dtype in reversed(CSV_TYPES)),
        lit("string"),
    )
    return type_counts.withColumn("inferred_type", widest_type)


def union_table_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Union the per-table reports, adding a `table_name` column to identify each."""
    return union_all(
        report.select(lit(name).alias("table_name"), "*")
        for name, report in reports.items()
    )
