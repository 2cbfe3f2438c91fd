"""Table profiling: row counts, schemas, previews and column statistics."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import parsing
from ledgerlake.operators.frames import create_report_frame, union_with_label


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    return union_with_label(
        {name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()},
        "table_name",
    )


def columns(rows: DataFrame) -> DataFrame:
    """Return the position, name and data type of each column."""
    column_info = [
        (position, *column) for position, column in enumerate(rows.dtypes, start=1)
    ]
    return create_report_frame(
        rows.sparkSession,
        column_info,
        "column_no int, column_name string, data_type string",
    )


def preview(rows: DataFrame, limit: int, order: Sequence[Column] = ()) -> DataFrame:
    """Return the first ``limit`` rows by ``order``, prepending ``row_no`` and the total count ``table_rows``.

    Without ``order``, the selection of rows is arbitrary.
    """
    preview_df = (rows.orderBy(*order) if order else rows).limit(limit)
    row_no = F.row_number().over(Window.orderBy(*order, *rows.columns)).alias("row_no")
    return preview_df.select(
        row_no, F.lit(rows.count()).cast("long").alias("table_rows"), "*"
    )


def preview_to_json(preview_df: DataFrame) -> DataFrame:
    """Serialise each preview row as a JSON object, so that tables with different schemas can be unioned."""
    json_options = {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    row_struct = F.struct(*preview_df.drop("row_no", "table_rows").columns)
    return preview_df.select(
        "row_no", "table_rows", F.to_json(row_struct, json_options).alias("row_json")
    )


def aggregate_per_column(
    rows: DataFrame, build_aggs: Callable[[Column, str], Mapping[str, Column]]
) -> DataFrame:
    """Like ``columns``, but add the aggregates from ``build_aggs(column, dtype)``, computed in a single scan."""
    column_stats = [
        F.struct(
            F.lit(position).alias("column_no"),
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            *[
                expr.alias(metric)
                for metric, expr in build_aggs(F.col(name), dtype).items()
            ],
        )
        for position, (name, dtype) in enumerate(rows.dtypes, start=1)
    ]
    return rows.agg(F.array(*column_stats).alias("entries")).select(F.inline("entries"))


def filled_counts(rows: DataFrame) -> DataFrame:
    """Count the non-null values in each column."""
    return aggregate_per_column(
        rows, lambda column, _: {"filled_rows": F.count(column)}
    )


def profile(rows: DataFrame) -> DataFrame:
    """Compute null and exact distinct counts per column, plus blank count and maximum length for strings.

    Pass a materialized table. Each column is scanned separately, which is cheaper than expanding every row once
    per distinct aggregate.
    """

    def profile_column(name: str, is_string: bool) -> DataFrame:
        value = F.col("value")

        def count_where(condition: Column) -> Column:
            return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

        blank_count, max_length = (
            (count_where(F.trim(value) == ""), F.max(F.length(value)))
            if is_string
            else (None, None)
        )
        value_counts_df = rows.groupBy(F.col(name).alias("value")).count()
        return value_counts_df.agg(
            count_where(F.lit(True)).alias("row_count"),
            count_where(value.isNull()).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.lit(blank_count).cast("long").alias("blank_count"),
            F.lit(max_length).cast("int").alias("max_length"),
        )

    return union_with_label(
        {name: profile_column(name, dtype == "string") for name, dtype in rows.dtypes},
        "column_name",
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each string column, and count parseable values per type."""

    def count_parseable(column: Column, _: str) -> dict[str, Column]:
        return {
            "filled_count": F.count(column),
            "whole_count": F.count(parsing.parse_long(column)),
            "number_count": F.count(parsing.parse_double(column)),
            "date_count": F.count(parsing.parse_date(column, padding=" ")),
        }

    non_null_count = F.col("filled_count")
    inferred_type = (
        F.when(non_null_count == 0, "string")
        .when(F.col("whole_count") == non_null_count, "bigint")
        .when(F.col("number_count") == non_null_count, "double")
        .when(F.col("date_count") == non_null_count, "date")
        .otherwise("string")
    )
    return (
        aggregate_per_column(df, count_parseable)
        .drop("data_type")
        .withColumn("inferred_type", inferred_type)
    )
