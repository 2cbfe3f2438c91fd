"""Quality checks on source data before ingestion."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import parsing, utc
from ledgerlake.operators import profiling
from ledgerlake.sources import events, extracts

# Exclusive upper bounds in seconds. Each lag is assigned to the first matching bucket.
LAG_BUCKETS = {"early": 0, "under_minute": 60, "under_hour": 3_600, "under_day": 86_400}


def infer_extract_schema(lines_df: DataFrame) -> DataFrame:
    """Infer column types from all lines of an archived CSV extract, with supporting statistics.

    Column names come from the first file's header. An extract without a header yields an empty report.
    """
    header = (
        lines_df.filter(F.col("line_no") == extracts.HEADER_LINE)
        .orderBy("file_name")
        .first()
    )
    column_names = next(csv.reader([header["line_text"]])) if header else []
    # Header names may be duplicated or contain arbitrary characters, so use positional names until the final step.
    fields_df = extracts.split_lines(
        lines_df, [f"field_{i}" for i in range(max(len(column_names), 1))]
    )
    name_expr = F.get(
        F.lit([name or None for name in column_names]).cast("array<string>"),
        F.col("column_no") - 1,
    )
    return (
        profiling.infer_types(fields_df)
        .filter(F.col("column_no") <= len(column_names))
        .withColumn("column_name", name_expr)
    )


def lag_report(messages_df: DataFrame) -> DataFrame:
    """Report the lag between event time and topic arrival time, by arrival date and lag bucket."""
    lag_seconds = utc.seconds_between(
        parsing.parse_timestamp(F.col("event.ts")), "arrived_at"
    )
    lag_bucket = F.when(F.isnull("lag"), "unknown")
    for name, upper_bound in LAG_BUCKETS.items():
        lag_bucket = lag_bucket.when(F.col("lag") < upper_bound, name)
    return (
        events.with_event(messages_df)
        .withColumn("lag", lag_seconds)
        .groupBy(
            utc.to_date("arrived_at").alias("arrival_day"),
            lag_bucket.otherwise("later").alias("lag_class"),
        )
        .agg(F.count("*").alias("message_count"), F.max("lag").alias("max_lag_seconds"))
    )


def partition_health(messages_df: DataFrame) -> DataFrame:
    """Report message counts and offset gaps per topic partition. Gaps indicate lost or compacted messages."""
    first_offset = F.min("msg_offset")
    last_offset = F.max("msg_offset")
    return messages_df.groupBy("msg_partition").agg(
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        F.count("*").alias("message_count"),
        (last_offset - first_offset + 1 - F.count("*")).alias("missing_offsets"),
        F.max("arrived_at").alias("last_arrival"),
    )
