"""The bronze layer: raw source data, including invalid and duplicate records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import rules, schemas
from ledgerlake.functions import parsing, utc
from ledgerlake.operators.frames import join_null_safe, union_with_label
from ledgerlake.session import run_concurrently, shuffle_partitions
from ledgerlake.sources import extracts, parquet
from ledgerlake.sources.topics import Topic
from ledgerlake.sources.versioned import Version, VersionedTable
from ledgerlake.streaming.ingest import EventTable

EXTRACT_SCHEMAS = {"clients": schemas.CLIENT, "accounts": schemas.ACCOUNT}

# Bounds on the target rows per file in a date partition; the maximum is about 100 MB of Parquet.
MIN_FILE_ROWS, MAX_FILE_ROWS = 100_000, 5_000_000


def load_extract(
    spark: SparkSession, landing: str, bronze: str, table: str
) -> DataFrame:
    """Overwrite a bronze table with the CSV files in ``landing/table`` and return the written table."""
    df = extracts.read_extract(spark, f"{landing}/{table}", EXTRACT_SCHEMAS[table])
    return parquet.replace_table(df, f"{bronze}/{table}")


def transactions_table(spark: SparkSession, bronze: str) -> EventTable:
    """Return the bronze table that the transactions topic is ingested into."""
    return EventTable(spark, f"{bronze}/transactions")


def load_layer(
    spark: SparkSession, landing: str, topic: Topic, bronze: str
) -> DataFrame:
    """Overwrite both extract tables, append new topic messages, and return row and null ID counts per table."""
    jobs = {
        table: partial(load_extract, spark, landing, bronze, table)
        for table in EXTRACT_SCHEMAS
    }
    jobs["transactions"] = partial(
        transactions_table(spark, bronze).ingest, topic.stream(spark)
    )
    run_concurrently(spark, jobs)
    counts = {
        table: df.agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(rules.RULES_BY_TABLE[table].key)).alias("null_id_rows"),
        )
        for table, df in read_layer(spark, bronze).items()
    }
    return union_with_label(counts, "table_name")


def read_table(spark: SparkSession, bronze: str, table: str) -> DataFrame:
    """Read a bronze table by name."""
    if table in EXTRACT_SCHEMAS:
        return parquet.read_table(spark, f"{bronze}/{table}", EXTRACT_SCHEMAS[table])
    return transactions_table(spark, bronze).read()


def read_layer(spark: SparkSession, bronze: str) -> dict[str, DataFrame]:
    """Read all three bronze tables, keyed by name."""
    return {table: read_table(spark, bronze, table) for table in rules.RULES_BY_TABLE}


def compact_by_day(
    events: DataFrame, target: VersionedTable, min_file_rows: int = MIN_FILE_ROWS
) -> Version:
    """Compact ``events`` into large files partitioned by event date. The input must expose file ``_metadata``.

    The file count scales with partition size, so high-volume days are written in parallel. The new version is
    committed only if its row count matches the input, and existing files are not modified.
    """
    total_rows = events.count()
    event_date = utc.to_date(parsing.parse_timestamp(F.col("ts"))).alias("dt")
    rows_per_file = max(
        min_file_rows,
        min(MAX_FILE_ROWS, total_rows // shuffle_partitions(events.sparkSession)),
    )
    sample_df = events.select("ts").sample(min_file_rows / rows_per_file, seed=0)
    # Safe to broadcast: at most one row per date, regardless of event volume.
    files_per_day = F.broadcast(
        sample_df.groupBy(event_date).agg(
            F.ceil(F.count("*") / min_file_rows).alias("_files")
        )
    )
    # File name and row index distinguish even exact duplicates and are deterministic across task retries.
    dated_df = events.select(
        "*",
        event_date,
        F.xxhash64("_metadata.file_name", "_metadata.row_index").alias("_place"),
    )
    joined_df = join_null_safe(
        dated_df.drop("_metadata"), files_per_day, ["dt"], "left"
    ).fillna(1, ["_files"])
    partitioned_df = joined_df.repartition("dt", F.pmod("_place", "_files")).drop(
        "_place", "_files"
    )
    return target.overwrite(
        partitioned_df, partition_by=["dt"], expected_rows=total_rows
    )


def compute_partition_stats(compacted_df: DataFrame) -> DataFrame:
    """Count rows, distinct transaction IDs and data files per date partition of a compacted table."""
    files_df = compacted_df.select("dt", F.input_file_name().alias("file"))
    file_counts = files_df.groupBy("dt").agg(
        F.count_distinct("file").alias("file_count")
    )
    row_counts = compacted_df.groupBy("dt").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("tx_id").alias("distinct_tx_ids"),
    )
    return join_null_safe(row_counts, file_counts, ["dt"])
