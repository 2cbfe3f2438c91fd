"""Silver layer: validated, typed rows, deduplicated by id and stored in versioned tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import rules, scratch
from ledgerlake.functions import money, utc
from ledgerlake.operators import merge, profiling
from ledgerlake.operators.frames import checksum, union_with_label
from ledgerlake.operators.ranking import gather_first, keep_first, ascending_nulls_last
from ledgerlake.operators.skew import Transform
from ledgerlake.plans import bronze
from ledgerlake.session import run_concurrently
from ledgerlake.sources import layouts
from ledgerlake.sources.versioned import VersionedTable

LayerReader = Callable[[SparkSession, str], Mapping[str, DataFrame]]

log = logging.getLogger(__name__)

_DATE_COLUMNS = {"clients": "reg_date", "accounts": "open_date", "transactions": "ts"}
_EXTRACT_DATE = "last_extract_date"
_FULL_EXTRACT = "full_extract"
_ACCOUNT_VALUES = ("client_id", "acc_type", "balance", "open_date", "status")


def table(spark: SparkSession, silver_path: str, name: str) -> VersionedTable:
    """Return the versioned table ``name`` in the silver layer."""
    return VersionedTable(spark, f"{silver_path}/{name}")


def read_layer(spark: SparkSession, silver_path: str) -> dict[str, DataFrame]:
    """Read the latest version of each silver table, keyed by table name."""
    return {
        name: table(spark, silver_path, name).read() for name in rules.RULES_BY_TABLE
    }


def load_table(
    bronze_df: DataFrame, silver_path: str, name: str, extract_date: date | None = None
) -> VersionedTable:
    """Clean a full bronze table and write it as a new version of silver table ``name``, partitioned by id range.

    ``extract_date`` defaults to today and only applies to accounts once ``upsert_accounts`` has run.
    """
    spark = bronze_df.sparkSession
    table_rules = rules.RULES_BY_TABLE[name]
    target = table(spark, silver_path, name)
    layout = layouts.by_id_range(spark, table_rules.key)
    if (previous_checksum := target.progress(_FULL_EXTRACT)) is None:
        # Rows with the same id go to the same file, so deduplication can reuse the write shuffle.
        deduplicate = partial(
            gather_first,
            keys=[table_rules.key],
            order=table_rules.preference(bronze_df),
        )
        target.overwrite(
            table_rules.valid_rows(bronze_df), layout=layout, gather=deduplicate
        )
        return target
    clean_df = scratch.materialize(table_rules.clean(bronze_df))
    progress = {_FULL_EXTRACT: checksum(clean_df)}
    if progress[_FULL_EXTRACT] == previous_checksum:
        # Reloading the same extract is a no-op, regardless of the load date.
        return target
    extract_df = clean_df.withColumn(_EXTRACT_DATE, F.lit(extract_date or utc.today()))
    newer_df = target.read().filter(
        F.col(_EXTRACT_DATE) > F.lit(extract_date or utc.today())
    )
    clean_df = extract_df.join(newer_df, table_rules.key, "left_anti").unionByName(
        newer_df
    )
    target.overwrite(clean_df, layout=layout, progress=progress)
    return target


def load_layer(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    reader: LayerReader = bronze.read_layer,
    extract_date: date | None = None,
) -> DataFrame:
    """Load the three tables concurrently, log their schemas and report the stored row counts.

    ``reader`` reads the bronze tables from ``bronze_path``.
    """
    bronze_tables = reader(spark, bronze_path)

    def load(name: str) -> DataFrame:
        target = load_table(bronze_tables[name], silver_path, name, extract_date)
        version = target.version()
        log.info(
            "Stored version %d of %s as %s",
            version.number,
            target.path,
            version.schema.simpleString(),
        )
        counts_df = target.read(version.number).agg(
            F.count("*").alias("silver_rows"),
            F.count_if(F.isnull(_DATE_COLUMNS[name])).alias("null_date_rows"),
        )
        bronze_count = (
            bronze_tables[name].agg(F.count("*")).scalar().alias("bronze_rows")
        )
        return counts_df.select(
            bronze_count, "*", F.lit(version.number).cast("long").alias("version_no")
        )

    return union_with_label(
        run_concurrently(spark, {name: partial(load, name) for name in bronze_tables}),
        "table_name",
    )


def describe_layer(spark: SparkSession, silver_path: str) -> DataFrame:
    """List the column names and types of the stored silver tables."""
    return union_with_label(
        {
            name: profiling.columns(df)
            for name, df in read_layer(spark, silver_path).items()
        },
        "table_name",
    )


def columns_by_version(target: VersionedTable) -> DataFrame:
    """List the column names, types and non-null counts for each version of a table."""
    return target.across_versions(profiling.filled_counts)


def status_totals_by_version(transactions: VersionedTable) -> DataFrame:
    """Compute transaction count and total amount by status for each version, to show what each load changed."""
    aggregations = [
        F.count("*").alias("row_count"),
        money.total("amount").alias("total_amount"),
    ]
    return transactions.across_versions(
        lambda df: df.groupBy("status").agg(*aggregations)
    )


def _merge_by_precedence(
    target: VersionedTable, source_df: DataFrame, key: str, order_by: list[Column]
) -> merge.MergeResult:
    """Upsert ``source_df`` into ``target``, reading only the affected id-range partitions."""
    source_df = scratch.materialize(source_df)
    target_df = target.read(parts=target.parts_of(source_df))
    return merge.apply_changes(
        target, merge.upsert_by_preference(target_df, source_df, key, order_by), [key]
    )


def merge_transactions(
    target: VersionedTable, events_df: DataFrame
) -> merge.MergeResult:
    """Merge newly landed events. The result matches a full rebuild, even with late-arriving events."""
    source_df = rules.TRANSACTIONS.clean(events_df)
    return _merge_by_precedence(
        target, source_df, "tx_id", rules.TRANSACTIONS.preference(source_df)
    )


def latest_account_rows(updates_df: DataFrame) -> DataFrame:
    """Return the latest valid row for each account by extract date."""
    order_by = [F.desc("extract_date"), *ascending_nulls_last(_ACCOUNT_VALUES)]
    return keep_first(rules.ACCOUNTS.valid_rows(updates_df), ["account_id"], order_by)


def update_active_accounts(
    target: VersionedTable, source_df: DataFrame
) -> merge.MergeResult:
    """Update the balance and status of active accounts from ``source_df``, which must have one row per account."""
    assignments = {name: F.col(f"source.{name}") for name in ("balance", "status")}
    has_changed = ~F.struct(*assignments).eqNullSafe(F.struct(*assignments.values()))
    condition = (F.col("status") == "active") & has_changed
    source_df = scratch.materialize(source_df)
    target_df = target.read(parts=target.parts_of(source_df))
    changes = merge.merge_update(
        target_df, source_df, ["account_id"], condition, assignments
    )
    return merge.apply_changes(target, changes, ["account_id"])


def upsert_accounts(target: VersionedTable, updates_df: DataFrame) -> merge.MergeResult:
    """Upsert accounts from dated extracts, which may arrive out of order.

    Each row stores its ``last_extract_date`` so that a late extract never overwrites newer data. The
    first call adds that column and records the checksum of the previously loaded full extract.
    """
    if _EXTRACT_DATE not in target.version().schema.names:
        target.add_column(
            _EXTRACT_DATE, "date", {_FULL_EXTRACT: checksum(target.read())}
        )
    latest_df = latest_account_rows(updates_df).withColumnRenamed(
        "extract_date", _EXTRACT_DATE
    )
    order_by = [
        F.desc_nulls_last(_EXTRACT_DATE),
        *ascending_nulls_last(_ACCOUNT_VALUES),
    ]
    return _merge_by_precedence(target, latest_df, "account_id", order_by)


def replay_account_updates(
    source: VersionedTable, target: VersionedTable, row_filter: Transform
) -> None:
    """Upsert into ``target`` the ``source`` rows that came from dated extracts and pass ``row_filter``."""
    if _EXTRACT_DATE in source.version().schema.names:
        updates_df = row_filter(
            source.read().filter(F.isnotnull(_EXTRACT_DATE))
        ).withColumnRenamed(_EXTRACT_DATE, "extract_date")
        upsert_accounts(
            target,
            updates_df.withColumn("open_date", F.col("open_date").cast("string")),
        )
