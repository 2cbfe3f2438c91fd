"""Data quality reports over a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake import rules, scratch
from ledgerlake.bank import SOURCE_TABLE_NAMES, BankTables, read_landed
from ledgerlake.operators.frames import union_with_label
from ledgerlake.plans import gold, silver
from ledgerlake.quality import audit, delivery, reconciliation
from ledgerlake.sources import parquet
from ledgerlake.sources.parquet import read_delivered


def _with_delivered_table_names(report_df: DataFrame) -> DataFrame:
    return report_df.replace(SOURCE_TABLE_NAMES, subset=["table_name"])


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the landed tables."""
    return _with_delivered_table_names(
        audit.profile_layer(read_landed(spark, data_dir))
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows rejected by each quality rule and the rows that reach silver."""
    return _with_delivered_table_names(audit.audit_layer(read_landed(spark, data_dir)))


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids whose rows have conflicting values."""
    return _with_delivered_table_names(
        audit.find_layer_conflicts(read_landed(spark, data_dir))
    )


def quarantine_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver transactions and quarantine rejected rows, with a rejection reason, for later repair."""
    silver_path = scratch.create_folder(spark, "silver")
    target = silver.table(spark, silver_path, "transactions")
    quarantine = silver.table(spark, silver_path, "transactions_quarantine")
    audit.load_with_quarantine(
        read_delivered(spark, data_dir, "tx_events"),
        rules.TRANSACTIONS,
        target,
        quarantine,
    )
    return quarantine.read()


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean transactions excluded from the marts because their account or client is missing."""
    return reconciliation.find_orphan_transactions(
        BankTables.from_landed(spark, data_dir)
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart and reconcile it against the daily silver transaction totals."""
    bank = BankTables.from_landed(spark, data_dir).materialized()
    path = f"{scratch.create_folder(spark, 'gold')}/daily_transactions"
    mart_df = parquet.replace_table(
        gold.daily_transactions(gold.day_totals(bank.facts)), path
    )
    return reconciliation.reconcile(bank, mart_df)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of both CSV extracts."""
    lines_by_table = {
        name: read_delivered(spark, data_dir, name)
        for name in ("client_csv", "account_csv")
    }
    return union_with_label(
        {
            name: delivery.infer_extract_schema(df)
            for name, df in lines_by_table.items()
        },
        "table_name",
    )


def delivery_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event delivery lag by topic arrival date."""
    return delivery.lag_report(read_delivered(spark, data_dir, "tx_messages"))


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness and freshness of each topic partition."""
    return delivery.partition_health(read_delivered(spark, data_dir, "tx_messages"))
