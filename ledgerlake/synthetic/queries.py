"""Load-test data sized to match a directory of source tables. Each run writes to its own scratch directory."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import rules, scratch
from ledgerlake.bank import BankTables
from ledgerlake.operators.frames import union_with_label
from ledgerlake.plans import bronze
from ledgerlake.session import run_concurrently
from ledgerlake.sources import events, extracts, parquet
from ledgerlake.sources.parquet import read_delivered
from ledgerlake.sources.topics import FolderTopic
from ledgerlake.synthetic import defects, generators, workload

SEED = 42
AS_OF = datetime(2024, 4, 1)
AS_OF_DAY = AS_OF.date()


def _round_trip_extract(df: DataFrame, table: str) -> DataFrame:
    path = f"{scratch.create_folder(df.sparkSession, 'landing')}/{table}"
    extracts.write_extract(df, path)
    return extracts.read_extract(df.sparkSession, path, df.schema)


def generate_clients(
    spark: SparkSession, data_dir: str, seed: int = SEED, as_of: date = AS_OF_DAY
) -> DataFrame:
    """Write a clean client extract with the same row count as the source extract."""
    count = read_delivered(spark, data_dir, "client_extract").count()
    return _round_trip_extract(generators.clients(spark, count, seed, as_of), "clients")


def generate_accounts(
    spark: SparkSession, data_dir: str, seed: int = SEED, as_of: date = AS_OF_DAY
) -> DataFrame:
    """Write a clean account extract for the source clients."""
    clients_df = read_delivered(spark, data_dir, "client_extract")
    return _round_trip_extract(generators.accounts(clients_df, seed, as_of), "accounts")


def generate_transactions(
    spark: SparkSession, data_dir: str, seed: int = SEED, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish one day of clean events for the source accounts to a topic, matching the source event count."""
    count = read_delivered(spark, data_dir, "tx_events").count()
    events_df = generators.transactions(
        read_delivered(spark, data_dir, "account_extract"), count, seed, as_of
    )
    topic = FolderTopic(f"{scratch.create_folder(spark, 'topics')}/transactions")
    topic.publish(events.encode_events(events_df))
    return events_df


def generate_landing(
    spark: SparkSession, data_dir: str, seed: int = SEED, as_of: date = AS_OF_DAY
) -> DataFrame:
    """Generate related dirty extracts and events, load them into bronze, and count rows by defect type."""
    scratch_dir = scratch.create_folder(spark, "generated")
    landing_dir = f"{scratch_dir}/landing"
    topic = FolderTopic(f"{scratch_dir}/topic")
    bronze_dir = f"{scratch_dir}/bronze"
    client_count, event_count = (
        read_delivered(spark, data_dir, name).count()
        for name in ("client_extract", "tx_events")
    )
    generated_tables = workload.deliver(
        spark, landing_dir, topic, client_count, event_count, seed, as_of
    )
    bronze.load_layer(spark, landing_dir, topic, bronze_dir)
    return workload.defect_report(
        generated_tables, bronze.read_layer(spark, bronze_dir)
    )


def inject_defects(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    rate: float = defects.DEFECT_RATE,
) -> DataFrame:
    """Inject defects into a fraction of the clean transactions, recording the defect applied to each row."""
    transactions_df = BankTables.from_landed(spark, data_dir).transactions
    return defects.inject_defects(
        transactions_df, "tx_id", defects.DEFECTS["transactions"], seed, rate
    )


def inject_duplicates(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    rate: float = defects.DUPLICATE_RATE,
) -> DataFrame:
    """Write the clean tables with injected duplicates, and return the row count per table and id."""
    bank = BankTables.from_landed(spark, data_dir)
    scratch_dir = scratch.create_folder(spark, "enlarged")

    def duplicate_and_count(table: str) -> DataFrame:
        key = rules.RULES_BY_TABLE[table].key
        duplicated_df = defects.inject_duplicates(
            bank.table(table), key, seed, rate, exact=table != "transactions"
        )
        stored_df = parquet.replace_table(duplicated_df, f"{scratch_dir}/{table}")
        return stored_df.groupBy(F.col(key).alias("key_id")).agg(
            F.count("*").cast("int").alias("copies")
        )

    return union_with_label(
        run_concurrently(
            spark,
            {
                table: partial(duplicate_and_count, table)
                for table in rules.RULES_BY_TABLE
            },
        ),
        "table_name",
    )
