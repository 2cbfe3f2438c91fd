"""Standalone runs of the batch stages over a directory of source tables.

Each run writes its tables to its own scratch directory and returns the stored result.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas, scratch
from ledgerlake.bank import SOURCE_TABLE_NAMES, BankTables, read_landed
from ledgerlake.operators import merge, profiling, scd2
from ledgerlake.operators.frames import create_report_frame, union_with_label
from ledgerlake.plans import (
    bronze,
    erasure,
    gold,
    history,
    incremental,
    serving,
    silver,
)
from ledgerlake.plans.history import ClientHistory
from ledgerlake.plans.orphans import OrphanTransactionTable
from ledgerlake.plans.pipeline import Pipeline
from ledgerlake.quality import reconciliation
from ledgerlake.rules import CLIENT_HISTORY
from ledgerlake.session import run_concurrently
from ledgerlake.sources import events, extracts, files, layouts, parquet
from ledgerlake.sources.catalog import Namespace
from ledgerlake.sources.parquet import read_delivered
from ledgerlake.sources.versioned import VersionedTable

PRIVATE_BANKING_CONDITION = "top_balance >= 500000"
OVERRIDE_DAY = date(2024, 4, 1)


def _load_scratch_silver(
    spark: SparkSession, data_dir: str, table: str
) -> VersionedTable:
    raw_df = read_delivered(spark, data_dir, SOURCE_TABLE_NAMES[table])
    return silver.load_table(raw_df, scratch.create_folder(spark, "silver"), table)


def _write_scratch_mart(df: DataFrame, name: str) -> str:
    gold_path = scratch.create_folder(df.sparkSession, "gold")
    parquet.replace_table(df, f"{gold_path}/{name}")
    return gold_path


def _client_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return BankTables.from_landed(spark, data_dir, with_times=False).client_totals()


def _read_backlog_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.decode_events(read_delivered(spark, data_dir, "tx_messages"))


def _create_namespace(spark: SparkSession) -> Namespace:
    return Namespace(
        spark, files.unique_name("serving"), scratch.create_folder(spark, "serving")
    )


def _max_balance_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        BankTables.from_landed(spark, data_dir)
        .accounts.groupBy("client_id")
        .agg(F.max("balance").alias("top_balance"))
    )


def init_client_history(spark: SparkSession, data_dir: str) -> ClientHistory:
    """Create a client history table with the initial version of each source client."""
    client_history = ClientHistory.in_layer(
        spark, scratch.create_folder(spark, "silver")
    )
    client_history.initialise(BankTables.from_landed(spark, data_dir).clients)
    return client_history


def new_lake(spark: SparkSession, data_dir: str) -> Pipeline:
    """Create a lake with the landed tables as bronze, then run the silver, history and gold stages."""
    pipeline = Pipeline(spark, scratch.create_folder(spark, "lake"))
    raw_tables = read_landed(spark, data_dir)
    bronze_path = pipeline.layer("bronze")
    writes = {
        name: partial(parquet.replace_table, raw_tables[name], f"{bronze_path}/{name}")
        for name in bronze.EXTRACT_SCHEMAS
    }
    writes["transactions"] = partial(
        bronze.transactions_table(spark, bronze_path).start_with,
        raw_tables["transactions"],
    )
    run_concurrently(spark, writes)
    for stage in ("silver", "history", "gold"):
        pipeline.run(stage)
    return pipeline


def client_batch(spark: SparkSession, data_dir: str) -> tuple[DataFrame, date | None]:
    """Return the client updates as one batch, with the latest extract date as its load date."""
    updates_df = read_delivered(spark, data_dir, "client_updates")
    return updates_df, updates_df.agg(F.max("extract_date")).first()[0]


def _pending_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    initial_df = history.build_initial_versions(
        BankTables.from_landed(spark, data_dir).clients
    )
    batch_df = history.latest_observations(*client_batch(spark, data_dir))
    return scd2.format_for_export(CLIENT_HISTORY.changes(initial_df, batch_df))


def silver_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, cast and deduplicate the clients."""
    return _load_scratch_silver(spark, data_dir, "clients").read()


def silver_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, cast and deduplicate the accounts."""
    return _load_scratch_silver(spark, data_dir, "accounts").read()


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, cast and deduplicate the transactions."""
    return _load_scratch_silver(spark, data_dir, "transactions").read()


def silver_layer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three silver tables and report their row counts."""
    return silver.load_layer(
        spark, data_dir, scratch.create_folder(spark, "silver"), read_landed
    )


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver layer and list its column names and types."""
    silver_path = scratch.create_folder(spark, "silver")
    silver.load_layer(spark, data_dir, silver_path, read_landed)
    return silver.describe_layer(spark, silver_path)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver and gold, and count the rows of every table in the three layers."""
    lake_root = scratch.create_folder(spark, "lake")
    silver.load_layer(spark, data_dir, f"{lake_root}/silver", read_landed)
    layers = {
        "bronze": read_landed(spark, data_dir),
        "silver": silver.read_layer(spark, f"{lake_root}/silver"),
        "gold": gold.build_marts(
            BankTables.from_silver(spark, f"{lake_root}/silver"), f"{lake_root}/gold"
        ),
    }
    return union_with_label(
        {layer: profiling.count_rows(tables) for layer, tables in layers.items()},
        "layer",
    )


def incremental_silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic backlog into the silver transactions and label each row with its ``change_kind``."""
    table = _load_scratch_silver(spark, data_dir, "transactions")
    merge_result = silver.merge_transactions(
        table, _read_backlog_events(spark, data_dir)
    )
    return merge.read_with_change_kind(table, merge_result, "tx_id")


def merge_update_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update active accounts with their latest balance and status, without inserts or deletes."""
    table = _load_scratch_silver(spark, data_dir, "accounts")
    source_df = silver.latest_account_rows(
        read_delivered(spark, data_dir, "account_updates")
    )
    merge_result = silver.update_active_accounts(table, source_df)
    labelled_df = merge.read_with_change_kind(table, merge_result, "account_id")
    return labelled_df.withColumn("updated", F.col("change_kind") == "replaced").drop(
        "change_kind"
    )


def upsert_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the account updates into the silver accounts table."""
    table = _load_scratch_silver(spark, data_dir, "accounts")
    silver.upsert_accounts(table, read_delivered(spark, data_dir, "account_updates"))
    return table.read()


def snapshot_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landed events to a versioned table and append the topic backlog as a new version."""
    table = VersionedTable(spark, scratch.create_folder(spark, "events"))
    table.overwrite(read_delivered(spark, data_dir, "tx_events"))
    table.append(_read_backlog_events(spark, data_dir))
    return table.read()


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the clients added, removed or changed in the latest full extract."""
    silver_path = scratch.create_folder(spark, "silver")
    latest_df = extracts.parse_lines(
        read_delivered(spark, data_dir, "client_csv"), schemas.CLIENT
    )
    silver.load_table(
        read_delivered(spark, data_dir, "client_extract"), silver_path, "clients"
    )
    table = silver.load_table(latest_df, silver_path, "clients")
    return merge.diff_snapshots(table.read(0), table.read(1), ["client_id"])


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join transactions of any status to their clients, dropping unmatched transactions."""
    bank = BankTables.from_landed(spark, data_dir)
    return bank.enrich(bank.transactions)


def completed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table used by all marts: completed transactions joined to their clients."""
    return BankTables.from_landed(spark, data_dir).facts


def client_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total revenue per client."""
    return gold.client_revenue(_client_totals(spark, data_dir))


def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of revenue, transaction count and average amount per segment."""
    gold_path = _write_scratch_mart(
        gold.revenue_by_segment(_client_totals(spark, data_dir)), "revenue_by_segment"
    )
    return gold.read_mart(spark, gold_path, "revenue_by_segment").orderBy(
        *gold.display_sort_order("revenue_by_segment")
    )


def top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of the top five clients by revenue in each city."""
    gold_path = _write_scratch_mart(
        gold.top_clients(_client_totals(spark, data_dir)), "top_clients"
    )
    return gold.read_mart(spark, gold_path, "top_clients")


def daily_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of transaction count and revenue per day."""
    totals_df = gold.day_totals(BankTables.from_landed(spark, data_dir).facts)
    gold_path = _write_scratch_mart(
        gold.daily_transactions(totals_df), "daily_transactions"
    )
    return gold.read_mart(spark, gold_path, "daily_transactions").orderBy("dt")


def gold_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver layer, build all three marts from it and report their row counts and revenue."""
    lake_root = scratch.create_folder(spark, "lake")
    silver.load_layer(spark, data_dir, f"{lake_root}/silver", read_landed)
    return gold.build_layer(spark, f"{lake_root}/silver", f"{lake_root}/gold")


def daily_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the daily mart for the dates affected by the topic backlog."""
    transactions = _load_scratch_silver(spark, data_dir, "transactions")
    table = VersionedTable(spark, scratch.create_folder(spark, "daily"))
    holders_df = BankTables.from_landed(spark, data_dir).holders
    mart = incremental.IncrementalTotals(
        table, layouts.by_date("dt"), transactions, holders_df, gold.day_totals
    )
    previous_version = mart.refresh()
    merge_result = silver.merge_transactions(
        transactions, _read_backlog_events(spark, data_dir)
    )
    mart.refresh(merge_result)
    return incremental.daily_mart_with_previous(table, previous_version.number)


def city_leaderboard(
    spark: SparkSession, data_dir: str, city: str | None = None
) -> DataFrame:
    """Look up a city's top clients in the stored mart. Defaults to the city with the most clients."""
    bank = BankTables.from_landed(spark, data_dir, with_times=False)
    gold_path = _write_scratch_mart(
        gold.top_clients(bank.client_totals()), "top_clients"
    )
    return gold.city_leaderboard(
        spark, gold_path, gold.largest_city(bank.clients) if city is None else city
    )


def sorted_fact_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all facts, globally sorted by time, with consecutive row numbers."""
    return gold.export_facts(
        BankTables.from_landed(spark, data_dir).facts,
        f"{scratch.create_folder(spark, 'export')}/facts",
    )


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three marts and publish them as sorted catalog tables."""
    gold_path = scratch.create_folder(spark, "gold")
    gold.build_marts(BankTables.from_landed(spark, data_dir), gold_path)
    return serving.publish_layer(gold_path, _create_namespace(spark))


def serve_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the segment mart and query it through the catalog, ordered by revenue descending."""
    gold_path = _write_scratch_mart(
        gold.revenue_by_segment(_client_totals(spark, data_dir)), "revenue_by_segment"
    )
    namespace = _create_namespace(spark)
    serving.publish_mart(gold_path, namespace, "revenue_by_segment")
    return serving.revenue_report(namespace)


def scd2_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise the client history with one open version per client."""
    return scd2.format_for_export(init_client_history(spark, data_dir).read())


def scd2_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each client's latest extract row into the history as one batch."""
    client_history = init_client_history(spark, data_dir)
    client_history.load_batch(*client_batch(spark, data_dir))
    return scd2.format_for_export(client_history.read())


def scd2_replay(
    spark: SparkSession, data_dir: str, insert_new: bool = False
) -> DataFrame:
    """Build the full client history, using each extract's date as its effective date."""
    client_history = init_client_history(spark, data_dir)
    client_history.load_extracts(
        read_delivered(spark, data_dir, "client_updates"), insert_new
    )
    return scd2.format_for_export(client_history.read())


def scd2_upsert_new_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full client history, including clients that first appear in a later extract."""
    return scd2_replay(spark, data_dir, insert_new=True)


def scd2_override_batch(
    spark: SparkSession, data_dir: str, condition: str = PRIVATE_BANKING_CONDITION
) -> DataFrame:
    """Stage an SCD2 batch that moves clients with a high-balance account to the private segment."""
    client_history = init_client_history(spark, data_dir)
    balances_df = _max_balance_by_client(spark, data_dir)
    return client_history.stage_override(
        condition,
        {"segment": "private"},
        files.unique_name("client_batch"),
        balances_df,
    )


def scd2_override_load(
    spark: SparkSession,
    data_dir: str,
    condition: str = PRIVATE_BANKING_CONDITION,
    load_date: date = OVERRIDE_DAY,
) -> DataFrame:
    """Stage and load an SCD2 batch that moves clients with a high-balance account to the private segment."""
    client_history = init_client_history(spark, data_dir)
    client_history.load_override(
        condition,
        {"segment": "private"},
        load_date,
        _max_balance_by_client(spark, data_dir),
    )
    return scd2.format_for_export(client_history.read())


def scd2_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the SCD2 change that the incoming batch would apply to each client."""
    initial_df = history.build_initial_versions(
        BankTables.from_landed(spark, data_dir).clients
    )
    return CLIENT_HISTORY.preview(
        initial_df, history.latest_observations(*client_batch(spark, data_dir))
    )


def scd2_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the SCD2 versions that the incoming batch would close, with their post-load values."""
    return _pending_versions(spark, data_dir).filter("NOT is_new").drop("is_new")


def scd2_new_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the SCD2 versions that the incoming batch would insert."""
    return _pending_versions(spark, data_dir).filter("is_new").drop("is_new")


def scd2_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each client from the history."""
    return CLIENT_HISTORY.current(history.replay_delivered_extracts(spark, data_dir))


def scd2_client_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's versions in order, with the previous city and segment."""
    return scd2.format_for_export(
        CLIENT_HISTORY.timeline(history.replay_delivered_extracts(spark, data_dir))
    )


def scd2_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the versions in the history, failing on gaps, overlaps or an invalid number of open versions."""
    counts = CLIENT_HISTORY.verify(history.replay_delivered_extracts(spark, data_dir))
    report_df = create_report_frame(
        spark, [tuple(counts.values())], ", ".join(f"{name} long" for name in counts)
    )
    return report_df.withColumnRenamed("changed_keys", "changed_clients")


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 history of each account's holder and status, with effective date ranges."""
    raw_dfs = [
        read_delivered(spark, data_dir, name)
        for name in ("account_extract", "account_updates")
    ]
    return scd2.format_for_export(history.account_history(*raw_dfs))


def orphan_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine transactions with a missing account or client, and release them once later extracts supply both."""
    bank = BankTables.from_landed(spark, data_dir)
    orphan_table = OrphanTransactionTable(
        VersionedTable(spark, scratch.create_folder(spark, "parked"))
    )
    orphan_table.park(reconciliation.find_orphan_transactions(bank))
    orphan_table.release(
        bank,
        *[
            read_delivered(spark, data_dir, name)
            for name in ("account_updates", "client_updates")
        ],
    )
    return orphan_table.read()


def client_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase clients missing from the latest full extract and report each table's row count before and after.

    The original lake is built in a scratch directory and deleted once the new lake is fully written.
    """
    new_root = scratch.create_folder(spark, "lake")
    with scratch.scope():
        removed_clients_df = snapshot_diff(spark, data_dir).filter(
            F.col("change_kind") == "removed"
        )
        return erasure.erase(new_lake(spark, data_dir), removed_clients_df, new_root)


def lake_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver and gold, then return the row count and first rows (as JSON) of selected tables in each layer."""
    pipeline = Pipeline(spark, scratch.create_folder(spark, "lake"))
    silver.load_layer(spark, data_dir, pipeline.layer("silver"), read_landed)
    gold.build_marts(
        BankTables.from_silver(spark, pipeline.layer("silver")), pipeline.layer("gold")
    )
    previews = {
        "bronze_transactions": profiling.preview(
            read_delivered(spark, data_dir, "tx_events"), 5
        ),
        "silver_transactions": pipeline.preview("silver.transactions", 5),
        "revenue_by_segment": pipeline.preview("gold.revenue_by_segment", 20),
        "daily_transactions": pipeline.preview("gold.daily_transactions", 10),
    }
    return union_with_label(
        {name: profiling.preview_to_json(df) for name, df in previews.items()},
        "table_name",
    )
