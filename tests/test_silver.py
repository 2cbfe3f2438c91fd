from __future__ import annotations

import random
import re
from datetime import date
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from ledgerlake import rules, schemas
from ledgerlake.bank import BankTables, read_landed
from ledgerlake.operators.merge import (
    AmbiguousSourceError,
    apply_changes,
    upsert_by_preference,
    read_with_change_kind,
)
from ledgerlake.plans import silver
from ledgerlake.quality import audit
from ledgerlake.session import temporary_settings
from ledgerlake.sources import events, layouts
from ledgerlake.sources.parquet import read_delivered
from ledgerlake.sources.versioned import VersionedTable
from ledgerlake.sqltext import load_statement
from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    executed_plan,
    make_df,
    planned_shuffles,
    collect_tuples,
)


@pytest.fixture
def accounts(spark, odd, tmp_path):
    return silver.load_table(
        read_delivered(spark, odd, "account_extract"), str(tmp_path), "accounts"
    )


def test_cleaning_keeps_client_with_invalid_date_and_blank_city(spark):
    raw_df = make_df(
        spark,
        schemas.CLIENT,
        [(1, "a", "  ", "mass", "31-02-2026"), (None, "b", "B", "mass", None)],
    )
    assert collect_tuples(rules.CLIENTS.clean(raw_df)) == [(1, "a", "", "mass", None)]


def test_cleaning_accepts_zero_balance_and_rejects_zero_amount(spark):
    values = list(enumerate([0.0, 0.01, -0.01, None, nan, inf]))
    accounts_df = make_df(
        spark, schemas.ACCOUNT, [(key, 1, "debit", value) for key, value in values]
    )
    transactions_df = make_df(
        spark, schemas.TRANSACTION, [(key, 1, value) for key, value in values]
    )
    assert_same_rows(
        rules.ACCOUNTS.clean(accounts_df).select("balance"), [(0.0,), (0.01,)]
    )
    assert_same_rows(
        rules.TRANSACTIONS.clean(transactions_df).select("amount"), [(0.01,)]
    )


def test_deduplication_keeps_first_valid_row_in_sort_order(spark):
    rows = [(1, 1, -5.0, "a"), (1, 1, 20.0, "b"), (1, 1, 10.0, None), (1, 1, 10.0, "z")]
    deduplicated_df = rules.TRANSACTIONS.clean(
        make_df(spark, schemas.TRANSACTION, rows)
    )
    assert collect_tuples(deduplicated_df) == [(1, 1, 10.0, "z", None, None, None)]


@pytest.mark.parametrize("table", rules.RULES_BY_TABLE)
def test_cleaning_is_idempotent_and_ignores_order_and_duplicates(spark, odd, table):
    raw_df = read_landed(spark, odd)[table]
    clean = rules.RULES_BY_TABLE[table].clean
    assert_same_rows(clean(clean(raw_df.union(raw_df).repartition(5))), clean(raw_df))


def test_omitting_timestamps_leaves_other_columns_unchanged(spark, odd):
    without_ts_df = BankTables.from_landed(spark, odd, with_times=False).transactions
    assert_same_rows(
        without_ts_df, BankTables.from_landed(spark, odd).transactions.drop("ts")
    )


def test_reload_creates_new_table_version(spark, odd, empty, tmp_path):
    silver.load_layer(spark, odd, str(tmp_path), read_landed)
    report_df = silver.load_layer(spark, empty, str(tmp_path), read_landed)
    assert {row[1:] for row in collect_tuples(report_df)} == {(0, 0, 0, 1)}
    assert_matches_sql(
        silver.table(spark, str(tmp_path), "clients").read(0),
        load_statement("silver_clients"),
        odd,
    )


def test_merging_batches_in_any_order_matches_full_rebuild(spark, odd, tmp_path):
    rows = odd_tables.generate_edge_case_rows()["tx_events"]
    random.Random(4).shuffle(rows)
    initial_df, *incremental_dfs = [
        make_df(spark, schemas.TRANSACTION, rows[offset::3]) for offset in range(3)
    ]
    table = silver.load_table(initial_df, str(tmp_path), "transactions")
    for batch_df in incremental_dfs:
        silver.merge_transactions(table, batch_df)
    assert (
        silver.merge_transactions(table, incremental_dfs[0]).version.rows_written == 0
    )
    assert_matches_sql(table.read(), load_statement("silver_transactions"), odd)


def test_small_merge_and_subsequent_read_do_not_shuffle_target(spark, sample, tmp_path):
    table = silver.load_table(
        read_delivered(spark, sample, "tx_events"), str(tmp_path), "transactions"
    )
    incoming_df = rules.TRANSACTIONS.clean(
        events.decode_events(read_delivered(spark, sample, "tx_messages"))
    )
    # The threshold is too low to broadcast all incoming IDs, but fits the few already in the target.
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        changes_df = upsert_by_preference(
            table.read(),
            incoming_df,
            "tx_id",
            rules.TRANSACTIONS.preference(incoming_df),
        )
        assert re.search("BroadcastHashJoin.*LeftSemi", executed_plan(changes_df))
        assert executed_plan(changes_df).count("Exchange hashpartitioning") == 1
        assert (
            not apply_changes(table, changes_df, ["tx_id"])
            .changes.filter("retired")
            .isEmpty()
        )
        assert "Exchange hashpartitioning" not in executed_plan(table.read())
    expected_sql = f"SELECT * EXCLUDE (change_kind) FROM ({load_statement('incremental_silver_merge')})"
    assert_matches_sql(table.read(), expected_sql, sample)


def test_load_deduplicates_and_partitions_in_one_shuffle(spark, tmp_path):
    raw_df = make_df(
        spark,
        schemas.TRANSACTION,
        [(tx_id, 1, amount) for amount in (2.0, 1.0) for tx_id in range(50)],
    )
    with temporary_settings(
        spark, {layouts.IDS_PER_FOLDER_SETTING: "10"}
    ), planned_shuffles(spark, "amount") as shuffles:
        table = silver.load_table(raw_df, str(tmp_path), "transactions")
    assert len(shuffles) == 1
    for partition in range(5):
        expected = [(10 * partition + offset, 1.0) for offset in range(10)]
        assert_same_rows(
            table.read(parts={partition}).select("tx_id", "amount"), expected
        )


@pytest.mark.parametrize(
    "inserted", [range(40_000, 60_000), range(1, 40_000, 2)], ids=["above", "among"]
)
def test_updates_in_every_partition_do_not_shuffle_target(spark, tmp_path, inserted):
    existing_ids = range(0, 40_000, 20)
    updated_ids = range(0, 40_000, 10_000)
    batch_df = make_df(
        spark,
        schemas.TRANSACTION,
        [(tx_id, 1, 1.0) for tx_id in (*updated_ids, *inserted)],
    )
    # The threshold is too low to broadcast all upserted IDs, but fits the updated ones.
    settings = {
        layouts.IDS_PER_FOLDER_SETTING: "10000",
        "spark.sql.autoBroadcastJoinThreshold": "8k",
    }
    with temporary_settings(spark, settings):
        raw_df = make_df(
            spark, schemas.TRANSACTION, [(tx_id, 1, 2.0) for tx_id in existing_ids]
        )
        table = silver.load_table(raw_df, str(tmp_path), "transactions")
        with planned_shuffles(spark, "amount") as shuffles:
            merge_result = silver.merge_transactions(table, batch_df)
        labelled_df = read_with_change_kind(table, merge_result, "tx_id")
        # One shuffle each to clean the batch, resolve conflicts with existing rows and repartition for the write.
        assert len(shuffles) == 3 and "Exchange hashpartitioning" not in executed_plan(
            labelled_df
        )
    expected = [
        (tx_id, 1.0, "replaced") if tx_id in updated_ids else (tx_id, 2.0, "kept")
        for tx_id in existing_ids
    ]
    expected += [(tx_id, 1.0, "inserted") for tx_id in inserted]
    assert_same_rows(labelled_df.select("tx_id", "amount", "change_kind"), expected)


def test_small_merges_scan_and_rewrite_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    amounts_by_id = dict.fromkeys(range(100), 100.0)

    def make_transactions(batch):
        return make_df(
            spark,
            schemas.TRANSACTION,
            [(tx_id, 1, amount) for tx_id, amount in batch.items()],
        )

    with temporary_settings(spark, {layouts.IDS_PER_FOLDER_SETTING: "10"}):
        table = silver.load_table(
            make_transactions(amounts_by_id), str(tmp_path), "transactions"
        )
    scanned_folders = []
    original_scan = VersionedTable._scan
    monkeypatch.setattr(
        VersionedTable,
        "_scan",
        lambda *args: scanned_folders.extend(args[2]) or original_scan(*args),
    )
    for step in range(40):
        batch = {step % 3 * 10: 99.0 - step, 100 + step: 1.0}
        amounts_by_id.update(batch)
        scanned_folders.clear()
        old_version = table.version()
        new_version = silver.merge_transactions(table, make_transactions(batch)).version
        affected_partitions = {tx_id // 10 for tx_id in batch}
        assert {
            int(folder.rpartition("=")[2]) for folder in scanned_folders
        } <= affected_partitions
        assert (new_version.parts_unlike(old_version), new_version.rows_written) == (
            affected_partitions,
            11,
        )
    plan = executed_plan(table.read())
    assert "Join" not in plan and plan.count("FileScan") == 1
    assert dict(collect_tuples(table.read().select("tx_id", "amount"))) == amounts_by_id


def test_upsert_accounts_is_order_independent_and_idempotent(spark, odd, accounts):
    updates_df = read_delivered(spark, odd, "account_updates")
    is_recent = F.col("extract_date") > F.lit(date(2024, 1, 15))
    silver.upsert_accounts(accounts, updates_df.filter(is_recent))
    silver.upsert_accounts(accounts, updates_df.filter(~is_recent))
    assert silver.upsert_accounts(accounts, updates_df).version.rows_written == 0
    assert_matches_sql(accounts.read(), load_statement("upsert_accounts"), odd)


def test_reloading_same_full_extract_preserves_updates(spark, odd, accounts, tmp_path):
    silver.upsert_accounts(accounts, read_delivered(spark, odd, "account_updates"))
    silver.load_table(
        read_delivered(spark, odd, "account_extract"), str(tmp_path), "accounts"
    )
    assert_matches_sql(accounts.read(), load_statement("upsert_accounts"), odd)


def test_full_loads_and_upserts_keep_latest_record_by_extract_date(spark, tmp_path):
    def load_full_extract(balance, day):
        extract_df = make_df(
            spark,
            schemas.ACCOUNT,
            [(account_id, 1, "debit", balance) for account_id in (1, 2, 3)],
        )
        return silver.load_table(
            extract_df, str(tmp_path), "accounts", date(2024, 1, day)
        )

    def upsert_updates(*days):
        rows = [
            (account_id, 1, "debit", float(day), None, None, date(2024, 1, day))
            for account_id, day in enumerate(days, start=1)
        ]
        silver.upsert_accounts(table, make_df(spark, schemas.ACCOUNT_UPDATE, rows))

    table = load_full_extract(1.0, day=1)
    upsert_updates(5, 20)
    load_full_extract(10.0, day=10)
    upsert_updates(5, 20, 7)
    assert_same_rows(
        table.read().select("account_id", "balance"), [(1, 10.0), (2, 20.0), (3, 10.0)]
    )


def test_update_active_accounts_is_idempotent(spark, odd, accounts):
    source_df = silver.latest_account_rows(
        read_delivered(spark, odd, "account_updates")
    )
    assert silver.update_active_accounts(accounts, source_df).version.rows_written > 0
    assert silver.update_active_accounts(accounts, source_df).version.rows_written == 0


def test_update_active_accounts_rejects_duplicate_source_keys(spark, accounts):
    with pytest.raises(AmbiguousSourceError):
        silver.update_active_accounts(
            accounts, make_df(spark, schemas.ACCOUNT, [(100, 1, "debit", 5.0)] * 2)
        )
    assert accounts.version().number == 0


def test_silver_and_quarantine_row_counts_sum_to_input(spark, odd, at_scale, tmp_path):
    raw_df = read_delivered(spark, odd, "tx_events")
    valid_table, quarantine_table = (
        silver.table(spark, str(tmp_path), name) for name in ("kept", "rejected")
    )
    audit.load_with_quarantine(
        raw_df, rules.TRANSACTIONS, valid_table, quarantine_table
    )
    assert_matches_sql(valid_table.read(), load_statement("silver_transactions"), odd)
    assert (
        valid_table.version().table_rows + quarantine_table.version().table_rows
        == raw_df.count()
    )
