"""Tests for erasing clients from a lake with existing history. All clients, accounts and payments are synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from ledgerlake import cli, schemas, scratch
from ledgerlake.bank import BankTables
from ledgerlake.plans import bronze, erasure, queries, silver
from ledgerlake.plans.pipeline import TABLES, Pipeline
from ledgerlake.quality import reconciliation
from ledgerlake.sources import events, files, parquet
from ledgerlake.sources.topics import FolderTopic
from ledgerlake.sources.versioned import VersionedTable
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    assert_same_rows,
    row_multiset,
    get_parquet_codecs,
    inject_task_failure,
    make_df,
    planned_shuffles,
    collect_tuples,
)

ERASED_CLIENT, ERASED_ACCOUNTS = 1, {10, 11, 15}
CLIENTS = [
    (client_id, f"name {client_id}", "Town", "mass", "2020-01-01")
    for client_id in (1, 1, 2, 3, 3, None)
]
# Account 11 also has a row with a null client_id, 12 is shared, and the other holder of 13 is on an invalid row.
ACCOUNT_ROWS = [
    (10, 1, 5.0),
    (11, 1, 5.0),
    (11, None, 5.0),
    (12, 1, 5.0),
    (12, 2, 5.0),
    (13, 1, 5.0),
    (13, 3, -5.0),
]
ACCOUNT_ROWS += [(14, None, 5.0), (None, 1, 5.0), (None, 2, 5.0), (30, 3, 5.0)]
# Transaction 100 appears once on an erased account and twice on a retained account.
PAYMENTS = [
    (100, 10),
    (100, 30),
    (100, 30),
    (101, 11),
    (102, 12),
    (103, 13),
    (104, None),
    (105, 15),
    (106, 99),
]
MOVE_DAY = date(2024, 2, 5)


def ingest(lake, payments):
    rows = [
        (*ids, 1.0, "purchase", "shop", "completed", "2024-01-01T10:00:00")
        for ids in payments
    ]
    lake.topic.publish(
        events.encode_events(make_df(lake.spark, schemas.TRANSACTION, rows))
    )
    bronze.transactions_table(lake.spark, lake.layer("bronze")).ingest(
        lake.topic.stream(lake.spark)
    )


def run_erasure(lake, new_root, *client_ids):
    client_ids_df = make_df(
        lake.spark, "client_id long", [(client_id,) for client_id in client_ids]
    )
    report = collect_tuples(erasure.erase(lake, client_ids_df, str(new_root)))
    return replace(lake, root=str(new_root)), {
        f"{layer}.{name}": tuple(counts) for layer, name, *counts in report
    }


def collect_lake_tables(lake):
    return {name: row_multiset(lake.table(name)) for name in TABLES}


def ids_in_any_file(root, column):
    tables = (pq.ParquetFile(path).read() for path in Path(root).rglob("*.parquet"))
    return {
        key
        for table in tables
        if column in table.column_names
        for key in table[column].to_pylist()
    }


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("erasure")
    lake = Pipeline(
        spark,
        f"{base_dir}/lake",
        topic=FolderTopic(f"{base_dir}/topic"),
        database=files.unique_name("test"),
    )
    accounts = [
        (account_id, client_id, "debit", balance, "2021-01-01", "active")
        for account_id, client_id, balance in ACCOUNT_ROWS
    ]
    for name, rows in ("clients", CLIENTS), ("accounts", accounts):
        parquet.replace_table(
            make_df(spark, bronze.EXTRACT_SCHEMAS[name], rows),
            f"{lake.layer('bronze')}/{name}",
        )
    ingest(lake, PAYMENTS[:4])
    ingest(lake, PAYMENTS[4:])
    replace(lake, topic=None).run(load_date=date(2024, 1, 1))
    lake.parked.park(
        reconciliation.find_orphan_transactions(
            BankTables.from_silver(spark, lake.layer("silver"))
        )
    )
    updates = [
        (*ids, "debit", 7.0, "2021-01-01", "active", MOVE_DAY)
        for ids in ((15, 1), (30, 3))
    ]
    accounts_table = silver.table(spark, lake.layer("silver"), "accounts")
    silver.upsert_accounts(
        accounts_table, make_df(spark, schemas.ACCOUNT_UPDATE, updates)
    )
    for city in ("First", "Second", "Third"):
        lake.history.load_override("client_id < 3", {"city": city}, MOVE_DAY)
    return lake


@pytest.fixture(scope="module")
def erased(lake, tmp_path_factory):
    return run_erasure(
        lake,
        tmp_path_factory.mktemp("successor"),
        ERASED_CLIENT,
        ERASED_CLIENT,
        None,
        404,
    )


def test_erasure_omits_ids_from_all_new_files_and_leaves_source_intact(lake, erased):
    new_lake, counts = erased
    assert ids_in_any_file(new_lake.root, "client_id") == {None, 2, 3}
    assert (
        ids_in_any_file(lake.root, "account_id")
        - ids_in_any_file(new_lake.root, "account_id")
        == ERASED_ACCOUNTS
    )
    assert [
        counts[f"bronze.{name}"] for name in ("clients", "accounts", "transactions")
    ] == [(6, 4), (11, 5), (9, 6)]
    assert counts["silver.client_history"] == (9, 5)


def test_shared_accounts_and_conflicting_transactions_resolve_to_remaining_clients(
    erased,
):
    new_lake, _ = erased
    accounts_df = new_lake.table("silver.accounts").select(
        "account_id", "client_id", "balance", "open_date"
    )
    assert_same_rows(
        accounts_df, [(12, 2, 5.0, date(2021, 1, 1)), (30, 3, 7.0, date(2021, 1, 1))]
    )
    transactions_df = new_lake.table("silver.transactions").select(
        "tx_id", "account_id"
    )
    assert_same_rows(transactions_df, [(100, 30), (102, 12), (103, 13), (106, 99)])
    assert_same_rows(new_lake.parked.read().select("tx_id"), [(106,)])
    assert_same_rows(
        new_lake.namespace.read("top_clients").select("client_id"), [(2,), (3,)]
    )


def test_erasure_is_idempotent(spark, erased, tmp_path, at_scale):
    new_lake, _ = erased
    make_df(spark, "client_id int", [(ERASED_CLIENT,)]).write.parquet(
        f"{tmp_path}/clients"
    )
    cli_args = [
        "--lake",
        new_lake.root,
        "--new-lake",
        f"{tmp_path}/lake",
        "--database",
        new_lake.database,
    ]
    cli.main(["erase", *cli_args, f"{tmp_path}/clients"])
    assert collect_lake_tables(
        replace(new_lake, root=f"{tmp_path}/lake")
    ) == collect_lake_tables(new_lake)


def test_failed_erasure_can_be_retried_and_new_lake_accepts_loads(
    spark, lake, erased, tmp_path
):
    original_replace_table = parquet.replace_table

    def failing_replace_table(df, path):
        return original_replace_table(
            (
                inject_task_failure(df, "true")
                if path.endswith("gold/top_clients")
                else df
            ),
            path,
        )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(parquet, "replace_table", failing_replace_table)
        run_erasure(lake, tmp_path, ERASED_CLIENT)
    new_lake, counts = run_erasure(lake, tmp_path, ERASED_CLIENT)
    assert (collect_lake_tables(new_lake), counts) == (
        collect_lake_tables(erased[0]),
        erased[1],
    )

    ingest(new_lake, [(107, 30)])
    cli.main(["compact", "--lake", new_lake.root])
    compacted_df = VersionedTable(
        spark, f"{new_lake.layer('bronze')}/transactions_by_day"
    ).read()
    assert compacted_df.columns == [*schemas.TRANSACTION.names, "dt"]
    assert_same_rows(
        compacted_df.select("tx_id"),
        [(tx_id,) for tx_id in (100, 100, 102, 103, 104, 106, 107)],
    )

    history = new_lake.history
    assert history.load_clients(new_lake.table("silver.clients")).inserted_versions == 0
    history.load_override("client_id = 2", {"city": "Fourth"}, MOVE_DAY)
    history.load_extracts(
        make_df(
            spark,
            schemas.CLIENT_UPDATE,
            [(2, "name 2", "Late", "mass", date(2024, 1, 8))],
        )
    )
    cities_df = history.read().filter("client_id = 2").select("city", "is_current")
    expired_versions = [
        (city, False) for city in ("Town", "Late", "First", "Second", "Third")
    ]
    assert_same_rows(cities_df, [*expired_versions, ("Fourth", True)])


def test_rejects_new_root_that_could_retain_erased_rows(lake, erased, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's")
    for root in (
        lake.root,
        f"{lake.root}/inner",
        Path(lake.root).parent,
        tmp_path,
        erased[0].root,
    ):
        with pytest.raises(ValueError, match="The new root"):
            run_erasure(lake, root, 2)
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_ad_hoc_erasure_leaves_only_new_lake_in_scratch(spark, odd):
    scratch_root = Path(urlparse(scratch.create_folder(spark, "probe")).path).parent
    existing_paths = set(scratch_root.iterdir())
    queries.client_erasure(spark, odd)
    assert [
        (path / "erasure.json").exists()
        for path in set(scratch_root.iterdir()) - existing_paths
    ] == [True]


def test_erasure_shuffles_transactions_once_and_writes_zstd(spark, lake, tmp_path):
    with planned_shuffles(spark, "tx_type") as shuffles:
        new_lake, _ = run_erasure(lake, tmp_path, ERASED_CLIENT)
    assert len(shuffles) == 1
    assert get_parquet_codecs(new_lake.root) == {"ZSTD"}
