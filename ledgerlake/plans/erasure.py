"""Erasure of clients, their exclusively owned accounts and those accounts' transactions from a lake.

In-place deletes are not sufficient, since earlier table versions retain their data files. Instead, the lake is
rebuilt under a new root that has never contained the erased rows. The source lake is not modified and remains
available during the rebuild. Its owner completes the erasure by deleting the source root directory.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake import scratch
from ledgerlake.operators import profiling
from ledgerlake.operators.frames import checksum, create_report_frame, union_all
from ledgerlake.operators.skew import HotKeys, salted_join
from ledgerlake.plans import bronze, gold, silver
from ledgerlake.plans.pipeline import TABLES, Pipeline
from ledgerlake.session import run_concurrently
from ledgerlake.sources import files, parquet

_MANIFEST_FILE = "erasure.json"
_ORIGIN_COLUMN = "_origin"


def find_exclusively_owned_accounts(
    account_holders: DataFrame, clients: DataFrame
) -> DataFrame:
    """Return the accounts in ``account_holders (account_id, client_id)`` whose holders are all in ``clients``."""
    valid_holders = account_holders.dropna(subset=["account_id", "client_id"])
    flagged_clients = clients.withColumn("listed", F.lit(True))
    joined_df = salted_join(
        valid_holders,
        flagged_clients,
        HotKeys.find(valid_holders, "client_id"),
        spread_by="account_id",
        how="left",
    )
    return (
        joined_df.groupBy("account_id")
        .agg(F.every(F.isnotnull("listed")).alias("own"))
        .filter("own")
        .drop("own")
    )


@dataclass(frozen=True)
class ErasedIds:
    """The distinct IDs of the ``clients`` and ``accounts`` to erase, as materialized tables of any size."""

    clients: DataFrame
    accounts: DataFrame

    @classmethod
    def find(cls, lake: Pipeline, clients: DataFrame) -> ErasedIds:
        """Resolve the client and account IDs to erase.

        Account ownership is taken from all bronze rows, valid or not, and from dated extracts applied to silver.
        """
        client_ids = scratch.materialize(
            clients.select(F.col("client_id").cast("long")).dropna().distinct()
        )
        holder_dfs = (
            lake.table(f"{layer}.accounts").select("account_id", "client_id")
            for layer in ("bronze", "silver")
        )
        return cls(
            client_ids,
            scratch.materialize(
                find_exclusively_owned_accounts(union_all(holder_dfs), client_ids)
            ),
        )

    def remaining(self, df: DataFrame) -> DataFrame:
        """Filter erased clients and accounts out of a materialized table, preserving duplicates and null IDs."""
        # Salting by input partition distributes even exact duplicates across tasks.
        retained_df = df.withColumn(_ORIGIN_COLUMN, F.spark_partition_id())
        for key, ids in ("client_id", self.clients), ("account_id", self.accounts):
            if key in df.columns:
                retained_df = salted_join(
                    retained_df, ids, HotKeys.find(df, key), _ORIGIN_COLUMN, "left_anti"
                )
        return retained_df.select(*df.columns)


def erase(source: Pipeline, clients: DataFrame, new_root: str) -> DataFrame:
    """Rebuild ``source`` under ``new_root`` without ``clients (client_id)``; return before and after row counts.

    Bronze, the client history, account updates and parked transactions are copied without the erased rows, and
    ingestion resumes from the same topic offsets. Silver and the marts are rebuilt, since a joint account is
    reassigned to its remaining holder. Previously served marts are served from the new root. Streaming tables
    and compacted events are not copied.

    ``new_root`` must be empty or contain a previous run of the same erasure, which is then rerun idempotently.
    Nothing else may write to either lake until the erasure completes. Null, duplicate and unknown IDs are allowed.
    """
    target = replace(source, root=new_root, landing=None, topic=None)
    with scratch.scope():
        erased_ids = ErasedIds.find(source, clients)
        _register_erasure(source, target, erased_ids)
        _copy_retained_records(source, target, erased_ids)
        target.run("silver")
        account_tables = (
            silver.table(source.spark, lake.layer("silver"), "accounts")
            for lake in (source, target)
        )
        silver.replay_account_updates(*account_tables, erased_ids.remaining)
        target.run("gold")
        if any(source.namespace.stored(mart).exists() for mart in gold.MARTS):
            target.run("serving")
    schema = "layer string, table_name string, rows_before long, rows_after long"
    return create_report_frame(source.spark, _count_table_rows(source, target), schema)


def _register_erasure(
    source: Pipeline, target: Pipeline, erased_ids: ErasedIds
) -> None:
    """Write or validate the erasure manifest: another lake at the new root could retain erased rows in old versions."""
    spark = source.spark
    manifest_path = f"{target.root}/{_MANIFEST_FILE}"
    source_root, target_root = (
        f"{files.qualify(spark, lake.root).rstrip('/')}/" for lake in (source, target)
    )
    if source_root.startswith(target_root) or target_root.startswith(source_root):
        raise ValueError(
            f"The new root {target.root} must lie apart from {source.root}"
        )
    manifest = json.dumps(
        {
            "predecessor": source_root,
            "clients": erased_ids.clients.count(),
            "checksum": checksum(erased_ids.clients),
        }
    )
    if not files.list_names(spark, target.root):
        files.create_text(spark, manifest_path, manifest)
    elif (
        not files.exists(spark, manifest_path)
        or files.read_text(spark, manifest_path) != manifest
    ):
        raise ValueError(
            f"The new root {target.root} holds something other than this erasure"
        )


def _copy_retained_records(
    source: Pipeline, target: Pipeline, erased_ids: ErasedIds
) -> None:
    """Copy the retained rows of tables that cannot be derived from other tables."""
    spark = source.spark
    bronze_path = target.layer("bronze")

    def copy_extract(name: str) -> None:
        parquet.replace_table(
            erased_ids.remaining(source.table(f"bronze.{name}")),
            f"{bronze_path}/{name}",
        )

    def copy_transactions() -> None:
        source_table, target_table = (
            bronze.transactions_table(spark, lake.layer("bronze"))
            for lake in (source, target)
        )
        target_table.start_with(erased_ids.remaining(source_table.read()))
        target_table.continue_after(source_table)

    def copy_history() -> None:
        target.history.carry_over(
            source.history, source.table("silver.clients"), erased_ids.remaining
        )

    def copy_parked() -> None:
        source_table = source.parked.table
        target_table = target.parked.table
        if source_table.exists():
            target_table.overwrite(
                erased_ids.remaining(source_table.read()),
                layout=source_table.version().layout,
            )

    extract_jobs = {
        name: partial(copy_extract, name) for name in bronze.EXTRACT_SCHEMAS
    }
    run_concurrently(
        spark,
        {
            **extract_jobs,
            "transactions": copy_transactions,
            "history": copy_history,
            "parked": copy_parked,
        },
    )


def _count_table_rows(*lakes: Pipeline) -> Iterator[tuple]:
    counts_per_lake = [
        dict(
            profiling.count_rows({name: lake.table(name) for name in TABLES}).collect()
        )
        for lake in lakes
    ]
    return (
        (*name.split("."), *[counts[name] for counts in counts_per_lake])
        for name in TABLES
    )
