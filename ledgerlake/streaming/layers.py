"""Streaming updates for the silver transactions, the marts and the client history.

All state lives in the tables themselves, so late data is never dropped and there is no growing state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlake import rules
from ledgerlake.bank import BankTables
from ledgerlake.plans import silver
from ledgerlake.plans.history import ClientHistory
from ledgerlake.plans.incremental import IncrementalMarts
from ledgerlake.sources import layouts
from ledgerlake.sources.versioned import VersionedTable
from ledgerlake.streaming import runner


def _create_transactions(table: VersionedTable, events_df: DataFrame) -> None:
    table.create_if_missing(
        rules.TRANSACTIONS.convert(events_df).schema,
        layout=layouts.by_id_range(table.spark, "tx_id"),
    )


def maintain_transactions(
    events_df: DataFrame, table: VersionedTable, checkpoint: str
) -> None:
    """Merge a stream of raw events into the silver transactions. Replaying a batch is idempotent."""
    _create_transactions(table, events_df)
    runner.run_foreach_batch(
        events_df,
        lambda batch_df, _: silver.merge_transactions(table, batch_df),
        checkpoint,
    )


def maintain_marts(
    events_df: DataFrame, bank: BankTables, state_dir: str, gold_layer: str
) -> None:
    """Incrementally update the three marts from a stream of raw events, using ``bank``'s accounts and clients.

    Each batch is merged into the transactions under ``state_dir``, the resulting deltas are applied to the
    totals, and the marts are derived from those. Every step is idempotent, so it is safe to restart at any point.
    """
    transactions = VersionedTable(events_df.sparkSession, f"{state_dir}/transactions")
    _create_transactions(transactions, events_df)
    marts = IncrementalMarts(transactions, bank, state_dir, gold_layer)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        marts.refresh(silver.merge_transactions(transactions, batch_df))

    if not runner.run_foreach_batch(
        events_df, process_batch, f"{state_dir}/checkpoint"
    ):
        # There were no new events, but the marts may be missing or the clients may have changed.
        marts.refresh()


def maintain_history(
    extracts_df: DataFrame, history: ClientHistory, checkpoint: str
) -> None:
    """Update the client history from a stream of extract rows, which may be out of order or duplicated."""
    runner.run_foreach_batch(
        extracts_df, lambda batch_df, _: history.load_extracts(batch_df), checkpoint
    )
