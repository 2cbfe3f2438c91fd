"""Incremental refresh of totals and marts from the changed folders of the silver transactions table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake import scratch
from ledgerlake.bank import CLIENT_COLUMNS, BankTables, is_completed
from ledgerlake.functions import money
from ledgerlake.operators.frames import checksum, join_null_safe
from ledgerlake.operators.merge import RETIRED, MergeResult
from ledgerlake.operators.ranking import top_k
from ledgerlake.operators.skew import HotKeys, salted_join
from ledgerlake.plans import gold
from ledgerlake.sources import layouts
from ledgerlake.sources.versioned import Version, VersionedTable

_TRANSACTIONS = "transactions"
_HOLDERS = "holders"
_TOTALS = "totals"
_CLIENTS = "clients"


def _total_aggs() -> list[Column]:
    return [F.sum("tx_count").alias("tx_count"), money.add("amount").alias("amount")]


class IncrementalTotals:
    """Incrementally maintained totals of ``transactions`` joined to account ``holders``, partitioned by ``layout``.

    ``aggregate`` is ``gold.day_totals`` or ``gold.client_and_day_totals``.
    """

    def __init__(
        self,
        table: VersionedTable,
        layout: layouts.PartitionLayout,
        transactions: VersionedTable,
        holders: DataFrame,
        aggregate: Callable[[DataFrame, Column], DataFrame],
    ) -> None:
        self._table = table
        self._layout = layout
        self._transactions = transactions
        self._add_up = aggregate
        self._holders = scratch.materialize(holders.select("account_id", "client_id"))
        self._checksum = checksum(self._holders)

    def refresh(self, merge_result: MergeResult | None = None) -> Version:
        """Add the transactions in folders written since the last refresh, and subtract those in replaced folders.

        Only partitions with changed totals are rewritten. The processed transactions version is committed with them,
        so a repeated or restarted refresh never double-counts. If the account holders have changed since the totals
        were built, all totals are rebuilt to avoid subtracting a transaction from the wrong client.

        ``merge_result`` describes a merge into the transactions table. If that is the only write since the last
        refresh, its changed rows are aggregated instead of the entire folders it rewrote.
        """
        holders_unchanged = self._table.progress(_HOLDERS) == self._checksum
        processed_version = (
            self._table.progress(_TRANSACTIONS) if holders_unchanged else None
        )
        latest_version = self._transactions.version().number
        if processed_version == latest_version:
            return self._table.version()
        progress = {_TRANSACTIONS: latest_version, _HOLDERS: self._checksum}
        added = self._transactions.read(
            latest_version, without=processed_version
        ).withColumn("weight", F.lit(1))
        if processed_version is None:
            return self._table.overwrite(
                self._totals_of(added), layout=self._layout, progress=progress
            )
        if (
            merge_result
            and merge_result.version.number == latest_version == processed_version + 1
        ):
            changes = merge_result.changes.withColumn(
                "weight", F.when(F.col(RETIRED), -1).otherwise(1)
            )
        else:
            removed = self._transactions.read(
                processed_version, without=latest_version
            ).withColumn("weight", F.lit(-1))
            changes = added.unionByName(removed)
        deltas = self._totals_of(changes)
        deltas = scratch.materialize(
            deltas.filter((F.col("tx_count") != 0) | ~money.is_zero("amount"))
        )
        partitions = self._table.parts_of(deltas)
        group_keys = deltas.drop("tx_count", "amount").columns
        totals = (
            self._table.read(parts=partitions)
            .unionByName(deltas)
            .groupBy(*group_keys)
            .agg(*_total_aggs())
        )
        return self._table.replace_parts(
            partitions, totals.filter(F.col("tx_count") > 0), progress
        )

    def _totals_of(self, weighted_transactions: DataFrame) -> DataFrame:
        completed = weighted_transactions.filter(is_completed())
        facts = salted_join(
            completed,
            self._holders,
            HotKeys.find(completed, "account_id"),
            spread_by="tx_id",
        )
        return self._add_up(facts, F.col("weight"))


class IncrementalMarts:
    """Maintains the three marts in ``gold_layer`` from ``transactions`` and ``bank``'s accounts and clients.

    ``state_dir`` holds the client totals, partitioned by id range, and the daily totals. It also holds a summary of
    each range: its totals per segment and its top clients per city. A refresh recomputes summaries only for ranges
    whose totals changed, then derives the marts from the summaries and daily totals.
    """

    def __init__(
        self,
        transactions: VersionedTable,
        bank: BankTables,
        state_dir: str,
        gold_layer: str,
    ) -> None:
        spark = transactions.spark
        self._gold_layer = gold_layer
        self._totals, self._summaries = (
            VersionedTable(spark, f"{state_dir}/{name}")
            for name in ("totals", "summaries")
        )
        new_layout = layouts.by_id_range(spark, "client_id")
        self._layout = (
            self._totals.version().layout if self._totals.exists() else new_layout
        )
        self._maintained = IncrementalTotals(
            self._totals,
            self._layout,
            transactions,
            bank.holders,
            gold.client_and_day_totals,
        )
        self._clients = VersionedTable(spark, scratch.create_folder(spark, "clients"))
        self._clients.overwrite(
            bank.clients.select(*CLIENT_COLUMNS), layout=self._layout
        )
        self._checksum = checksum(self._clients.read())

    def refresh(self, merge_result: MergeResult | None = None) -> None:
        """Refresh totals, summaries and marts to the latest transactions version. Each step is idempotent."""
        totals_version = self._maintained.refresh(merge_result)
        clients_unchanged = self._summaries.progress(_CLIENTS) == self._checksum
        processed_version = (
            self._summaries.progress(_TOTALS) if clients_unchanged else None
        )
        if processed_version != totals_version.number:
            partitions = (
                None
                if processed_version is None
                else totals_version.parts_unlike(
                    self._totals.version(processed_version)
                )
            )
            summaries = self._summarise(
                self._totals.read(parts=partitions),
                self._clients.read(parts=partitions),
            )
            if partitions is not None:
                summaries = summaries.unionByName(
                    self._summaries.read().filter(~F.col("range").isin(*partitions))
                )
            self._summaries.overwrite(
                summaries,
                progress={_TOTALS: totals_version.number, _CLIENTS: self._checksum},
            )
        summaries = self._summaries.read()
        is_client_row = F.isnotnull("client_id")
        day_totals = self._totals.read(parts={layouts.NULL_PARTITION})
        gold.write_marts(
            summaries.filter(~is_client_row),
            summaries.filter(is_client_row),
            day_totals,
            self._gold_layer,
        )

    def _summarise(self, totals: DataFrame, clients: DataFrame) -> DataFrame:
        client_totals = (
            totals.drop("dt")
            .join(clients, "client_id")
            .withColumn("range", F.expr(self._layout.part))
        )
        order = [money.round_to_cents("amount").desc(), "client_id"]
        top_clients = top_k(
            client_totals, ["range", "city"], order, gold.TOP_CLIENTS_PER_CITY, "rank"
        ).drop("rank")
        return top_clients.unionByName(
            client_totals.groupBy("range", "segment").agg(*_total_aggs()),
            allowMissingColumns=True,
        )


def daily_mart_with_previous(
    day_totals: VersionedTable, previous_version: int
) -> DataFrame:
    """Build the daily mart from ``day_totals``, adding each day's count and revenue as of ``previous_version``."""
    previous = gold.daily_transactions(
        day_totals.read(previous_version)
    ).withColumnsRenamed(
        {"tx_count": "previous_tx_count", "daily_revenue": "previous_revenue"}
    )
    return join_null_safe(
        gold.daily_transactions(day_totals.read()), previous, ["dt"], "left"
    )
