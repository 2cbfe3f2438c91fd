"""Quarantine for orphan transactions that the marts would drop, until later extracts supply their account and client."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake import rules
from ledgerlake.bank import BankTables
from ledgerlake.operators.ranking import keep_first
from ledgerlake.operators.skew import HotKeys, salted_join
from ledgerlake.sources import layouts
from ledgerlake.sources.versioned import Version, VersionedTable

_ORPHAN_SCHEMA = "tx_id long, account_id long, amount double, status string, ts timestamp, reason string"
_RELEASE_SCHEMA = "released_on date, client_id long"


def compute_release_dates(
    bank: BankTables,
    accounts: DataFrame,
    account_extracts: DataFrame,
    client_extracts: DataFrame,
) -> DataFrame:
    """Return the first extract date on which each of ``accounts`` was held by a known client, and that client's id.

    A holder is valid until the account's next extract. A null date marks rows from ``bank``, which predate all extracts.
    """
    grouped_extracts = rules.ACCOUNTS.validate(account_extracts).groupBy(
        "account_id", F.col("extract_date").alias("since")
    )
    holders = grouped_extracts.agg(F.min("client_id").alias("client_id")).unionByName(
        bank.accounts.select("account_id", "client_id"), allowMissingColumns=True
    )
    account_window = Window.partitionBy("account_id").orderBy(
        F.asc_nulls_first("since")
    )
    holder_intervals = holders.join(accounts, "account_id", "left_semi").withColumn(
        "until", F.lead("since").over(account_window)
    )
    client_dates = client_extracts.select("client_id", "extract_date").unionByName(
        bank.clients.select("client_id"), allowMissingColumns=True
    )
    clients_first_seen = keep_first(
        client_dates, ["client_id"], [F.asc_nulls_first("extract_date")]
    )
    candidates = (
        salted_join(
            holder_intervals,
            clients_first_seen,
            HotKeys.find(account_extracts, "client_id"),
            spread_by="account_id",
        )
        .withColumn("released_on", F.greatest("since", "extract_date"))
        .filter(
            F.isnotnull("released_on")
            & (F.isnull("until") | (F.col("released_on") < F.col("until")))
        )
    )
    return keep_first(candidates, ["account_id"], ["released_on"]).select(
        "account_id", "released_on", "client_id"
    )


@dataclass(frozen=True)
class OrphanTransactionTable:
    """Quarantined orphan transactions, partitioned by release date, with pending rows in the null partition.

    A release rewrites only the pending rows, moving the released ones to their date partitions in a single commit.
    """

    table: VersionedTable

    def read(self) -> DataFrame:
        """Read one row per quarantined transaction, whether pending or released."""
        return self.table.read()

    def park(self, orphans: DataFrame) -> Version:
        """Append the rows of ``orphans`` whose ``tx_id`` is not already in the table."""
        schema = StructType.fromDDL(f"{_ORPHAN_SCHEMA}, {_RELEASE_SCHEMA}")
        self.table.create_if_missing(schema, layout=layouts.by_date("released_on"))
        null_release_columns = {
            field.name: F.lit(None).cast(field.dataType)
            for field in StructType.fromDDL(_RELEASE_SCHEMA)
        }
        new_orphans = orphans.join(self.read(), "tx_id", "left_anti")
        return self.table.append(
            new_orphans.withColumns(null_release_columns).select(*schema.names)
        )

    def release(
        self, bank: BankTables, account_extracts: DataFrame, client_extracts: DataFrame
    ) -> Version:
        """Release pending transactions whose account and client have arrived.

        Expects all dated extracts since the ``bank`` snapshot. Releases are final, so reruns are idempotent.
        """
        pending = self.table.read(parts={layouts.NULL_PARTITION}).drop(
            "released_on", "client_id"
        )
        release_dates = compute_release_dates(
            bank,
            pending.select("account_id").distinct(),
            account_extracts,
            client_extracts,
        )
        updated = salted_join(
            pending,
            release_dates,
            HotKeys.find(pending, "account_id"),
            spread_by="tx_id",
            how="left",
        )
        return self.table.replace_parts({layouts.NULL_PARTITION}, updated)
