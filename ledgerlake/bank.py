"""The bank's cleaned tables and the joins from transactions to accounts and from accounts to clients."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import rules, scratch
from ledgerlake.functions import money, utc
from ledgerlake.operators.skew import HotKeys, salted_join
from ledgerlake.session import run_concurrently
from ledgerlake.sources.parquet import read_delivered
from ledgerlake.sources.versioned import VersionedTable

SOURCE_TABLE_NAMES = {
    "clients": "client_extract",
    "accounts": "account_extract",
    "transactions": "tx_events",
}
# Snapshot date of the full extracts, which have no extract date column of their own.
FULL_EXTRACT_DAY = date(2023, 11, 30)
CLIENT_COLUMNS = ("client_id", "full_name", "city", "segment")


def is_completed() -> Column:
    """Return the revenue filter: status exactly ``completed``, for any transaction type including refunds."""
    return F.col("status") == "completed"


def read_landed(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the raw clients, accounts and transactions from the landing directory."""
    return {
        table: read_delivered(spark, data_dir, source_name)
        for table, source_name in SOURCE_TABLE_NAMES.items()
    }


class BankTables:
    """Cleaned clients, accounts and transactions, each with one row per id.

    ``read_table`` loads a table from storage by name; ``cleaned`` indicates whether it is already cleaned.
    *Facts* are the completed transactions that have both a matching account and a matching client.
    """

    def __init__(self, read_table: Callable[[str], DataFrame], cleaned: bool) -> None:
        self._stored = read_table
        self._cleaned = cleaned
        self._hot: dict[tuple[str, ...], HotKeys] = {}

    @classmethod
    def from_silver(cls, spark: SparkSession, silver_dir: str) -> BankTables:
        """Load the latest version of each table from the silver layer."""
        return cls(
            lambda table: VersionedTable(spark, f"{silver_dir}/{table}").read(),
            cleaned=True,
        )

    @classmethod
    def from_landed(
        cls, spark: SparkSession, data_dir: str, with_times: bool = True
    ) -> BankTables:
        """Load the raw tables from the landing directory and clean them on the fly.

        ``ts`` is the final tie-breaker in deduplication, so dropping it affects no other column. Jobs that do
        not need it can set ``with_times=False`` to avoid reading, parsing and shuffling it.
        """
        unused_cols = () if with_times else ("ts",)
        return cls(
            lambda table: read_delivered(
                spark, data_dir, SOURCE_TABLE_NAMES[table]
            ).drop(*unused_cols),
            cleaned=False,
        )

    def materialized(self) -> BankTables:
        """Return the same tables cleaned once and materialized, for jobs that run several actions on them."""
        write_tasks = {
            name: partial(scratch.materialize, self.table(name))
            for name in SOURCE_TABLE_NAMES
        }
        return BankTables(
            run_concurrently(self.clients.sparkSession, write_tasks).__getitem__,
            cleaned=True,
        )

    def table(self, name: str) -> DataFrame:
        """Return the cleaned ``clients``, ``accounts`` or ``transactions`` table."""
        df = self._stored(name)
        return df if self._cleaned else rules.RULES_BY_TABLE[name].clean(df)

    @cached_property
    def clients(self) -> DataFrame:
        return self.table("clients")

    @cached_property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @cached_property
    def transactions(self) -> DataFrame:
        return self.table("transactions")

    @cached_property
    def completed(self) -> DataFrame:
        """Completed transactions, including those with no matching account."""
        return self.transactions.filter(is_completed())

    @cached_property
    def completed_by_day(self) -> DataFrame:
        """``completed`` with ``ts`` truncated to the UTC day, which compresses far better and shrinks join shuffles."""
        return self.completed.withColumn("ts", utc.day_start("ts"))

    def hot(self, table: str, *keys: str) -> HotKeys:
        """Return the hot (skewed) values of ``keys``, sampled once from the stored table and cached."""
        if (table, *keys) not in self._hot:
            self._hot[table, *keys] = HotKeys.find(self._stored(table), *keys)
        return self._hot[table, *keys]

    def by_account(
        self, transactions: DataFrame, account_lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join transactions to a table keyed by account, salting hot account ids to mitigate skew."""
        return salted_join(
            transactions,
            account_lookup,
            self.hot("transactions", "account_id"),
            "tx_id",
            how,
        )

    def by_client(
        self, accounts: DataFrame, client_lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join accounts to a table keyed by client, salting hot client ids to mitigate skew."""
        return salted_join(
            accounts,
            client_lookup,
            self.hot("accounts", "client_id"),
            "account_id",
            how,
        )

    @cached_property
    def holders(self) -> DataFrame:
        """Accounts joined to their client details, excluding accounts with no matching client.

        Joining the two dimensions first means that transactions go through one join rather than two.
        """
        return self.by_client(
            self.accounts.select("account_id", "client_id"),
            self.clients.select(*CLIENT_COLUMNS),
        )

    def enrich(self, transactions: DataFrame) -> DataFrame:
        """Add client columns to ``transactions``, dropping rows with no matching account or client."""
        join_keys = {"transactions": "account_id", "accounts": "client_id"}
        run_concurrently(
            transactions.sparkSession,
            {name: partial(self.hot, name, key) for name, key in join_keys.items()},
        )
        return self.by_account(transactions, self.holders).select(
            *transactions.columns, *CLIENT_COLUMNS
        )

    @cached_property
    def facts(self) -> DataFrame:
        """Completed transactions enriched with client columns; the fact table for every data mart."""
        return self.enrich(self.completed)

    def client_totals(self, **extra_measures: Column) -> DataFrame:
        """Aggregate facts per client into ``tx_count``, the exact ``amount`` and the sums of any ``extra_measures``.

        Pre-aggregating by account leaves one row per account to join, regardless of its transaction volume.
        """
        measures = {
            "tx_count": F.lit(1),
            "amount": money.to_exact("amount"),
            **extra_measures,
        }
        sum_exprs = [
            (money.add if name == "amount" else F.sum)(name).alias(name)
            for name in measures
        ]
        return (
            self.completed.select(
                "account_id", *[expr.alias(name) for name, expr in measures.items()]
            )
            .groupBy("account_id")
            .agg(*sum_exprs)
            .join(self.accounts.select("account_id", "client_id"), "account_id")
            .groupBy("client_id")
            .agg(*sum_exprs)
            .join(self.clients.select(*CLIENT_COLUMNS), "client_id")
        )
