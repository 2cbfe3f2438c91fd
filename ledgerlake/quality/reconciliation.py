"""Reconcile the silver transactions against the marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake import scratch
from ledgerlake.bank import BankTables, is_completed
from ledgerlake.functions import money, utc


class MartMismatchError(ValueError):
    """Raised when the stored daily mart does not match the totals computed from silver."""


def find_orphan_transactions(bank: BankTables) -> DataFrame:
    """Find transactions of any status with no matching account or client; ``reason`` says which is missing."""
    clients_df = bank.clients.select("client_id", F.lit(True).alias("client_known"))
    accounts_df = bank.by_client(
        bank.accounts.select("account_id", "client_id"), clients_df, "left"
    )
    reason = F.when(F.isnull("client_id"), "no_account").otherwise("no_client")
    return (
        bank.by_account(bank.transactions, accounts_df, "left")
        .filter(F.isnull("client_known"))
        .select(
            "tx_id",
            "account_id",
            "client_id",
            "amount",
            "status",
            "ts",
            reason.alias("reason"),
        )
    )


def reconcile(bank: BankTables, daily_mart_df: DataFrame) -> DataFrame:
    """Break down daily silver transaction totals by category: not completed, orphaned and included in the mart.

    Raises ``MartMismatchError`` unless the mart category matches ``daily_mart_df`` exactly.
    """
    category = (
        F.when(~is_completed().eqNullSafe(True), "not_completed")
        .when(F.isnull("client_id"), "orphan")
        .otherwise("mart")
    )
    category_totals_df = (
        bank.by_account(bank.transactions, bank.holders, "left")
        .groupBy(utc.to_date("ts").alias("dt"), category.alias("fate"))
        .agg(
            F.count("*").alias("count"),
            money.add(money.to_exact("amount")).alias("amount"),
        )
    )

    def build_aggs(name: str, condition: Column) -> list[Column]:
        count = F.sum(F.when(condition, F.col("count")).otherwise(0))
        amount = money.grand_total(F.when(condition, F.col("amount")))
        return [count.alias(f"{name}_count"), amount.alias(f"{name}_amount")]

    aggs = [
        column
        for name in ("not_completed", "orphan", "mart")
        for column in build_aggs(name, F.col("fate") == name)
    ]
    report_df = scratch.materialize(
        category_totals_df.groupBy("dt").agg(*build_aggs("silver", F.lit(True)), *aggs)
    )

    expected_df = report_df.filter(F.col("mart_count") > 0).select(
        "dt", "mart_count", "mart_amount", F.lit(1).alias("side")
    )
    actual_df = daily_mart_df.select("dt", "tx_count", "daily_revenue", F.lit(-1))
    diff_df = (
        expected_df.union(actual_df)
        .groupBy("dt", "mart_count", "mart_amount")
        .agg(F.sum("side").alias("side"))
    )
    mismatch = diff_df.filter(F.col("side") != 0).first()
    if mismatch:
        raise MartMismatchError(
            f"The daily mart disagrees with the silver tables on {mismatch['dt']}"
        )
    return report_df
