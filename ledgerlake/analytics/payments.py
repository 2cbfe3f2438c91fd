"""Payment-level and merchant-level reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.bank import BankTables
from ledgerlake.functions import money, utc
from ledgerlake.operators import sequences
from ledgerlake.operators.ranking import top_k

STATUSES = ("completed", "pending", "failed")

_PAYMENT_MATCH_KEYS = ("account_id", "merchant", "amount")


def _with_previous_purchase(bank: BankTables, *tx_types: str) -> DataFrame:
    """Return completed transactions of the given types, each with the previous ``purchase`` on the same match keys.

    Purchases sort first when timestamps tie. A transaction with a null merchant or timestamp never matches.
    """
    is_purchase = F.col("tx_type") == "purchase"
    is_matchable = is_purchase & F.isnotnull("merchant") & F.isnotnull("ts")
    payments = bank.completed.filter(F.col("tx_type").isin(*tx_types)).select(
        "tx_id", *_PAYMENT_MATCH_KEYS, "ts", "tx_type"
    )
    return sequences.with_running_values(
        payments.withColumn("comes_later", ~is_purchase),
        bank.hot("transactions", *_PAYMENT_MATCH_KEYS),
        order=["ts", "comes_later", "tx_id"],
        previous={"purchase": F.when(is_matchable, F.struct("tx_id", "ts"))},
    ).withColumn("gap_seconds", utc.seconds_between("purchase.ts", "ts"))


def double_charges(
    bank: BankTables, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Return purchases that repeat another's account, merchant and amount within ``max_gap`` under a different id."""
    duplicates = _with_previous_purchase(bank, "purchase").filter(
        F.col("gap_seconds") <= max_gap.total_seconds()
    )
    return duplicates.select(
        "tx_id",
        F.col("purchase.tx_id").alias("previous_tx_id"),
        *_PAYMENT_MATCH_KEYS,
        "ts",
        "gap_seconds",
    )


def match_refunds(
    bank: BankTables, max_gap: timedelta = timedelta(days=30)
) -> DataFrame:
    """Return every completed refund with the latest matching purchase in the preceding ``max_gap``, if any."""
    matched_purchase = F.when(
        F.col("gap_seconds") <= max_gap.total_seconds(), F.col("purchase")
    )
    refunds = _with_previous_purchase(bank, "purchase", "refund").filter(
        F.col("tx_type") == "refund"
    )
    return refunds.select(
        F.col("tx_id").alias("refund_tx_id"),
        *_PAYMENT_MATCH_KEYS,
        F.col("ts").alias("refund_ts"),
        matched_purchase["tx_id"].alias("purchase_tx_id"),
        matched_purchase["ts"].alias("purchase_ts"),
    )


def get_largest_transactions(bank: BankTables, count: int = 20) -> DataFrame:
    """Return the top ``count`` fact rows by amount with client details, breaking ties by lowest id.

    Each task emits only its local top rows.
    """
    order = [F.desc("amount"), "tx_id"]
    facts = bank.facts.select(
        "tx_id", "amount", "tx_type", "merchant", "ts", "client_id", "full_name", "city"
    )
    return (
        facts.orderBy(*order)
        .limit(count)
        .select(F.row_number().over(Window.orderBy(*order)).alias("row_no"), "*")
    )


def estimate_amount_quantiles(bank: BankTables, accuracy: int = 10_000) -> DataFrame:
    """Estimate amount percentiles per segment and type, with a relative rank error of at most 1/``accuracy``."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    percentiles = F.percentile_approx("amount", list(probabilities.values()), accuracy)
    return bank.facts.groupBy("segment", "tx_type").agg(
        F.count("*").alias("tx_count"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        *[percentiles[index].alias(name) for index, name in enumerate(probabilities)],
    )


def merchant_status_rates(bank: BankTables) -> DataFrame:
    """Compute transaction counts by status, failure rate and total failed amount for each merchant."""
    status = F.col("status")
    return bank.transactions.groupBy("merchant").agg(
        F.count("*").alias("tx_count"),
        *[F.count_if(status == name).alias(f"{name}_count") for name in STATUSES],
        F.count_if(status.isNull() | ~status.isin(*STATUSES)).alias("other_count"),
        (F.count_if(status == "failed") / F.count("*")).alias("failure_rate"),
        money.total(F.when(status == "failed", F.col("amount"))).alias("failed_amount"),
    )


def top_merchants_by_city(bank: BankTables, k: int = 5) -> DataFrame:
    """Return the top ``k`` merchants by total purchase amount for each client city."""
    merchant_totals = (
        bank.facts.filter((F.col("tx_type") == "purchase") & F.isnotnull("merchant"))
        .groupBy("city", "merchant")
        .agg(
            money.total("amount").alias("revenue"),
            F.count("*").alias("tx_count"),
            F.count_distinct("client_id").alias("client_count"),
        )
    )
    ranked = top_k(
        merchant_totals, ["city"], [F.desc("revenue"), "merchant"], k, "rank_in_city"
    )
    return ranked.select(
        "city", "rank_in_city", "merchant", "revenue", "tx_count", "client_count"
    )
