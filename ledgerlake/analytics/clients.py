"""Client reports: profiles, activity and linked groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake import scratch
from ledgerlake.bank import BankTables
from ledgerlake.functions import money, utc
from ledgerlake.operators import graphs
from ledgerlake.operators.frames import join_null_safe
from ledgerlake.operators.skew import HotKeys, salted_join

# 2**15 registers give a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15


def build_client_profiles(bank: BankTables) -> DataFrame:
    """Build one wide row per client summarizing accounts, balances and completed transactions."""
    account_summary = bank.accounts.groupBy("client_id").agg(
        F.count("*").alias("account_count"),
        F.count_if(F.col("status") == "blocked").alias("blocked_accounts"),
        money.total("balance").alias("total_balance"),
    )
    merchant_totals = bank.facts.groupBy("client_id", "merchant").agg(
        F.count("*").alias("visits"),
        money.add(money.to_exact("amount")).alias("amount"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    top_merchant = F.min(
        F.when(F.isnotnull("merchant"), F.struct(-F.col("visits"), "merchant"))
    )["merchant"]
    activity = merchant_totals.groupBy("client_id").agg(
        F.sum("visits").alias("tx_count"),
        money.grand_total("amount").alias("revenue"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.count("merchant").alias("merchant_count"),
        top_merchant.alias("top_merchant"),
    )
    return (
        bank.clients.select("client_id", "city", "segment")
        .join(account_summary, "client_id", "left")
        .join(activity, "client_id", "left")
        .fillna(
            0,
            [
                "account_count",
                "blocked_accounts",
                "total_balance",
                "tx_count",
                "revenue",
                "merchant_count",
            ],
        )
    )


def cohort_activity(bank: BankTables) -> DataFrame:
    """Compute monthly activity and revenue for each quarterly registration cohort."""
    cohorts = bank.clients.select(
        "client_id", F.trunc("reg_date", "quarter").alias("cohort")
    )
    monthly_activity = (
        bank.facts.filter(F.isnotnull("ts"))
        .groupBy("client_id", utc.month_start("ts").alias("month_start"))
        .agg(money.add(money.to_exact("amount")).alias("amount"))
        .join(cohorts, "client_id")
        .groupBy("cohort", "month_start")
        .agg(
            F.count("*").alias("active_clients"),
            money.grand_total("amount").alias("revenue"),
        )
    )
    cohort_sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    active_share = F.col("active_clients") / F.col("cohort_size")
    return join_null_safe(monthly_activity, cohort_sizes, ["cohort"]).select(
        "cohort",
        "month_start",
        "cohort_size",
        "active_clients",
        active_share.alias("active_share"),
        "revenue",
    )


def estimate_active_clients(bank: BankTables, window_days: int = 30) -> DataFrame:
    """Estimate the distinct clients in the fact table per day and over the ``window_days`` ending on that day.

    Each day is aggregated into one HyperLogLog sketch, so client ids are neither shuffled nor rescanned per window.
    """
    daily_sketches = (
        bank.facts.filter(F.isnotnull("ts"))
        .groupBy(utc.to_date("ts").alias("day"))
        .agg(
            F.count("*").alias("count"),
            F.hll_sketch_agg("client_id", _HLL_LG_CONFIG_K).alias("clients"),
        )
    )
    is_same_day = F.col("day") == F.col("dt")
    return (
        daily_sketches.withColumn(
            "dt", F.explode(F.sequence("day", F.date_add("day", window_days - 1)))
        )
        .groupBy("dt")
        .agg(
            F.max(F.when(is_same_day, F.col("count"))).alias("tx_count"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("clients"))).alias(
                "daily_clients"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("clients")).alias(
                f"clients_{window_days}d"
            ),
        )
        .filter(F.isnotnull("tx_count"))
    )


def find_linked_client_groups(account_records: DataFrame) -> DataFrame:
    """Group clients linked directly or transitively by a shared account in ``account_records``.

    Each holder is linked only to the account's representative (its smallest ``client_id``), so the number of
    edges is linear rather than quadratic in the number of holders.
    """
    holders = account_records.select("account_id", "client_id").dropna()
    representatives = holders.groupBy("account_id").agg(
        F.min("client_id").alias("lead"), F.max("client_id").alias("last")
    )
    shared_accounts = representatives.filter(F.col("lead") != F.col("last"))
    edges = salted_join(
        holders.distinct(),
        shared_accounts,
        HotKeys.find(holders, "account_id"),
        spread_by="client_id",
    )
    components = graphs.connected_components(
        edges.select(F.col("client_id").alias("node"), F.col("lead").alias("other"))
    )

    # All holders of an account are in the same group, so count each account only for its representative.
    account_counts = representatives.select(
        F.col("lead").alias("client_id"), F.lit(1).alias("accounts")
    )
    members = scratch.materialize(
        account_counts.union(holders.select("client_id", F.lit(0)))
        .groupBy("client_id")
        .agg(F.sum("accounts").alias("accounts"))
        .join(components.withColumnRenamed("node", "client_id"), "client_id", "left")
        .select(
            "client_id", F.coalesce("root", "client_id").alias("group_id"), "accounts"
        )
    )
    group_sizes = members.groupBy("group_id").agg(
        F.count("*").alias("group_clients"), F.sum("accounts").alias("group_accounts")
    )
    members_with_sizes = salted_join(
        members, group_sizes, HotKeys.find(members, "group_id"), spread_by="client_id"
    )
    return members_with_sizes.select(
        "client_id", "group_id", "group_clients", "group_accounts"
    )
