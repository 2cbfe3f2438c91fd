"""Point-in-time reports based on the SCD2 history of each client's city and segment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.bank import BankTables
from ledgerlake.functions import money, utc
from ledgerlake.operators import scd2
from ledgerlake.rules import CLIENT_HISTORY


def _client_days(facts: DataFrame, day: Column) -> DataFrame:
    """Pre-aggregate by client and ``day``, so even high-volume clients join to their history only once per day."""
    return (
        facts.filter(F.isnotnull("ts"))
        .groupBy("client_id", day.alias("dt"))
        .agg(
            F.count("*").alias("tx_count"),
            money.add(money.to_exact("amount")).alias("amount"),
        )
    )


def revenue_by_version(bank: BankTables, history: DataFrame) -> DataFrame:
    """Return every client version with the transaction count and revenue for its validity period."""
    closed_on = F.when(F.col("valid_to") < F.lit(scd2.OPEN_END), F.col("valid_to"))
    last_changes = history.groupBy("client_id").agg(
        F.max(F.greatest("valid_from", closed_on)).alias("last_change")
    )
    facts = bank.by_account(
        bank.completed_by_day, bank.by_client(bank.holders, last_changes)
    )
    tx_date = utc.to_date("ts")
    # All dates on or after a client's last change map to the same version, so aggregate them into one row.
    bucket_date = F.when(
        tx_date < F.lit(scd2.OPEN_END), F.least(tx_date, "last_change")
    ).otherwise(tx_date)
    daily_totals = _client_days(facts, bucket_date).withColumnRenamed(
        "client_id", "payer"
    )
    return (
        history.join(
            daily_totals,
            (F.col("client_id") == F.col("payer")) & scd2.valid_on(F.col("dt")),
            "left",
        )
        .groupBy(*history.columns)
        .agg(
            F.coalesce(F.sum("tx_count"), F.lit(0)).alias("tx_count"),
            money.grand_total("amount").alias("revenue"),
        )
    )


def compute_point_in_time_revenue(bank: BankTables, history: DataFrame) -> DataFrame:
    """Compute monthly revenue by client segment as of the transaction date."""
    return (
        _client_days(bank.facts, utc.to_date("ts"))
        .join(history, "client_id")
        .filter(scd2.valid_on(F.col("dt")))
        .groupBy(F.trunc("dt", "month").alias("month_start"), "segment")
        .agg(
            F.sum("tx_count").alias("tx_count"),
            money.grand_total("amount").alias("total_revenue"),
        )
    )


def count_month_end_clients(history: DataFrame, days: DataFrame) -> DataFrame:
    """Count clients per city and segment at the end of each month in ``days``, a single-column DataFrame of dates."""
    month_ends = days.agg(F.collect_set(F.last_day(days.columns[0]))).scalar()
    return (
        history.withColumn("month_ends", month_ends)
        .withColumn("month_end", F.explode(F.filter("month_ends", scd2.valid_on)))
        .groupBy("month_end", "city", "segment")
        .agg(F.count("*").alias("client_count"))
    )


def count_segment_transitions(history: DataFrame) -> DataFrame:
    """Count transitions and distinct clients per month for each pair of previous and new segment."""
    segment_changed = (F.col("version_no") > 1) & ~F.col("segment").eqNullSafe(
        F.col("previous_segment")
    )
    return (
        CLIENT_HISTORY.timeline(history)
        .filter(segment_changed)
        .groupBy(
            F.trunc("valid_from", "month").alias("month_start"),
            F.col("previous_segment").alias("from_segment"),
            F.col("segment").alias("to_segment"),
        )
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("client_id").alias("client_count"),
        )
    )


def get_facts_for_changed_clients(bank: BankTables, history: DataFrame) -> DataFrame:
    """Return all fact rows for clients whose city or segment ever changed; a restatement must reprocess these."""
    holders = bank.by_client(
        bank.holders,
        history.filter(~F.col("is_current")).select("client_id"),
        "left_semi",
    )
    facts = bank.by_account(bank.completed, holders)
    return facts.select(
        "tx_id", "client_id", "account_id", "amount", "ts", "city", "segment"
    )
