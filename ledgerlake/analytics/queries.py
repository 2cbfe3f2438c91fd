"""Report entry points that read raw tables from a landing directory and clean them on the fly."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.analytics import accounts, clients, payments, revenue, segments
from ledgerlake.bank import FULL_EXTRACT_DAY, BankTables
from ledgerlake.operators.frames import union_all
from ledgerlake.plans.history import account_history, replay_delivered_extracts
from ledgerlake.sources.parquet import read_delivered


def account_running_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each completed transaction with its account's running turnover, for account statements."""
    return accounts.compute_running_turnover(BankTables.from_landed(spark, data_dir))


def account_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its account's trailing 24-hour count and total amount, for limit checks."""
    return accounts.compute_transaction_velocity(
        BankTables.from_landed(spark, data_dir)
    )


def dormant_accounts(
    spark: SparkSession, data_dir: str, report_day: date = date(2024, 4, 1)
) -> DataFrame:
    """Return active accounts with no completed transaction in the 60 days before ``report_day``."""
    return accounts.find_dormant_accounts(
        BankTables.from_landed(spark, data_dir), report_day
    )


def completed_while_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that completed on a day when their account was blocked, for compliance checks."""
    raw_extracts = [
        read_delivered(spark, data_dir, name)
        for name in ("account_extract", "account_updates")
    ]
    return accounts.find_completed_while_blocked(
        BankTables.from_landed(spark, data_dir), account_history(*raw_extracts)
    )


def average_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's monthly average, minimum and closing balance, forward-filling between extracts."""
    full_extract = read_delivered(spark, data_dir, "account_extract").withColumn(
        "extract_date", F.lit(FULL_EXTRACT_DAY)
    )
    return accounts.compute_monthly_balances(
        full_extract.unionByName(read_delivered(spark, data_dir, "account_updates"))
    )


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts that produce at least 0.5% of all raw events."""
    return accounts.find_heavy_hitter_accounts(
        read_delivered(spark, data_dir, "tx_events")
    )


def blocked_account_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account's exposure to blocked accounts through shared merchants."""
    return accounts.score_blocked_exposure(
        BankTables.from_landed(spark, data_dir, with_times=False)
    )


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases charged twice under different transaction ids."""
    return payments.double_charges(BankTables.from_landed(spark, data_dir))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its most likely original purchase."""
    return payments.match_refunds(BankTables.from_landed(spark, data_dir))


def largest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest completed transactions with client details."""
    return payments.get_largest_transactions(BankTables.from_landed(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of amounts per segment and transaction type."""
    return payments.estimate_amount_quantiles(
        BankTables.from_landed(spark, data_dir, with_times=False)
    )


def merchant_status_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed, pending and failed transactions per merchant."""
    return payments.merchant_status_rates(
        BankTables.from_landed(spark, data_dir, with_times=False)
    )


def top_merchants_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five merchants by total purchase amount for each client city."""
    return payments.top_merchants_by_city(
        BankTables.from_landed(spark, data_dir, with_times=False)
    )


def client_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one wide row per client summarizing accounts, balances and completed transactions."""
    return clients.build_client_profiles(BankTables.from_landed(spark, data_dir))


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly activity and revenue for each quarterly registration cohort."""
    return clients.cohort_activity(BankTables.from_landed(spark, data_dir))


def approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active clients per day and over the trailing 30 days."""
    return clients.estimate_active_clients(BankTables.from_landed(spark, data_dir))


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of clients connected through shared accounts."""
    raw_extracts = [
        read_delivered(spark, data_dir, name)
        for name in ("account_extract", "account_updates")
    ]
    return clients.find_linked_client_groups(
        union_all(df.select("account_id", "client_id") for df in raw_extracts)
    )


def client_revenue_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all clients by revenue decile, from highest to lowest."""
    return revenue.compute_deciles(
        BankTables.from_landed(spark, data_dir, with_times=False)
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by month, city and segment with all subtotals."""
    return revenue.build_cube(BankTables.from_landed(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per city with rolling seven-day and month-to-date totals."""
    return revenue.compute_daily_trend(BankTables.from_landed(spark, data_dir))


def revenue_by_segment_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue by client segment as of the transaction date."""
    return segments.compute_point_in_time_revenue(
        BankTables.from_landed(spark, data_dir),
        replay_delivered_extracts(spark, data_dir),
    )


def month_end_client_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clients per city and segment at the end of each month that had an extract."""
    extract_dates = read_delivered(spark, data_dir, "client_updates").select(
        "extract_date"
    )
    return segments.count_month_end_clients(
        replay_delivered_extracts(spark, data_dir), extract_dates
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count client segment transitions per month."""
    return segments.count_segment_transitions(
        replay_delivered_extracts(spark, data_dir)
    )


def changed_client_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed transactions of all clients whose city or segment has changed."""
    return segments.get_facts_for_changed_clients(
        BankTables.from_landed(spark, data_dir),
        replay_delivered_extracts(spark, data_dir),
    )
