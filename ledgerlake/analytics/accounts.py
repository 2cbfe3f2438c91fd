"""Account reports: statements, limit checks, dormancy and risk."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.bank import BankTables
from ledgerlake.functions import money, utc
from ledgerlake.operators import graphs, scd2, sequences
from ledgerlake.operators.ranking import keep_first
from ledgerlake.rules import ACCOUNTS


def compute_running_turnover(bank: BankTables) -> DataFrame:
    """Return completed transactions with per-account sequence number, running turnover and gap since the last one."""
    running_totals = sequences.with_running_values(
        bank.completed.filter(F.isnotnull("ts")).select(
            "tx_id", "account_id", "ts", "amount"
        ),
        bank.hot("transactions", "account_id"),
        order=["ts", "tx_id"],
        totals={"seq_no": F.lit(1), **money.split("turnover", "amount")},
        previous={"previous_ts": F.col("ts")},
    )
    return running_totals.select(
        "tx_id",
        "account_id",
        "ts",
        "amount",
        "seq_no",
        money.round_to_cents(money.combine_parts("turnover")).alias("running_turnover"),
        utc.seconds_between("previous_ts", "ts").alias("gap_seconds"),
    )


def compute_transaction_velocity(bank: BankTables, hours: int = 24) -> DataFrame:
    """Return each transaction with its account's transaction count and total amount over the trailing ``hours``."""
    count_col = f"count_{hours}h"
    amount_col = f"amount_{hours}h"
    trailing_totals = sequences.with_trailing_sums(
        bank.transactions.filter(F.isnotnull("ts")).select(
            "tx_id", "account_id", "ts", "amount"
        ),
        bank.hot("transactions", "account_id"),
        time="ts",
        span=timedelta(hours=hours),
        row_id="tx_id",
        totals={count_col: F.lit(1), **money.split(amount_col, "amount")},
    )
    return trailing_totals.select(
        "tx_id",
        "account_id",
        "ts",
        count_col,
        money.round_to_cents(money.combine_parts(amount_col)).alias(amount_col),
    )


def find_dormant_accounts(
    bank: BankTables, report_day: date, idle_days: int = 60
) -> DataFrame:
    """Return active accounts with no completed transaction in the ``idle_days`` before ``report_day``."""
    last_activity = (
        bank.completed.filter(F.col("ts") < utc.midnight(report_day))
        .groupBy("account_id")
        .agg(F.max("ts").alias("last_ts"))
    )
    return (
        bank.accounts.filter(F.col("status") == "active")
        .join(last_activity, "account_id", "left")
        .filter(
            F.isnull("last_ts")
            | (F.col("last_ts") < utc.midnight(report_day - timedelta(days=idle_days)))
        )
        .select("account_id", "client_id", "acc_type", "balance", "last_ts")
        .withColumn("idle_days", F.datediff(F.lit(report_day), utc.to_date("last_ts")))
    )


def find_completed_while_blocked(bank: BankTables, history: DataFrame) -> DataFrame:
    """Return completed transactions made on a day when ``history`` shows their account as blocked.

    ``blocked_since`` is the first extract date of the continuous blocked period, regardless of holder changes.
    It is null if the account was already blocked in the full extract, since no source records the start date.
    """
    account_window = Window.partitionBy("account_id").orderBy(
        F.asc_nulls_first("valid_from")
    )
    period_start = F.when(
        ~F.lag("status").over(account_window).eqNullSafe("blocked"), F.col("valid_from")
    )
    blocked_versions = (
        history.withColumn("blocked_since", period_start)
        .withColumn("blocked_since", F.max("blocked_since").over(account_window))
        .filter(F.col("status") == "blocked")
        .select("account_id", "client_id", "valid_from", "valid_to", "blocked_since")
    )
    violations = bank.by_account(bank.completed, blocked_versions).filter(
        scd2.valid_on(utc.to_date("ts"))
    )
    return violations.select(
        "tx_id", "account_id", "client_id", "amount", "tx_type", "ts", "blocked_since"
    )


def compute_monthly_balances(extracts: DataFrame) -> DataFrame:
    """Compute each account's average daily, minimum and closing balance per month from raw dated extract rows.

    A balance is carried forward until the account's next valid row, or through the latest extract date across all
    accounts. Each interval is split at month boundaries and weighted by its day count to avoid one row per day.
    """
    valid_rows = ACCOUNTS.valid_rows(extracts)
    daily_snapshots = keep_first(
        valid_rows, ["account_id", "extract_date"], ACCOUNTS.preference(valid_rows)
    )
    interval_end = F.date_sub(
        F.lead("extract_date").over(
            Window.partitionBy("account_id").orderBy("extract_date")
        ),
        1,
    )
    months = F.sequence(
        F.trunc("extract_date", "month"), F.col("last_day"), F.expr("INTERVAL 1 MONTH")
    )
    day_count = (
        F.datediff(
            F.least("last_day", F.last_day("month_start")),
            F.greatest("extract_date", "month_start"),
        )
        + 1
    )
    return (
        daily_snapshots.withColumn("last_day", interval_end)
        .withColumn(
            "last_day",
            F.coalesce("last_day", valid_rows.agg(F.max("extract_date")).scalar()),
        )
        .withColumn("month_start", F.explode(months))
        .groupBy("account_id", "month_start")
        .agg(
            F.max_by("client_id", "extract_date").alias("client_id"),
            F.sum(day_count).cast("int").alias("day_count"),
            money.mean(
                money.add(money.to_exact("balance", day_count)), F.sum(day_count)
            ).alias("avg_balance"),
            F.min("balance").alias("min_balance"),
            F.max_by("balance", "extract_date").alias("closing_balance"),
        )
    )


def find_heavy_hitter_accounts(
    events: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return the accounts that produce at least ``min_share`` of the raw events.

    A fixed-size frequent-items sketch finds the candidates and a second scan counts only those, which avoids
    shuffling a row for every account.
    """
    account_ids = events.select("account_id").dropna()
    candidates = account_ids.freqItems(["account_id"], min_share / 2).first()[0]
    counts = account_ids.groupBy(
        F.when(F.col("account_id").isin(candidates), F.col("account_id")).alias(
            "account_id"
        )
    ).agg(F.count("*").alias("estimated_rows"))
    return counts.withColumn(
        "total_rows", counts.agg(F.sum("estimated_rows")).scalar()
    ).filter(
        F.isnotnull("account_id")
        & (F.col("estimated_rows") / F.col("total_rows") >= min_share)
    )


def score_blocked_exposure(
    bank: BankTables, iterations: int = 10, restart_prob: float = 0.15
) -> DataFrame:
    """Score each account's exposure to blocked accounts through shared merchants, from 0 to 1."""
    seed_score = F.col("status").eqNullSafe("blocked").cast("double")
    accounts = bank.by_client(bank.accounts, bank.clients, "left_semi").select(
        "account_id", seed_score.alias("start")
    )
    # Merchant names can be thousands of characters long, so shuffle a 128-bit hash instead.
    edges = bank.by_account(
        bank.completed.filter(F.isnotnull("merchant")), accounts
    ).select(
        F.col("account_id").alias("node"),
        "start",
        F.unhex(F.md5("merchant")).alias("hub"),
    )
    return graphs.propagate_scores(edges.distinct(), iterations, restart_prob).select(
        F.col("node").alias("account_id"),
        (F.col("start") == 1).alias("blocked"),
        F.col("score").alias("exposure"),
    )
