"""Transaction failure prediction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake import scratch
from ledgerlake.bank import BankTables
from ledgerlake.functions import utc
from ledgerlake.models import logistic
from ledgerlake.operators.skew import HotKeys, salted_join

# Number of transactions at which a merchant's own history has the same weight as the global prior.
_MERCHANT_PRIOR_WEIGHT = 30


def predict_failures(bank: BankTables, cutoff: date) -> DataFrame:
    """Predict the failure probability of each completed or failed transaction from ``cutoff`` onwards.

    The model is trained on earlier transactions. Its features are the merchant's failure rate, whether the
    account is blocked, the time of day and the amount. They are bucketed coarsely enough for the training data
    to aggregate to a few thousand weighted rows.
    """
    settled_df = bank.transactions.filter(
        F.isnotnull("ts") & F.col("status").isin("completed", "failed")
    )
    blocked_df = bank.accounts.filter(F.col("status") == "blocked").select(
        "account_id", F.lit(True).alias("blocked")
    )
    transactions_df = scratch.materialize(
        bank.by_account(settled_df, blocked_df, "left").select(
            "tx_id",
            (F.col("status") == "failed").alias("failed"),
            (F.col("ts") < utc.midnight(cutoff)).alias("past"),
            F.isnotnull("blocked").alias("blocked"),
            utc.day_part("ts").alias("day_part"),
            (F.rint(F.log1p("amount") * 4) / 4).alias("size"),
            F.xxhash64("merchant").alias("merchant"),
        )
    )
    history_df = transactions_df.filter("past")
    hot_keys = HotKeys.find(transactions_df, "merchant")
    base_rate = history_df.agg((F.count_if("failed") + 1) / (F.count("*") + 2)).first()[
        0
    ]
    merchant_stats_df = history_df.groupBy("merchant").agg(
        F.count("*").alias("tries"), F.count_if("failed").alias("failures")
    )

    def log_odds(failure_count: Column, tx_count: Column) -> Column:
        smoothed_rate = (failure_count + _MERCHANT_PRIOR_WEIGHT * base_rate) / (
            tx_count + _MERCHANT_PRIOR_WEIGHT
        )
        return (F.rint(F.log(smoothed_rate / (1 - smoothed_rate)) * 10) / 10).alias(
            "merchant_risk"
        )

    # Leave-one-out target encoding: exclude each training row from its merchant's statistics, as at scoring time.
    merchant_risk = log_odds(
        F.col("failures") - F.col("failed").cast("int"), F.col("tries") - 1
    )
    train_df = (
        salted_join(history_df, merchant_stats_df, hot_keys, "tx_id")
        .groupBy(merchant_risk, "blocked", "day_part", "size", "failed")
        .count()
    )
    features = [
        F.col("merchant_risk"),
        F.col("blocked"),
        *[F.col("day_part") == part for part in range(1, utc.DAY_PARTS)],
        *[F.greatest(F.col("size") - knot, F.lit(0.0)) for knot in (0, 8, 10)],
    ]
    probability = logistic.probability(
        train_df, features, F.col("failed"), weight=F.col("count")
    )
    return (
        salted_join(
            transactions_df.filter(~F.col("past")),
            merchant_stats_df,
            hot_keys,
            "tx_id",
            "left",
        )
        .fillna(0, ["failures", "tries"])
        .select("*", log_odds(F.col("failures"), F.col("tries")))
        .select("tx_id", "failed", probability.alias("failure_probability"))
    )
