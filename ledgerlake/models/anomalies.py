"""Per-account transaction anomaly scoring for fraud review.

Each of the four scores is a relative surprisal in nats: 0 for the account's typical behaviour, plus 1 for each
factor of e by which the transaction is less likely. The scores are therefore comparable and additive. Baselines
are leave-one-out, using the account's *other* transactions, so an outlier cannot mask itself. For accounts with
little history, the baseline is shrunk towards the global statistics.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ledgerlake import scratch
from ledgerlake.bank import BankTables
from ledgerlake.functions import utc
from ledgerlake.operators.ranking import keep_first
from ledgerlake.operators.skew import with_aggregates

# Number of transactions at which an account's own history has the same weight as the global prior.
_PRIOR_WEIGHT = 5
# Variance floor for log amounts, so that differences of 10% or less never score highly.
_MIN_VARIANCE = 0.01
_UNKNOWN_HOUR = -(2**62)
# Scores at or above this value share the top bucket, which bounds the size of the review report.
_MAX_SCORE_BUCKET = 30


def score_anomalies(bank: BankTables) -> DataFrame:
    """Return each cleaned transaction with its four scores, their sum and a ``main_reason`` naming the largest."""
    base_columns = ["tx_id", "account_id", "ts", "amount"]
    features = {
        "size": F.log("amount"),
        "shop": F.xxhash64("merchant"),
        "has_shop": F.isnotnull("merchant"),
        "day_part": utc.day_part("ts"),
        "hour": F.coalesce(
            utc.period_index("ts", timedelta(hours=1)), F.lit(_UNKNOWN_HOUR)
        ),
    }
    features_df = scratch.materialize(
        bank.transactions.withColumns(features).select(*base_columns, *features)
    )
    baseline_aggs = {
        "count": F.count("*"),
        "mean": F.avg("size"),
        "variance": F.var_pop("size"),
        **{
            f"part_{part}": F.count_if(F.col("day_part") == part)
            for part in range(utc.DAY_PARTS)
        },
    }
    span_hours = 1 + utc.seconds_between(F.min("ts"), F.max("ts")) / 3600
    global_stats = features_df.agg(
        span_hours.alias("hours"),
        *[expr.alias(name) for name, expr in baseline_aggs.items()],
    ).first()

    aggs_by_level = {
        (): baseline_aggs,
        ("shop",): {"visits": F.count("*")},
        ("hour",): {"burst": F.count("*")},
    }
    enriched_df = with_aggregates(
        features_df, bank.hot("transactions", "account_id"), "tx_id", aggs_by_level
    )
    raw_scores = {
        "amount": _amount_score(global_stats),
        "merchant": _merchant_score(),
        "hour": _time_of_day_score(global_stats),
        "pace": _velocity_score(global_stats),
    }
    scores = {
        f"{reason}_score": F.coalesce(score, F.lit(0.0))
        for reason, score in raw_scores.items()
    }
    accounts_df = bank.accounts.select(
        "account_id", "client_id", F.col("status").alias("account_status")
    )
    scored_df = bank.by_account(enriched_df.withColumns(scores), accounts_df, "left")

    score_structs = [
        F.struct(F.col(f"{name}_score").alias("score"), F.lit(name).alias("name"))
        for name in raw_scores
    ]
    top_reason = F.greatest(*score_structs)
    return scored_df.select(
        *base_columns,
        "client_id",
        "account_status",
        *scores,
        sum(map(F.col, scores)).alias("anomaly_score"),
        F.when(top_reason["score"] > 0, top_reason["name"]).alias("main_reason"),
    )


def compute_review_yield(scored_df: DataFrame, claims_df: DataFrame) -> DataFrame:
    """Compute review volume, precision and recall at each integer ``min_score``, to help choose a threshold.

    A transaction counts as fraud if its latest decision in ``claims_df`` is ``confirmed``. Ties resolve to
    ``confirmed``.
    """
    resolved_claims_df = claims_df.filter(
        F.col("outcome").isin("confirmed", "rejected")
    )
    latest_claims_df = keep_first(
        resolved_claims_df, ["tx_id"], [F.desc("noted_on"), "outcome"]
    )
    buckets_df = (
        scored_df.join(latest_claims_df, "tx_id", "left")
        .groupBy(
            F.floor(F.least("anomaly_score", F.lit(_MAX_SCORE_BUCKET)))
            .cast("int")
            .alias("min_score")
        )
        .agg(
            F.count("*").alias("count"),
            F.count_if(F.col("outcome") == "confirmed").alias("frauds"),
        )
    )
    score_window = Window.orderBy(F.desc("min_score"))
    reviewed_count = F.sum("count").over(score_window)
    true_positives = F.sum("frauds").over(score_window)
    total_frauds = F.sum("frauds").over(
        score_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return buckets_df.select(
        "min_score",
        reviewed_count.alias("reviewed"),
        true_positives.alias("caught"),
        (true_positives / reviewed_count).alias("precision"),
        F.try_divide(true_positives, total_frauds).alias("recall"),
    )


def _amount_score(global_stats: Row) -> Column:
    """Score how far the amount exceeds the account's baseline, assuming amounts are log-normal."""
    log_amount = F.col("size")
    count = F.col("count")
    mean = F.col("mean")
    total_weight = count - 1 + _PRIOR_WEIGHT
    smoothed_mean = (
        count * mean - log_amount + _PRIOR_WEIGHT * (global_stats["mean"] or 0.0)
    ) / total_weight
    sum_of_squares = count * F.col("variance") - F.try_divide(
        count * (log_amount - mean) ** 2, count - 1
    )
    variance = (
        F.greatest(sum_of_squares, F.lit(0.0))
        + _PRIOR_WEIGHT * (global_stats["variance"] or 0.0)
    ) / total_weight
    return F.greatest(log_amount - smoothed_mean, F.lit(0.0)) ** 2 / (
        2 * F.greatest(variance, F.lit(_MIN_VARIANCE))
    )


def _merchant_score() -> Column:
    """Score how rarely the account pays this merchant. The score decays quickly with repeat transactions."""
    return F.when(
        F.col("has_shop"),
        F.log(F.col("count") / F.col("visits")) / (1 + F.col("visits")),
    )


def _time_of_day_score(global_stats: Row) -> Column:
    """Score how rare this time-of-day bucket is for the account, relative to its most frequent bucket."""
    part_columns = [f"part_{part}" for part in range(utc.DAY_PARTS)]
    smoothed_total = sum(global_stats[name] + 1 for name in part_columns)
    smoothed_counts = [
        F.col(name)
        - (F.col("day_part") == part).cast("int")
        + _PRIOR_WEIGHT * (global_stats[name] + 1) / smoothed_total
        for part, name in enumerate(part_columns)
    ]
    return F.log(
        F.greatest(*smoothed_counts) / F.get(F.array(*smoothed_counts), "day_part")
    )


def _velocity_score(global_stats: Row) -> Column:
    """Score how far the transaction count in this clock hour exceeds the account's hourly mean.

    Uses the Poisson deviance, scaled down for high-volume accounts, whose rate varies with the time of day.
    """
    other_count = F.col("burst") - 1
    expected_count = F.col("count") / (global_stats["hours"] or 1)
    return F.when(
        other_count > expected_count,
        other_count * F.log(other_count / expected_count)
        - other_count
        + expected_count,
    ) / (1 + expected_count)
