"""Model queries over a directory of source tables. The default dates hold out the last weeks for evaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.bank import BankTables, read_landed
from ledgerlake.models import anomalies, clients, failures, volume
from ledgerlake.sources.parquet import read_delivered


def client_spend_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients into five clusters by spending behaviour, as an alternative to the assigned segments."""
    return clients.cluster_by_spending(
        BankTables.from_landed(spark, data_dir, with_times=False)
    )


def segment_prediction(
    spark: SparkSession, data_dir: str, established_before: date = date(2022, 1, 1)
) -> DataFrame:
    """Predict a segment for each newer or unlabelled client."""
    return clients.predict_segments(
        BankTables.from_landed(spark, data_dir, with_times=False), established_before
    )


def client_inactivity_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 3, 1)
) -> DataFrame:
    """Predict the probability that each client completes no transaction in the next four weeks."""
    return clients.predict_inactivity(BankTables.from_landed(spark, data_dir), cutoff)


def failure_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 3, 1)
) -> DataFrame:
    """Predict the failure probability of transactions from the cutoff onwards, training on earlier ones."""
    return failures.predict_failures(BankTables.from_landed(spark, data_dir), cutoff)


def daily_volume_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 3, 18)
) -> DataFrame:
    """Forecast daily completed transactions per city for two weeks, alongside the actual counts."""
    return volume.forecast_volume(BankTables.from_landed(spark, data_dir), start)


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each transaction is for its account by amount, merchant, time of day and velocity."""
    return anomalies.score_anomalies(BankTables.from_landed(spark, data_dir))


def anomaly_review_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review volume, precision and recall against recent confirmed fraud at each anomaly score threshold."""
    landed_tables = read_landed(spark, data_dir)
    recent_df = read_delivered(spark, data_dir, "tx_recent")
    landed_tables["transactions"] = landed_tables["transactions"].unionByName(recent_df)
    scored_df = anomalies.score_anomalies(
        BankTables(landed_tables.__getitem__, cleaned=False)
    )
    recent_scored_df = scored_df.join(
        recent_df.select("tx_id").distinct(), "tx_id", "left_semi"
    )
    return anomalies.compute_review_yield(
        recent_scored_df, read_delivered(spark, data_dir, "fraud_claims")
    )
