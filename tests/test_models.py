"""Evaluate the models on holdout data and check that holdout data does not leak into training."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.bank import BankTables
from ledgerlake.functions import utc
from ledgerlake.models import anomalies, clients, failures, volume
from ledgerlake.models import queries as models
from tests import odd_tables
from tests.support import make_df, fetch_sql_records, collect_tuples

CUTOFF = datetime(2024, 3, 1)


def roc_auc(labels, scores):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def with_modified_table(bank, table, transform):
    return BankTables(
        lambda name: transform(bank.table(name)) if name == table else bank.table(name),
        cleaned=True,
    )


@pytest.fixture(
    params=[["sample"], ["odd", "at_scale", "far_from_utc"], ["empty"]], ids="-".join
)
def folder(request):
    data_dir, *_ = map(request.getfixturevalue, request.param)
    return data_dir


def test_failure_risk(spark, folder, sample):
    result = models.failure_risk_model(spark, folder).toPandas()
    holdout = [
        row
        for row in fetch_sql_records("silver_transactions", folder)
        if row["ts"] and row["ts"] >= CUTOFF
    ]
    labels = [
        (row["tx_id"], row["status"] == "failed")
        for row in holdout
        if row["status"] in ("completed", "failed")
    ]
    assert sorted(zip(result.tx_id, result.failed)) == sorted(labels)
    assert result.failure_probability.between(0, 1).all()
    if folder == sample:
        assert roc_auc(result.failed, result.failure_probability) > 0.70
        assert result.failure_probability.mean() == pytest.approx(
            result.failed.mean(), abs=0.02
        )


def test_client_inactivity(spark, folder, sample):
    result = models.client_inactivity_model(spark, folder).toPandas()
    facts = [fact for fact in fetch_sql_records("facts", folder) if fact["ts"]]
    known = {fact["client_id"] for fact in facts if fact["ts"] < CUTOFF}
    active = {
        fact["client_id"]
        for fact in facts
        if CUTOFF <= fact["ts"] < CUTOFF + timedelta(days=28)
    }
    assert sorted(zip(result.client_id, result.inactive)) == sorted(
        (client, client not in active) for client in known
    )
    assert result.inactive_probability.between(0, 1).all()
    if folder == sample:
        assert roc_auc(result.inactive, result.inactive_probability) > 0.76


def test_segment_prediction(spark, folder, sample):
    result = collect_tuples(models.segment_prediction(spark, folder))
    expected = {
        row["client_id"]: row["segment"]
        for row in fetch_sql_records("silver_clients", folder)
        if row["segment"] not in clients.SEGMENTS
        or (row["reg_date"] or date.min) >= date(2022, 1, 1)
    }
    assert sorted(row[:2] for row in result) == sorted(expected.items())
    assert {row[2] for row in result} <= set(clients.SEGMENTS)
    if folder == sample:
        labelled = [row for row in result if row[1] in clients.SEGMENTS]
        assert (
            np.mean([row[1] == row[2] for row in labelled])
            > np.mean([row[1] == "mass" for row in labelled]) + 0.1
        )


def test_spend_clusters(spark, folder, sample):
    result = sorted(collect_tuples(models.client_spend_clusters(spark, folder)))
    spending = defaultdict(list)
    for fact in fetch_sql_records("facts", folder):
        spending[fact["client_id"]].append(
            (fact["amount"], fact["tx_type"] == "purchase")
        )
    assert [row[0] for row in result] == sorted(spending)
    for client, *features, cluster in result:
        mean_amount, purchase_share = np.mean(spending[client], axis=0)
        assert features == pytest.approx(
            [math.log(len(spending[client])), math.log(mean_amount), purchase_share]
        )
        assert cluster in range(5)
    if folder == sample:
        points, labels = np.array([row[1:4] for row in result]), np.array(
            [row[4] for row in result]
        )
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        assert set(labels) == set(range(5))
        distances = (
            (
                points[:, None]
                - [points[labels == cluster].mean(axis=0) for cluster in range(5)]
            )
            ** 2
        ).sum(axis=2)
        assert (distances.argmin(axis=1) == labels).mean() > 0.97
        assert (
            distances[np.arange(len(labels)), labels].sum() < 0.42 * (points**2).sum()
        )


def test_volume_forecast(spark, folder, sample):
    start = date(2024, 3, 18)
    counts = Counter(
        (fact["city"], (fact["dt"] - start).days)
        for fact in fetch_sql_records("facts", folder)
        if fact["dt"]
    )
    result = collect_tuples(models.daily_volume_forecast(spark, folder))
    cities = {city for city, day in counts if day < 0}
    expected = [
        (city, start + timedelta(day), counts[city, day])
        for city in cities
        for day in range(14)
    ]
    assert Counter(row[:3] for row in result) == Counter(expected)
    assert all(0 <= row[3] < math.inf for row in result)
    if folder == sample:
        baseline = {
            city: sum(counts[city, day] for day in range(-28, 0)) / 28
            for city in cities
        }
        assert sum(abs(row[2] - row[3]) for row in result) < 0.9 * sum(
            abs(row[2] - baseline[row[0]]) for row in result
        )


def test_every_transaction_gets_an_anomaly_score(spark, folder):
    result = models.transaction_anomaly_scores(spark, folder).toPandas()
    assert sorted(result.tx_id) == sorted(
        row["tx_id"] for row in fetch_sql_records("silver_transactions", folder)
    )
    scores = result.filter(like="_score").to_numpy(dtype=float)
    assert np.isfinite(scores).all() and (scores >= 0).all()


@pytest.mark.parametrize("fixtures", [[], ["at_scale"]], ids="-".join)
def test_injected_anomalies_rank_highest_with_expected_reason(
    spark, request, tmp_path, fixtures
):
    list(map(request.getfixturevalue, fixtures))

    def payment(tx_id, account, day, amount=100.0, merchant="usual", hour=13):
        ts = datetime(2024, 1, 1, hour) + timedelta(days=day)
        return (
            tx_id,
            account,
            amount + day % 7,
            "purchase",
            merchant,
            "completed",
            ts.isoformat(),
        )

    baseline = [
        payment(account * 1000 + day, account, day)
        for account in range(1, 5)
        for day in range(60)
    ]
    outliers = [
        payment(1, 1, 70, amount=9000.0),
        payment(2, 2, 70, merchant="new"),
        payment(3, 3, 70, hour=3),
    ]
    burst = [payment(tx_id, 4, 70) for tx_id in range(4, 9)]
    data_dir = odd_tables.write_tables(tmp_path, tx_events=baseline + outliers + burst)
    scored_df = models.transaction_anomaly_scores(spark, data_dir)
    top_anomalies = collect_tuples(
        scored_df.orderBy(F.desc("anomaly_score"))
        .limit(8)
        .select("tx_id", "main_reason")
    )
    assert dict(top_anomalies) == {
        1: "amount",
        2: "merchant",
        3: "hour",
        **dict.fromkeys(range(4, 9), "pace"),
    }


def test_identical_clients_share_one_cluster(spark, tmp_path):
    data_dir = odd_tables.write_tables(
        tmp_path,
        client_extract=[(i,) for i in range(7)],
        account_extract=[(i, i, None, 0.0) for i in range(7)],
        tx_events=[(i, i, 0.1, None, None, "completed") for i in range(7)],
    )
    assert [
        row[4] for row in collect_tuples(models.client_spend_clusters(spark, data_dir))
    ] == [0] * 7


@pytest.mark.parametrize(
    "predict", [clients.predict_inactivity, volume.forecast_volume]
)
def test_holdout_transactions_do_not_leak_into_predictions(spark, sample, predict):
    bank = BankTables.from_landed(spark, sample)
    pre_cutoff = with_modified_table(
        bank,
        "transactions",
        lambda df: df.where(F.col("ts") < utc.midnight(CUTOFF.date())),
    )
    original, modified = (
        {row[:-2]: row[-1] for row in collect_tuples(predict(source, CUTOFF.date()))}
        for source in (bank, pre_cutoff)
    )
    assert original == pytest.approx(modified)


def test_holdout_statuses_do_not_leak_into_failure_risk(spark, sample):
    bank = BankTables.from_landed(spark, sample)
    is_completed_holdout = (F.col("ts") >= utc.midnight(CUTOFF.date())) & (
        F.col("status") == "completed"
    )
    status = F.when(is_completed_holdout, "failed").otherwise(F.col("status"))
    sources = (
        bank,
        with_modified_table(
            bank, "transactions", lambda df: df.withColumn("status", status)
        ),
    )
    original, modified = (
        {
            row[0]: row[2]
            for row in collect_tuples(failures.predict_failures(source, CUTOFF.date()))
        }
        for source in sources
    )
    assert original == pytest.approx(modified)


def test_holdout_segments_do_not_leak_into_predictions(spark, sample):
    bank = BankTables.from_landed(spark, sample)
    cutoff = date(2022, 1, 1)
    segment = F.when(F.col("reg_date") >= F.lit(cutoff), "private").otherwise(
        F.col("segment")
    )
    sources = (
        bank,
        with_modified_table(
            bank, "clients", lambda df: df.withColumn("segment", segment)
        ),
    )
    original, modified = (
        {
            row[0]: row[2]
            for row in collect_tuples(clients.predict_segments(source, cutoff))
        }
        for source in sources
    )
    assert original == modified


def test_high_anomaly_scores_capture_most_confirmed_fraud(spark, folder, sample):
    metrics = sorted(collect_tuples(models.anomaly_review_yield(spark, folder)))
    assert all(
        high[1] < low[1] and high[2] <= low[2]
        for low, high in zip(metrics, metrics[1:])
    )
    if folder == sample:
        base_rate = metrics[0][3]
        assert any(
            precision > 5 * base_rate and recall > 0.5
            for *_, precision, recall in metrics
        )


def test_review_yield_uses_latest_claim_decision(spark):
    scored_df = make_df(
        spark,
        "tx_id long, anomaly_score double",
        [(1, 99.0), (2, 3.5), (3, 3.0), (4, 0.0)],
    )
    claim_rows = [
        (1, 1, "rejected"),
        (1, 2, "confirmed"),
        (1, 3, None),
        (2, 1, "confirmed"),
        (2, 2, "rejected"),
    ]
    claim_rows += [
        (3, 1, "open"),
        (4, 1, "confirmed"),
        (4, 1, "confirmed"),
        (None, 1, "confirmed"),
    ]
    claims_df = make_df(
        spark,
        schemas.FRAUD_CLAIM,
        [(tx_id, date(2024, 4, day), outcome) for tx_id, day, outcome in claim_rows],
    )
    expected = [(0, 4, 2, 0.5, 1.0), (3, 3, 1, 1 / 3, 0.5), (30, 1, 1, 1.0, 0.5)]
    assert (
        sorted(collect_tuples(anomalies.compute_review_yield(scored_df, claims_df)))
        == expected
    )
