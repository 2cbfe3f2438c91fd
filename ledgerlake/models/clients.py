"""Client models: inactivity prediction, segment classification and clustering by spending."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake import scratch
from ledgerlake.bank import BankTables
from ledgerlake.functions import utc
from ledgerlake.models import logistic

SEGMENTS = ("mass", "affluent", "private")

_LOOKBACK_DAYS = (7, 14, 28, 56)
# Grid cells per standard deviation; clients in one cell are clustered as one weighted point.
_GRID_CELLS_PER_STDDEV = 20
# A feature whose standard deviation is at most this value is treated as constant.
_FLOAT_TOLERANCE = 1e-12


def predict_inactivity(
    bank: BankTables, cutoff: date, horizon: timedelta = timedelta(days=28)
) -> DataFrame:
    """Predict the probability that a client completes no transaction within ``horizon`` from ``cutoff``.

    Returns the prediction and the actual outcome for each client with activity before ``cutoff``. The model is
    trained on a snapshot taken one horizon earlier, so no data from ``cutoff`` onwards leaks into training.
    """

    def activity_snapshot(as_of: date) -> Column:
        days_ago = F.datediff(F.lit(as_of), "dt")
        return F.struct(
            F.min(F.when(days_ago > 0, days_ago)).alias("idle_days"),
            *[
                F.count_if(days_ago.between(1, days)).alias(f"last_{days}")
                for days in _LOOKBACK_DAYS
            ],
            (F.count_if(days_ago.between(1 - horizon.days, 0)) == 0).alias("inactive"),
        )

    snapshots_df = scratch.materialize(
        bank.facts.select("client_id", utc.to_date("ts").alias("dt"))
        .groupBy("client_id")
        .agg(
            activity_snapshot(cutoff - horizon).alias("earlier"),
            activity_snapshot(cutoff).alias("present"),
        )
    )
    train_df, scoring_df = (
        snapshots_df.select("client_id", f"{name}.*").filter(F.isnotnull("idle_days"))
        for name in ("earlier", "present")
    )
    features = [
        F.log("idle_days"),
        *[F.log1p(f"last_{days}") for days in _LOOKBACK_DAYS],
    ]
    probability = logistic.probability(train_df, features, F.col("inactive"))
    return scoring_df.select(
        "client_id", "inactive", probability.alias("inactive_probability")
    )


def predict_segments(bank: BankTables, established_before: date) -> DataFrame:
    """Predict segments for newer or unlabelled clients, training on established clients' balances and spending."""
    log_balance = F.when(F.col("balance") > 0, F.log("balance"))
    balances_df = bank.accounts.groupBy("client_id").agg(
        F.avg(log_balance).alias("log_balance")
    )
    spending_df = bank.client_totals(log_amount=F.log("amount")).select(
        "client_id",
        "tx_count",
        (F.col("log_amount") / F.col("tx_count")).alias("log_amount"),
    )
    is_established = F.isnull("reg_date") | (
        F.col("reg_date") < F.lit(established_before)
    )
    is_training_row = (F.col("segment").isin(*SEGMENTS) & is_established).eqNullSafe(
        True
    )
    clients_df = scratch.materialize(
        bank.clients.select("client_id", "segment", is_training_row.alias("teaches"))
        .join(balances_df, "client_id", "left")
        .join(spending_df, "client_id", "left")
    )
    train_df = clients_df.filter("teaches")
    # Impute missing values with the training mean so that they do not favour any segment.
    raw_features = [
        F.col("log_balance"),
        F.col("log_amount"),
        F.log1p(F.coalesce("tx_count", F.lit(0))),
    ]
    means = train_df.agg(*map(F.avg, raw_features)).first()
    features = [
        F.coalesce(feature - (mean or 0.0), F.lit(0.0))
        for feature, mean in zip(raw_features, means)
    ]
    prediction = logistic.fit_predict(
        train_df, features, F.col("segment"), default=SEGMENTS[0]
    )
    return clients_df.filter(~F.col("teaches")).select(
        "client_id", "segment", prediction.alias("predicted_segment")
    )


def cluster_by_spending(
    bank: BankTables, num_clusters: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster clients by transaction count, average amount and share of transactions that are purchases.

    K-means is fitted on a fine grid over the standardised features rather than on individual clients, so its
    cost barely grows with the number of clients. Each client is then assigned to the nearest centroid.
    """
    tx_count = F.col("tx_count")
    features = {
        "log_count": F.log(tx_count),
        "log_amount": F.log(F.col("plain_amount") / tx_count),
        "purchase_share": F.col("purchases") / tx_count,
    }
    is_purchase = F.col("tx_type").eqNullSafe("purchase").cast("int")
    totals_df = bank.client_totals(plain_amount=F.col("amount"), purchases=is_purchase)
    clients_df = scratch.materialize(
        totals_df.withColumns(features).select("client_id", *features)
    )

    feature_stats = clients_df.agg(
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in features]
    ).first()
    scaled_features = [
        (
            (F.col(name) - mean) / stddev
            if stddev and stddev > _FLOAT_TOLERANCE
            else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(features, feature_stats)
    ]
    distances = [
        sum(
            (feature - float(coordinate)) ** 2
            for feature, coordinate in zip(scaled_features, centroid)
        )
        for centroid in _fit_centroids(clients_df, scaled_features, num_clusters, seed)
    ]
    nearest_cluster = (
        F.array_position(F.array(*distances), F.array_min(F.array(*distances))) - 1
    )
    return clients_df.withColumn("cluster", nearest_cluster.cast("int"))


def _fit_centroids(
    df: DataFrame, features: list[Column], num_clusters: int, seed: int
) -> list:
    grid_cell = F.array(
        *[
            F.rint(feature * _GRID_CELLS_PER_STDDEV) / _GRID_CELLS_PER_STDDEV
            for feature in features
        ]
    )
    cell_counts_df = scratch.materialize(
        df.groupBy(grid_cell.alias("cell")).count().orderBy("cell")
    )
    if cell_counts_df.isEmpty():
        return [[0.0] * len(features)]
    train_df = cell_counts_df.select(
        array_to_vector(F.col("cell")).alias("features"), "count"
    )
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    estimator = KMeans(
        k=num_clusters, seed=seed, weightCol="count", maxIter=50, tol=5e-3, solver="row"
    )
    return estimator.fit(train_df).clusterCenters()
