"""Daily transaction volume forecasting."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake import scratch
from ledgerlake.bank import BankTables
from ledgerlake.functions import utc
from ledgerlake.operators.frames import join_null_safe

# The trend and weekday factors are fitted alternately, each with the other held fixed.
_FIT_ITERATIONS = 10
# Ridge penalty on the slope, equivalent to about three weeks of data, so a short history gives a nearly flat trend.
_SLOPE_PENALTY = 700.0


def forecast_volume(
    bank: BankTables, start: date, days: int = 14, half_life_days: float = 84.0
) -> DataFrame:
    """Forecast each city's daily transaction count from ``start`` onwards, alongside the actual count.

    The forecast is the product of the city's share of volume, the bank-wide linear trend and a weekday factor.
    Trend and weekly seasonality are pooled across cities, as a small city's data alone would be mostly noise.
    All earlier days contribute, with weights that decay exponentially with a half-life of ``half_life_days``.
    """
    daily_counts_df = scratch.materialize(
        bank.facts.filter(F.isnotnull("ts"))
        .groupBy("city", utc.to_date("ts").alias("dt"))
        .count()
    )
    day_offset = F.datediff("dt", F.lit(start))
    history_df = daily_counts_df.filter(day_offset < 0)
    daily_totals = dict(history_df.groupBy(day_offset).agg(F.sum("count")).collect())
    forecast_df = (
        history_df.groupBy("city")
        .agg(
            F.sum(F.col("count") * F.pow(2.0, day_offset / half_life_days)).alias(
                "weighted"
            )
        )
        .select(
            "*",
            F.posexplode(
                F.lit(_forecast_volume_ratios(daily_totals, days, half_life_days))
            ).alias("ahead", "per_fact"),
        )
        .withColumn("dt", F.date_add(F.lit(start), "ahead"))
    )
    return join_null_safe(forecast_df, daily_counts_df, ["city", "dt"], "left").select(
        "city",
        "dt",
        F.coalesce("count", F.lit(0)).alias("actual_count"),
        (F.col("weighted") * F.col("per_fact")).alias("forecast_count"),
    )


def _forecast_volume_ratios(
    daily_totals: dict[int, int], days: int, half_life_days: float
) -> list[float]:
    """Return each forecast day's volume as a ratio of the weighted historical volume.

    ``daily_totals`` maps day offsets (-1 is the last day of history) to counts, for days with transactions.
    """
    # Zero-fill short gaps. Gaps of over a week, e.g. after an outlying old timestamp, are treated as missing data.
    zero_fill = {
        day + offset: 0
        for day in daily_totals
        for offset in range(1, 7)
        if day + offset < 0
    }
    day_offsets, counts = (
        np.array(sorted((zero_fill | daily_totals).items()), dtype=float)
        .reshape(-1, 2)
        .T
    )
    weights = 2 ** (day_offsets / half_life_days)
    weekdays = day_offsets.astype(int) % 7
    if not weights.sum():
        return [0.0] * days
    trend = np.array([np.average(counts, weights=weights), 0.0])
    seasonality = np.ones(7)
    for _ in range(_FIT_ITERATIONS):
        expected = np.bincount(
            weekdays, weights * (trend[0] + trend[1] * day_offsets), 7
        )
        seasonality = np.divide(
            np.bincount(weekdays, weights * counts, 7),
            expected,
            out=np.ones(7),
            where=expected > 0,
        )
        basis = seasonality[weekdays] * np.stack(
            [np.ones_like(day_offsets), day_offsets]
        )
        normal_matrix = (basis * weights) @ basis.T + np.diag([0.0, _SLOPE_PENALTY])
        trend = np.linalg.lstsq(normal_matrix, (basis * weights) @ counts, rcond=None)[
            0
        ]
    future_offsets = np.arange(days)
    return (
        np.maximum(trend[0] + trend[1] * future_offsets, 0.0)
        * seasonality[future_offsets % 7]
        / (weights @ counts)
    ).tolist()
