"""Revenue reports that supplement the three data marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake import scratch
from ledgerlake.bank import BankTables
from ledgerlake.functions import money, utc
from ledgerlake.operators.frames import join_null_safe
from ledgerlake.operators.ranking import number_rows
from ledgerlake.plans import gold


def compute_deciles(bank: BankTables) -> DataFrame:
    """Summarize revenue concentration by client decile, from highest to lowest revenue."""
    revenue = gold.client_revenue(bank.client_totals()).select("client_id", "revenue")
    ranked, client_count = number_rows(
        revenue, [F.desc("revenue"), "client_id"], "position"
    )
    decile = F.expr(f"1 + 10 * (position - 1) div {max(client_count, 1)}").cast("int")
    decile_stats = ranked.groupBy(decile.alias("decile")).agg(
        F.count("*").alias("client_count"),
        F.min("revenue").alias("min_revenue"),
        F.max("revenue").alias("max_revenue"),
        money.total("revenue").alias("total_revenue"),
    )
    return decile_stats.withColumn(
        "revenue_share",
        F.try_divide("total_revenue", ranked.agg(money.total("revenue")).scalar()),
    )


def build_cube(bank: BankTables) -> DataFrame:
    """Build a cube of transaction count, distinct clients and revenue over month, city and segment.

    Each client has one city and one segment, so client counts are additive across both dimensions. Only month
    has to be rolled up per client; the expansion to all eight grouping sets runs on a few pre-aggregated rows.
    """
    sum_exprs = [
        F.sum("tx_count").alias("tx_count"),
        money.add("amount").alias("amount"),
    ]
    client_cols = ["client_id", "city", "segment"]
    pre_aggregated = (
        bank.facts.select(
            *client_cols,
            utc.month_start("ts").alias("month_start"),
            money.to_exact("amount").alias("amount"),
        )
        .groupBy(*client_cols, "month_start")
        .agg(F.count("*").alias("tx_count"), money.add("amount").alias("amount"))
        .groupingSets(
            [[*client_cols, "month_start"], client_cols], *client_cols, "month_start"
        )
        .agg((F.grouping("month_start") == 1).alias("all_months"), *sum_exprs)
        .groupBy("all_months", "month_start", "city", "segment")
        .agg(F.count("*").alias("client_count"), *sum_exprs)
    )
    month_cols = ["all_months", "month_start"]
    grouping_sets = [
        [*month_cols, *extra_cols]
        for extra_cols in ([], ["city"], ["segment"], ["city", "segment"])
    ]
    totals = pre_aggregated.groupingSets(
        grouping_sets, *month_cols, "city", "segment"
    ).agg(
        (F.grouping("city") == 1).alias("all_cities"),
        (F.grouping("segment") == 1).alias("all_segments"),
        F.sum("tx_count").alias("tx_count"),
        F.sum("client_count").alias("client_count"),
        money.grand_total("amount").alias("revenue"),
    )
    subtotal_flags = ["all_months", "all_cities", "all_segments"]
    return totals.select(
        *subtotal_flags,
        "month_start",
        "city",
        "segment",
        "tx_count",
        "client_count",
        "revenue",
    )


def compute_daily_trend(bank: BankTables) -> DataFrame:
    """Compute gap-filled daily revenue per city, with rolling seven-day, month-to-date and seven-day lag values."""
    daily_revenue = scratch.materialize(
        bank.facts.filter(F.isnotnull("ts"))
        .groupBy("city", utc.to_date("ts").alias("dt"))
        .agg(money.add(money.to_exact("amount")).alias("amount"))
    )
    date_range = daily_revenue.agg(F.sequence(F.min("dt"), F.max("dt"))).scalar()
    date_spine = (
        daily_revenue.select("city")
        .distinct()
        .withColumn("days", date_range)
        .select("city", F.explode("days").alias("dt"))
    )
    amount = F.coalesce("amount", money.to_exact(F.lit(0.0)))
    city_window = Window.partitionBy("city").orderBy("dt")
    month_window = Window.partitionBy("city", F.trunc("dt", "month")).orderBy("dt")
    return join_null_safe(date_spine, daily_revenue, ["city", "dt"], "left").select(
        "city",
        "dt",
        money.round_to_cents(amount).alias("revenue"),
        money.round_to_cents(money.add(amount, city_window.rowsBetween(-6, 0))).alias(
            "revenue_7d"
        ),
        money.round_to_cents(money.add(amount, month_window)).alias("revenue_mtd"),
        money.round_to_cents(F.lag(amount, 7).over(city_window)).alias(
            "revenue_week_before"
        ),
    )
