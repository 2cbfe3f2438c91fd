"""The gold layer: three data marts stored as plain Parquet.

Each mart is derived from exact *totals* (``tx_count``, ``amount``) aggregated per client or per day. The
batch build and the incremental jobs differ only in how they compute those totals.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import scratch
from ledgerlake.bank import CLIENT_COLUMNS, BankTables
from ledgerlake.functions import money, utc
from ledgerlake.operators.frames import union_with_label
from ledgerlake.operators.ranking import number_rows, top_k
from ledgerlake.session import run_concurrently
from ledgerlake.sources import parquet

MARTS = {
    "revenue_by_segment": "segment string, total_revenue double, tx_count long, avg_amount double",
    "top_clients": "client_id long, full_name string, city string, revenue double, rank_in_city int",
    "daily_transactions": "dt date, tx_count long, daily_revenue double",
}
TOP_CLIENTS_PER_CITY = 5


def revenue_by_segment(client_totals: DataFrame) -> DataFrame:
    """Return revenue, transaction count and mean amount per segment, sorted by revenue descending."""
    total_amount = money.add("amount")
    tx_count = F.sum("tx_count")
    segment_totals = client_totals.groupBy("segment").agg(
        money.round_to_cents(total_amount).alias("total_revenue"),
        tx_count.alias("tx_count"),
        money.mean(total_amount, tx_count).alias("avg_amount"),
    )
    return segment_totals.orderBy(*display_sort_order("revenue_by_segment"))


def client_revenue(client_totals: DataFrame) -> DataFrame:
    """Return revenue per client, rounded to cents."""
    return client_totals.select(
        "client_id",
        "full_name",
        "city",
        money.round_to_cents("amount").alias("revenue"),
    )


def top_clients(client_totals: DataFrame, k: int = TOP_CLIENTS_PER_CITY) -> DataFrame:
    """Return the top ``k`` clients by revenue in each city, breaking ties by lowest client ID."""
    return top_k(
        client_revenue(client_totals),
        ["city"],
        [F.desc("revenue"), "client_id"],
        k,
        "rank_in_city",
    )


def daily_transactions(daily_totals: DataFrame) -> DataFrame:
    """Return transaction count and revenue per day in date order; unknown timestamps sort first as a null date."""
    return daily_totals.select(
        "dt", "tx_count", money.round_to_cents("amount").alias("daily_revenue")
    ).orderBy("dt")


def _weighted_total_aggs(weight: Column | None) -> list[Column]:
    tx_count = F.count("*") if weight is None else F.sum(weight)
    return [
        tx_count.alias("tx_count"),
        money.add(money.to_exact("amount", weight)).alias("amount"),
    ]


def day_totals(facts: DataFrame, weight: Column | None = None) -> DataFrame:
    """Aggregate totals per UTC date ``dt``. A ``weight`` of -1 retracts a fact."""
    return facts.groupBy(utc.to_date("ts").alias("dt")).agg(
        *_weighted_total_aggs(weight)
    )


def client_and_day_totals(facts: DataFrame, weight: Column | None = None) -> DataFrame:
    """Aggregate totals per client and per day in a single pass; daily rows have a null ``client_id``."""
    dated_df = facts.withColumn("dt", utc.to_date("ts"))
    return dated_df.groupingSets([["client_id"], ["dt"]], "client_id", "dt").agg(
        *_weighted_total_aggs(weight)
    )


def write_marts(
    segment_totals: DataFrame,
    client_totals: DataFrame,
    daily_totals: DataFrame,
    gold: str,
) -> dict[str, DataFrame]:
    """Overwrite the three marts from their respective totals and return the written tables."""
    marts = {
        "revenue_by_segment": revenue_by_segment(segment_totals),
        "top_clients": top_clients(client_totals),
        "daily_transactions": daily_transactions(daily_totals),
    }
    write_jobs = {
        name: partial(parquet.replace_table, df, f"{gold}/{name}")
        for name, df in marts.items()
    }
    return run_concurrently(daily_totals.sparkSession, write_jobs)


def build_marts(bank: BankTables, gold: str) -> dict[str, DataFrame]:
    """Rebuild all three marts, reading and joining the transactions only once."""
    totals = scratch.materialize(
        client_and_day_totals(bank.enrich(bank.completed_by_day))
    )
    client_totals = totals.join(bank.clients.select(*CLIENT_COLUMNS), "client_id")
    return write_marts(
        client_totals, client_totals, totals.filter(F.isnull("client_id")), gold
    )


def build_layer(spark: SparkSession, silver: str, gold: str) -> DataFrame:
    """Build the marts from the latest silver tables and return each written mart's row count and revenue."""
    marts = _to_common_schema(build_marts(BankTables.from_silver(spark, silver), gold))
    measures = [
        F.count("*").alias("row_count"),
        money.total("revenue").alias("revenue"),
    ]
    return union_with_label(
        {name: df.agg(*measures) for name, df in marts.items()}, "mart"
    )


def read_mart(spark: SparkSession, gold: str, name: str) -> DataFrame:
    """Read a mart, ignoring any non-Parquet files in its directory."""
    return parquet.read_table(
        spark, f"{gold}/{name}", MARTS[name], file_mask="*.parquet"
    )


def read_layer(spark: SparkSession, gold: str) -> dict[str, DataFrame]:
    """Read all three marts, keyed by name."""
    return {name: read_mart(spark, gold, name) for name in MARTS}


def display_sort_order(name: str) -> list[Column]:
    """Return the display sort order for a mart, or an empty list for any other table."""
    return {
        "revenue_by_segment": [F.desc("total_revenue"), F.asc_nulls_last("segment")],
        "top_clients": [F.asc_nulls_last("city"), F.asc("rank_in_city")],
        "daily_transactions": [F.asc_nulls_first("dt")],
    }.get(name, [])


def union_marts(
    marts: Mapping[str, DataFrame], with_details: bool = False
) -> DataFrame:
    """Union the three marts under a common schema; ``label`` holds the segment, city or date.

    ``with_details`` also includes the client names and the mean amount per segment.
    """
    combined_df = union_with_label(_to_common_schema(marts), "mart")
    return combined_df if with_details else combined_df.drop("full_name", "avg_amount")


def _to_common_schema(marts: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    column_types = {
        "label": "string",
        "rank_in_city": "int",
        "client_id": "long",
        "full_name": "string",
    }
    column_types |= {"tx_count": "long", "revenue": "double", "avg_amount": "double"}
    renames = {
        "segment": "label",
        "city": "label",
        "dt": "label",
        "total_revenue": "revenue",
        "daily_revenue": "revenue",
    }

    def align_schema(df: DataFrame) -> DataFrame:
        exprs = {
            name: F.col(name) if name in df.columns else F.lit(None)
            for name in column_types
        }
        return df.select(
            *[
                exprs[name].cast(data_type).alias(name)
                for name, data_type in column_types.items()
            ]
        )

    return {
        name: align_schema(df.withColumnsRenamed(renames)) for name, df in marts.items()
    }


def largest_city(clients: DataFrame) -> str | None:
    """Return the city with the most clients, ignoring null and empty city names."""
    city_counts = clients.filter(F.col("city") != "").groupBy("city").count()
    top_row = city_counts.orderBy(F.desc("count"), "city").first()
    return top_row["city"] if top_row else None


def city_leaderboard(spark: SparkSession, gold: str, city: str | None) -> DataFrame:
    """Read a city's top clients from the mart, ordered by rank."""
    return (
        read_mart(spark, gold, "top_clients")
        .filter(F.col("city") == F.lit(city))
        .orderBy("rank_in_city")
    )


def export_facts(facts: DataFrame, path: str) -> DataFrame:
    """Write all facts to Parquet, numbered in timestamp order. Reading the files by name preserves that order."""
    columns = ["tx_id", "ts", "amount", "account_id", "client_id", "city", "segment"]
    order = [F.asc_nulls_first("ts"), F.desc("amount"), "tx_id"]
    numbered_df = number_rows(facts.select(*columns), order, "row_no").rows
    return parquet.replace_table(numbered_df.select("row_no", *columns), path)
