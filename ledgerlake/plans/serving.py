"""Serving layer: publish the gold marts as sorted catalog tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.frames import any_null, union_with_label
from ledgerlake.plans import gold
from ledgerlake.session import run_concurrently
from ledgerlake.sources import parquet
from ledgerlake.sources.catalog import Namespace

SORT_KEYS = {
    "revenue_by_segment": (),
    "top_clients": ("city", "rank_in_city"),
    "daily_transactions": ("dt",),
}


def rejected_rows_path(namespace: Namespace, mart: str) -> str:
    """Return the path where a mart's rejected rows are stored."""
    return f"{namespace.location}/held_back/{mart}"


def publish_mart(gold_path: str, namespace: Namespace, mart: str) -> DataFrame:
    """Overwrite a mart's serving table, quarantine rows with a null sort key and return both row counts."""
    mart_df = gold.read_mart(namespace.spark, gold_path, mart)
    sort_keys = SORT_KEYS[mart]
    has_null_key = any_null(sort_keys)
    writes = {
        "served": partial(
            namespace.publish, mart_df.filter(~has_null_key), mart, sort_keys
        )
    }
    if sort_keys:
        writes["held back"] = partial(
            parquet.replace_table,
            mart_df.filter(has_null_key),
            rejected_rows_path(namespace, mart),
        )
    outputs = run_concurrently(namespace.spark, writes)
    return union_with_label(
        {status: df.select() for status, df in outputs.items()}, "fate"
    ).agg(
        F.lit(",".join(outputs["served"].columns)).alias("column_names"),
        F.count_if(F.col("fate") == "served").alias("served_rows"),
        F.count_if(F.col("fate") == "held back").alias("held_back_rows"),
    )


def publish_layer(gold_path: str, namespace: Namespace) -> DataFrame:
    """Publish all three marts concurrently and return a summary row for each."""
    namespace.create_if_missing()
    jobs = {
        mart: partial(publish_mart, gold_path, namespace, mart) for mart in gold.MARTS
    }
    return union_with_label(run_concurrently(namespace.spark, jobs), "table_name")


def read_layer(namespace: Namespace) -> dict[str, DataFrame]:
    """Read the three serving tables from the catalog."""
    return {mart: namespace.read(mart) for mart in gold.MARTS}


def attach_layer(namespace: Namespace) -> dict[str, DataFrame]:
    """Register and read the marts published by an earlier session, without rebuilding them."""
    return {mart: namespace.attach(mart) for mart in gold.MARTS}


def revenue_report(namespace: Namespace) -> DataFrame:
    """Return the dashboard revenue report: one row per segment, ordered by revenue descending."""
    return namespace.spark.sql(
        """
        SELECT row_number() OVER (ORDER BY total_revenue DESC, segment NULLS LAST) AS row_no,
               segment, total_revenue, tx_count, avg_amount
        FROM IDENTIFIER(:mart)
        ORDER BY row_no
        """,
        args={"mart": namespace.qualified("revenue_by_segment")},
    )
