"""One-off runs of the streaming jobs over a directory of source tables.

Each run processes the backlog into its own scratch directory and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import scratch
from ledgerlake.bank import BankTables
from ledgerlake.operators import scd2
from ledgerlake.plans import gold
from ledgerlake.plans.queries import init_client_history
from ledgerlake.sources import events
from ledgerlake.sources.parquet import read_delivered, stream_delivered
from ledgerlake.sources.topics import FolderTopic, delivered_topic
from ledgerlake.sources.versioned import VersionedTable
from ledgerlake.streaming import layers, monitors
from ledgerlake.streaming.ingest import EventTable, MessageRouter


def _event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.decode_events(delivered_topic(data_dir).stream(spark))


def bronze_transactions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into bronze, one decoded row per message."""
    table = EventTable(spark, scratch.create_folder(spark, "bronze"))
    table.ingest(delivered_topic(data_dir).stream(spark))
    return table.read()


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw transactions to a topic, and return each message's payload with its decoded fields."""
    topic = FolderTopic(f"{scratch.create_folder(spark, 'topics')}/transactions")
    topic.publish(events.encode_events(read_delivered(spark, data_dir, "tx_events")))
    return events.with_event(topic.read(spark)).select(
        F.col("payload").cast("string"), "event.*"
    )


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the topic's messages and return those routed to the dead-letter table."""
    router = MessageRouter(spark, scratch.create_folder(spark, "routed"))
    router.run(delivered_topic(data_dir).stream(spark))
    return (
        router.dead_letters.read()
        .withColumn("payload_bytes", F.length("payload"))
        .drop("payload")
    )


def stream_silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the silver transactions directly from the topic."""
    scratch_dir = scratch.create_folder(spark, "silver")
    table = VersionedTable(spark, f"{scratch_dir}/transactions")
    layers.maintain_transactions(
        _event_stream(spark, data_dir), table, f"{scratch_dir}/checkpoint"
    )
    return table.read()


def stream_gold_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the three marts from the stream of raw transactions."""
    scratch_dir = scratch.create_folder(spark, "marts")
    events_df = stream_delivered(spark, data_dir, "tx_events")
    layers.maintain_marts(
        events_df,
        BankTables.from_landed(spark, data_dir),
        f"{scratch_dir}/state",
        f"{scratch_dir}/gold",
    )
    return gold.union_marts(gold.read_layer(spark, f"{scratch_dir}/gold"))


def stream_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the SCD2 client history from a stream of extract rows, including late-arriving ones."""
    history = init_client_history(spark, data_dir)
    extracts_df = stream_delivered(spark, data_dir, "client_updates")
    layers.maintain_history(
        extracts_df, history, scratch.create_folder(spark, "checkpoint")
    )
    return scd2.format_for_export(history.read())


def stream_failure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's failure rate over one-hour windows that slide every 15 minutes."""
    return monitors.track_failure_rates(
        _event_stream(spark, data_dir), scratch.create_folder(spark, "failures")
    )


def stream_account_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's events. A session ends after more than 30 minutes of inactivity."""
    return monitors.track_sessions(
        _event_stream(spark, data_dir), scratch.create_folder(spark, "sessions")
    )


def stream_retry_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair failed payments with the successful retries that follow within ten minutes."""
    return monitors.track_retries(
        _event_stream(spark, data_dir), scratch.create_folder(spark, "retries")
    )
