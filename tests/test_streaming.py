"""Tests that streaming results match batch SQL over the full input, regardless of micro-batching and restarts."""

from __future__ import annotations

import random
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ledgerlake.bank import BankTables
from ledgerlake.operators import scd2
from ledgerlake.plans import gold
from ledgerlake.plans.history import ClientHistory
from ledgerlake.rules import CLIENT_HISTORY
from ledgerlake.session import temporary_settings
from ledgerlake.sources import events, files, layouts, parquet
from ledgerlake.sources.topics import FolderTopic
from ledgerlake.sources.versioned import VersionedTable
from ledgerlake.sqltext import load_statement
from ledgerlake.streaming import layers, monitors, runner
from ledgerlake.streaming.ingest import EventTable, MessageRouter
from tests import odd_tables
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    assert_matches_sql,
    assert_same_rows,
    inject_task_failure,
    make_df,
    collect_tuples,
)

NUM_BATCHES = 3


@dataclass
class MicroBatchFeed:
    """Test source that splits a shuffled edge-case table into files, one per micro-batch."""

    spark: SparkSession
    table: str
    folder: Path

    def deliver(self, batch_index):
        rows = odd_tables.generate_edge_case_rows()[self.table]
        random.Random(5).shuffle(rows)
        odd_tables.write_file(
            self.folder / f"{batch_index}.parquet",
            self.table,
            rows[batch_index::NUM_BATCHES],
        )
        return len(rows[batch_index::NUM_BATCHES])

    def send(self, *rows):
        odd_tables.write_file(
            self.folder / f"{files.unique_name('sent')}.parquet", self.table, list(rows)
        )
        return self.stream()

    def stream(self):
        return parquet.stream_table(
            self.spark,
            str(self.folder),
            parquet.DELIVERED_TABLES[self.table],
            batch_bytes=1,
        )


def make_payment(tx_id, minute=0, account_id=1, amount=10.0):
    ts = datetime(2024, 1, 1) + timedelta(minutes=minute)
    return tx_id, account_id, amount, "purchase", "shop", "completed", ts.isoformat()


@pytest.fixture
def messages(spark, tmp_path):
    return MicroBatchFeed(spark, "tx_messages", tmp_path / "feed")


def run_with_restarts(monkeypatch, feed, job, *tables):
    """Run ``job`` over all batches, failing and restarting the second right after each of ``tables`` commits.

    This is the worst case for recovery: the write is committed but not checkpointed, so Spark replays the batch.
    """
    original_create_text = files.create_text
    pending_tables = list(tables)

    def commit_then_fail(spark, path, text):
        original_create_text(spark, path, text)
        if pending_tables and f"/{pending_tables[0]}/history/" in path:
            pending_tables.pop(0)
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    feed.deliver(0)
    job(feed.stream())
    for batch_index in range(1, NUM_BATCHES):
        feed.deliver(batch_index)
    monkeypatch.setattr(files, "create_text", commit_then_fail)
    for _ in tables:
        with pytest.raises(StreamingQueryException, match=INJECTED_FAILURE_MESSAGE):
            job(feed.stream())
    job(feed.stream())
    return job(feed.stream())


def test_ingestion_resumes_and_resets(spark, odd, messages, tmp_path):
    table = EventTable(spark, f"{tmp_path}/bronze")
    first_batch_count = messages.deliver(0)
    for _ in range(2):
        table.ingest(messages.stream())
        assert table.counts()[0] == first_batch_count

    messages.deliver(1)
    last_message = collect_tuples(spark.read.parquet(f"{messages.folder}/1.parquet"))[
        -1
    ]
    stream = messages.stream().select("payload", "msg_partition", "msg_offset")
    with pytest.raises(StreamingQueryException, match=INJECTED_FAILURE_MESSAGE):
        table.ingest(
            inject_task_failure(
                stream,
                f"msg_partition = {last_message[0]} AND msg_offset = {last_message[1]}",
            )
        )
    assert table.counts()[0] == first_batch_count

    messages.deliver(2)
    table.ingest(messages.stream())
    assert_matches_sql(table.read(), load_statement("bronze_transactions_stream"), odd)
    table.reset()
    assert table.counts() == (0, 0)
    table.ingest(messages.stream())
    assert_matches_sql(table.read(), load_statement("bronze_transactions_stream"), odd)


def test_routes_each_message_to_exactly_one_table(
    spark, odd, messages, tmp_path, monkeypatch
):
    router = MessageRouter(spark, f"{tmp_path}/routed")
    run_with_restarts(monkeypatch, messages, router.run, "accepted", "dead_letters")
    source_df = parquet.read_delivered(spark, odd, "tx_messages")
    key_cols = ["msg_partition", "msg_offset"]
    dead_letters_df = router.dead_letters.read()
    assert_same_rows(
        router.accepted.read().select(key_cols).union(dead_letters_df.select(key_cols)),
        source_df.select(key_cols),
    )
    assert_same_rows(
        dead_letters_df.drop("reason"),
        source_df.join(dead_letters_df, key_cols, "left_semi"),
    )
    payload_sizes_df = dead_letters_df.withColumn(
        "payload_bytes", F.length("payload")
    ).drop("payload")
    assert_matches_sql(payload_sizes_df, load_statement("stream_dead_letters"), odd)


def test_silver_transactions_match_sql_after_restarts(
    spark, odd, messages, tmp_path, monkeypatch
):
    table = VersionedTable(spark, f"{tmp_path}/transactions")

    def run_job(stream):
        layers.maintain_transactions(
            events.decode_events(stream), table, f"{tmp_path}/checkpoint"
        )

    run_with_restarts(monkeypatch, messages, run_job, "transactions")
    assert_matches_sql(table.read(), load_statement("stream_silver_transactions"), odd)


def test_marts_match_sql_after_restarts(spark, odd, tmp_path, monkeypatch):
    def run_job(stream):
        layers.maintain_marts(
            stream,
            BankTables.from_landed(spark, odd),
            f"{tmp_path}/state",
            f"{tmp_path}/gold",
        )

    feed = MicroBatchFeed(spark, "tx_events", tmp_path / "feed")
    run_with_restarts(monkeypatch, feed, run_job, "transactions", "totals", "summaries")
    assert_matches_sql(
        gold.union_marts(gold.read_layer(spark, f"{tmp_path}/gold")),
        load_statement("mart_rows"),
        odd,
    )


def test_marts_reflect_account_ownership_changes_between_runs(spark, odd, tmp_path):
    feed = MicroBatchFeed(spark, "tx_events", tmp_path / "feed")
    bank = BankTables.from_landed(spark, odd)
    initial_tables = {
        "clients": bank.clients,
        "accounts": bank.accounts.withColumn("client_id", F.lit(1).cast("long")),
    }
    for batch_index, snapshot in enumerate(
        [BankTables(initial_tables.get, cleaned=True), bank, bank]
    ):
        feed.deliver(batch_index)
        layers.maintain_marts(
            feed.stream(), snapshot, f"{tmp_path}/state", f"{tmp_path}/gold"
        )
    assert_matches_sql(
        gold.union_marts(gold.read_layer(spark, f"{tmp_path}/gold")),
        load_statement("mart_rows"),
        odd,
    )


def test_marts_handle_extreme_amount_and_recompute_only_affected_clients(
    spark, tmp_path
):
    dimension_rows = {
        "client_extract": [(key, "name", "city", "mass") for key in (1, 11)],
        "account_extract": [(key, key, "debit", 0.0) for key in (1, 11)],
    }
    bank = BankTables.from_landed(
        spark, odd_tables.write_tables(tmp_path, **dimension_rows)
    )
    feed = MicroBatchFeed(spark, "tx_events", tmp_path / "feed")
    with temporary_settings(spark, {layouts.IDS_PER_FOLDER_SETTING: "10"}):
        for batch in (
            [make_payment(1, amount=1e32), make_payment(2, account_id=11)],
            [make_payment(3, account_id=11)],
        ):
            layers.maintain_marts(
                feed.send(*batch), bank, f"{tmp_path}/state", f"{tmp_path}/gold"
            )
    top_clients_df = gold.read_mart(spark, f"{tmp_path}/gold", "top_clients")
    assert_same_rows(
        top_clients_df.select("client_id", "revenue", "rank_in_city"),
        [(1, 1e32, 1), (11, 20.0, 2)],
    )
    assert VersionedTable(spark, f"{tmp_path}/state/totals").version().rows_written == 2


def test_marts_exist_before_the_first_event(spark, odd, tmp_path):
    feed = MicroBatchFeed(spark, "tx_events", tmp_path / "feed")
    feed.folder.mkdir()
    layers.maintain_marts(
        feed.stream(),
        BankTables.from_landed(spark, odd),
        f"{tmp_path}/state",
        f"{tmp_path}/gold",
    )
    assert gold.union_marts(gold.read_layer(spark, f"{tmp_path}/gold")).isEmpty()


def test_client_history_is_valid_after_every_batch(spark, odd, tmp_path, monkeypatch):
    history = ClientHistory.in_layer(spark, str(tmp_path))
    history.initialise(BankTables.from_landed(spark, odd).clients)

    def run_job(stream):
        layers.maintain_history(stream, history, f"{tmp_path}/state")

    feed = MicroBatchFeed(spark, "client_updates", tmp_path / "feed")
    run_with_restarts(
        monkeypatch, feed, run_job, "client_observations", "client_history"
    )
    assert_matches_sql(
        scd2.format_for_export(history.read()), load_statement("scd2_replay"), odd
    )
    for version_number in range(history.table.version().number + 1):
        CLIENT_HISTORY.verify(history.table.read(version_number))


@pytest.mark.parametrize(
    ("monitor", "tables", "expected"),
    [
        (monitors.track_failure_rates, ["seen", "windows"], "stream_failure_windows"),
        (monitors.track_sessions, ["seen", "sessions"], "stream_account_sessions"),
        (monitors.track_retries, ["seen", "pairs"], "stream_retry_pairs"),
    ],
)
def test_monitors_match_sql_after_restarts(
    odd, messages, tmp_path, monkeypatch, monitor, tables, expected
):
    def run_job(stream):
        return monitor(events.decode_events(stream), f"{tmp_path}/monitor")

    result = run_with_restarts(monkeypatch, messages, run_job, *tables)
    assert not result.isEmpty()
    assert_matches_sql(result, load_statement(expected), odd)


def test_retry_tracking_recovers_from_failed_batch(spark, odd, messages, tmp_path):
    messages.deliver(0)
    monitors.track_retries(
        events.decode_events(messages.stream()), f"{tmp_path}/monitor"
    )
    for batch_index in range(1, NUM_BATCHES):
        messages.deliver(batch_index)
    failing_stream = inject_task_failure(
        messages.stream().select("payload", "msg_offset"), "msg_offset > 500"
    )
    with pytest.raises(StreamingQueryException, match=INJECTED_FAILURE_MESSAGE):
        monitors.track_retries(
            events.decode_events(failing_stream), f"{tmp_path}/monitor"
        )
    retry_pairs_df = monitors.track_retries(
        events.decode_events(messages.stream()), f"{tmp_path}/monitor"
    )
    assert_matches_sql(retry_pairs_df, load_statement("stream_retry_pairs"), odd)


def test_is_batch_applied_raises_when_batch_id_resets(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.create_if_missing(spark.range(1).schema, {runner.BATCH_PROGRESS_KEY: 4})
    assert runner.is_batch_applied(table, 4) and not runner.is_batch_applied(table, 5)
    with pytest.raises(RuntimeError, match="started over"):
        runner.is_batch_applied(table, 0)


@pytest.mark.parametrize(
    "monitor",
    [monitors.track_failure_rates, monitors.track_sessions, monitors.track_retries],
)
def test_monitor_prunes_unaffected_date_partitions(spark, tmp_path, monitor):
    feed = MicroBatchFeed(spark, "tx_events", tmp_path / "feed")
    monitor(feed.send(make_payment(1)), f"{tmp_path}/monitor")
    # Corrupt the first day's files so that any attempt to read them fails.
    for data_file in (tmp_path / "monitor").glob("*/data/*/part=*/*.parquet"):
        data_file.write_bytes(b"spoiled by the test")
    monitor(feed.send(make_payment(2, minute=10 * 24 * 60)), f"{tmp_path}/monitor")


def test_late_event_merges_sessions_spanning_multiple_days(spark, tmp_path):
    feed = MicroBatchFeed(spark, "tx_events", tmp_path / "feed")
    last_minute = 200 * 30
    payments = [
        make_payment(minute, minute)
        for minute in [*range(0, last_minute + 1, 30), last_minute + 60]
    ]
    assert (
        monitors.track_sessions(feed.send(*payments), f"{tmp_path}/monitor").count()
        == 2
    )
    merged_df = monitors.track_sessions(
        feed.send(make_payment(-1, last_minute + 30), payments[0]),
        f"{tmp_path}/monitor",
    )
    assert collect_tuples(merged_df.select("session_start", "event_count")) == [
        (datetime(2024, 1, 1), 203)
    ]


def test_stream_with_trigger_interval_runs_until_stopped(spark, messages, tmp_path):
    table = EventTable(spark, f"{tmp_path}/bronze")
    initial_count = messages.deliver(0)
    with temporary_settings(
        spark, {runner.TRIGGER_INTERVAL_SETTING: "1 second"}
    ), ThreadPoolExecutor() as pool:
        ingest_future = pool.submit(table.ingest, messages.stream())
        while not spark.streams.active and not ingest_future.done():
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            FolderTopic(str(messages.folder)).publish(
                make_df(spark, "payload binary", [(b"{}",)])
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert ingest_future.result() is None and table.counts()[0] == initial_count + 1
