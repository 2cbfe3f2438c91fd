"""Ingest topic messages into a raw event table, or route them to accepted and dead-letter tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import rules, schemas
from ledgerlake.operators.frames import union_all
from ledgerlake.sources import events, files, parquet
from ledgerlake.sources.versioned import VersionedTable
from ledgerlake.streaming import runner

_GENERATION_PREFIX = "generation_"
# Spark's file sink logs each committed batch here: a format version line, then one line per file.
_BATCH_LOG = "rows/_spark_metadata"


@dataclass(frozen=True)
class EventTable:
    """A Parquet table with one decoded row per message, including duplicates and malformed messages.

    The data and the streaming checkpoint must stay consistent, so they share a *generation* directory.
    """

    spark: SparkSession
    path: str

    def ingest(self, messages_df: DataFrame) -> None:
        """Append messages from the stream that have not been ingested yet."""
        folder = self._folder(self._generation())
        runner.write_stream_to_parquet(
            events.decode_events(messages_df), f"{folder}/rows", f"{folder}/checkpoint"
        )

    def read(self, with_metadata: bool = False) -> DataFrame:
        """Read the initial load and all committed batches, optionally including the ``_metadata`` column."""
        folder = self._folder(self._generation())
        subfolders = (
            ["initial", "rows"]
            if files.exists(self.spark, f"{folder}/initial")
            else ["rows"]
        )
        dfs = [
            parquet.read_table(self.spark, f"{folder}/{name}", schemas.TRANSACTION)
            for name in subfolders
        ]
        return union_all(
            df.select("*", "_metadata") if with_metadata else df for df in dfs
        )

    def start_with(self, initial_df: DataFrame) -> None:
        """Seed the table with events ingested elsewhere, replacing any earlier seed. Batches are appended on top."""
        folder = self._folder(self._generation())
        parquet.replace_table(
            initial_df.select(*schemas.TRANSACTION.names), f"{folder}/initial"
        )
        files.make_folder(self.spark, f"{folder}/rows")

    def continue_after(self, other: EventTable) -> None:
        """Copy the streaming checkpoint of ``other`` without its data. Call this before the first ingestion."""
        source, target = (table._folder(table._generation()) for table in (other, self))
        files.copy_text_files(
            self.spark, f"{source}/checkpoint", f"{target}/checkpoint"
        )
        log_paths = f"{source}/{_BATCH_LOG}", f"{target}/{_BATCH_LOG}"
        files.copy_text_files(
            self.spark, *log_paths, edit=lambda entry: entry.partition("\n")[0]
        )

    def counts(self) -> tuple[int, int]:
        """Count rows and distinct transaction IDs. The difference is the number of rows the silver layer must drop."""
        return tuple(self.read().agg(F.count("*"), F.count_distinct("tx_id")).first())

    def reset(self) -> None:
        """Atomically reset the data and checkpoint by starting a new generation. The old one is not deleted."""
        files.make_folder(self.spark, f"{self._folder(self._generation() + 1)}/rows")

    def _generation(self) -> int:
        names = [
            name
            for name in files.list_names(self.spark, self.path)
            if name.startswith(_GENERATION_PREFIX)
        ]
        return max(
            (int(name.removeprefix(_GENERATION_PREFIX)) for name in names), default=0
        )

    def _folder(self, generation: int) -> str:
        return f"{self.path}/{_GENERATION_PREFIX}{generation}"


def validate_messages(messages_df: DataFrame) -> DataFrame:
    """Add the decoded event fields and a rejection ``reason``, which is null for valid messages."""
    decoded_df = events.with_event(messages_df).select("*", "event.*")
    reason = F.when(F.isnull("event"), "unreadable").otherwise(
        rules.TRANSACTIONS.rejection
    )
    return decoded_df.withColumn("reason", reason).drop("event")


@dataclass(frozen=True)
class MessageRouter:
    """Routes each message to either the accepted table or the dead-letter table under ``path``."""

    spark: SparkSession
    path: str

    @property
    def accepted(self) -> VersionedTable:
        """The table of valid events, with their topic partition and offset."""
        return VersionedTable(self.spark, f"{self.path}/accepted")

    @property
    def dead_letters(self) -> VersionedTable:
        """The table of rejected messages, stored unchanged with their rejection reason."""
        return VersionedTable(self.spark, f"{self.path}/dead_letters")

    def run(self, messages_df: DataFrame) -> None:
        """Route messages from the stream that are not yet in either table."""
        df = validate_messages(messages_df).withColumn(
            "payload", F.when(F.isnotnull("reason"), F.col("payload"))
        )
        for table, routed_df in self._routes(df):
            table.create_if_missing(routed_df.schema)
        runner.run_foreach_batch(df, self._store, f"{self.path}/checkpoint")

    def _routes(
        self, validated_df: DataFrame
    ) -> list[tuple[VersionedTable, DataFrame]]:
        return [
            (
                self.accepted,
                validated_df.filter(F.isnull("reason")).drop("payload", "reason"),
            ),
            (
                self.dead_letters,
                validated_df.filter(F.isnotnull("reason")).select(
                    *schemas.MESSAGE.names, "reason"
                ),
            ),
        ]

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            for table, routed_df in self._routes(batch_df):
                if not runner.is_batch_applied(table, batch_id):
                    table.append(routed_df, {runner.BATCH_PROGRESS_KEY: batch_id})
        finally:
            batch_df.unpersist()
