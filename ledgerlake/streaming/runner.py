"""Helpers for running a streaming query until all available data is processed.

If ``spark.ledgerlake.triggerInterval`` is set (e.g. ``5 minutes``), the query triggers at that interval until stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgerlake import scratch
from ledgerlake.session import parquet_codec
from ledgerlake.sources import files
from ledgerlake.sources.versioned import VersionedTable

TRIGGER_INTERVAL_SETTING = "spark.ledgerlake.triggerInterval"

# Progress key under which a table records its last committed micro-batch id.
BATCH_PROGRESS_KEY = "batch"


def write_stream_to_parquet(df: DataFrame, path: str, checkpoint: str) -> None:
    """Append a stream to a Parquet table exactly once. Readers of ``path`` see only committed batches."""
    files.make_folder(df.sparkSession, path)
    writer = df.writeStream.format("parquet").options(
        path=path, compression=parquet_codec(df.sparkSession)
    )
    _run_stream(df, writer, checkpoint)


def run_foreach_batch(
    df: DataFrame, handler: Callable[[DataFrame, int], object], checkpoint: str
) -> list[int]:
    """Call ``handler(batch_df, batch_id)`` for each micro-batch and return the processed batch ids.

    The last batch may be replayed after a restart.
    """
    batch_ids = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope():
            handler(batch_df, batch_id)
        batch_ids.append(batch_id)

    _run_stream(df, df.writeStream.foreachBatch(process_batch), checkpoint)
    return batch_ids


def is_batch_applied(table: VersionedTable, batch_id: int) -> bool:
    """Return whether this micro-batch was already committed to ``table`` before a restart."""
    last_batch_id = table.progress(BATCH_PROGRESS_KEY)
    if last_batch_id is not None and batch_id < last_batch_id:
        raise RuntimeError(
            f"{table.path} is at batch {last_batch_id}, but its stream started over at batch {batch_id}"
        )
    return batch_id == last_batch_id


def _run_stream(df: DataFrame, writer: DataStreamWriter, checkpoint: str) -> None:
    interval = df.sparkSession.conf.get(TRIGGER_INTERVAL_SETTING, None)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", checkpoint).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
