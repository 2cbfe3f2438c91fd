"""Scratch storage for intermediate results that must survive executor loss.

All data is written under the shared directory configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.session import is_local
from ledgerlake.sources import files

_scoped_folders: ContextVar[list[files.TemporaryFolder]] = ContextVar("made_in_scope")
_materialized: WeakSet[DataFrame] = WeakSet()


def shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = files.TemporaryFolder(spark, tempfile.gettempdir(), "ledgerlake").path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def create_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage, deleted when the enclosing ``scope`` or the application exits."""
    folder = files.TemporaryFolder(spark, shared_root(spark), f"ledgerlake-{label}")
    _scoped_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scope() -> Iterator[None]:
    """Delete the scratch directories created in a ``with`` block on exit, so they do not accumulate in loops."""
    created_folders: list[files.TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, unless they are already materialized.

    The result has a truncated lineage, supports repeated columnar scans, and has size statistics that Spark
    uses to decide whether to broadcast it.
    """
    if rows in _materialized:
        return rows
    spark = rows.sparkSession
    path = f"{create_folder(spark, 'rows')}/data"
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized.add(materialized_df)
    return materialized_df


def checkpoint_partitions(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` reliably. Unlike ``materialize``, this preserves partitions and their row order."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()
