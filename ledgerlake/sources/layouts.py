"""Partition layouts for tables loaded in many small batches, so each batch touches only a few partitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

IDS_PER_FOLDER_SETTING = "spark.ledgerlake.idsPerFolder"
DEFAULT_IDS_PER_FOLDER = 4_000_000

# Partition for rows with a null ID or date; it cannot collide with an ID range or day number.
NULL_PARTITION = -(2**31)

# Range numbers wrap around to cap the partition count when IDs are spread over the full 64-bit space.
_MAX_RANGES = 2**16
_FILES_PER_RANGE = 8


@dataclass(frozen=True)
class PartitionLayout:
    """SQL expressions for a row's integer partition ID (``part``) and file bucket in that partition (``files``)."""

    part: str
    files: str = "0"


def by_id_range(spark: SparkSession, key: str) -> PartitionLayout:
    """Partition into ranges of ``spark.ledgerlake.idsPerFolder`` IDs.

    IDs mostly increase, so new rows touch few existing partitions.
    """
    range_size = int(
        spark.conf.get(IDS_PER_FOLDER_SETTING, str(DEFAULT_IDS_PER_FOLDER))
    )
    partition_expr = (
        f"coalesce(pmod({key} div {range_size}, {_MAX_RANGES}), {NULL_PARTITION})"
    )
    return PartitionLayout(
        partition_expr, files=f"pmod(xxhash64({key}), {_FILES_PER_RANGE})"
    )


def by_date(column: str) -> PartitionLayout:
    """Partition by a date column, using days since the epoch as the partition ID."""
    return PartitionLayout(f"coalesce(unix_date({column}), {NULL_PARTITION})")


def by_utc_day(column: str) -> PartitionLayout:
    """Partition by the UTC day of a timestamp column, using days since the epoch as the partition ID."""
    return PartitionLayout(
        f"coalesce(floor(unix_seconds({column}) / 86400), {NULL_PARTITION})"
    )
