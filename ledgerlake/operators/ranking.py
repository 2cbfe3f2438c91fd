"""Window-based ranking, deduplication and global row numbering."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake import scratch
from ledgerlake.operators.skew import (
    HotKeys,
    repartition_by_row_count,
    get_rows_per_task,
)
from ledgerlake.session import shuffle_partitions

SortOrder = Sequence[Column | str]

# Spark numbers output files with five digits; with more partitions, file name order would not match row order.
_MAX_SORTED_PARTITIONS = 100_000
# ``monotonically_increasing_id`` stores the row index in this many lower bits and the partition ID in the upper bits.
_INDEX_BITS = 33
# A group is treated as skewed if it exceeds this multiple of the target rows per task.
_SKEW_THRESHOLD_TASKS = 4


def ascending_nulls_last(columns: Iterable[str]) -> list[Column]:
    """Return an ascending, nulls-last sort expression for each column."""
    return [F.asc_nulls_last(name) for name in columns]


def _rank(partition_cols: Sequence[Column | str], order: SortOrder) -> Column:
    return F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))


def top_k(
    rows: DataFrame, group_cols: Sequence[str], order: SortOrder, k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based rank in ``rank_col``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), each map task emits at most ``k``
    rows per group, so shuffle cost does not grow with group size.
    """
    return rows.withColumn(rank_col, _rank(group_cols, order)).filter(
        F.col(rank_col) <= k
    )


def keep_first(rows: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in ``order``."""
    return top_k(rows, keys, order, 1, "_rank").drop("_rank")


def gather_first(
    rows: DataFrame, group_cols: Sequence[str], keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Deduplicate like ``keep_first`` and repartition by ``group_cols`` in the same shuffle.

    ``keys`` must functionally determine ``group_cols``. Group sizes are counted first, so the input should be
    cheap to scan twice. A skewed group, such as one with many duplicates, is deduplicated before it is
    repartitioned, and is split if it is still too large.
    """
    group_counts = rows.groupBy(F.xxhash64(*group_cols).alias("hash")).count()
    is_skewed = F.col("count") > _SKEW_THRESHOLD_TASKS * get_rows_per_task(
        rows.sparkSession
    )
    regular_row_count, skewed_counts = group_counts.agg(
        F.sum(F.when(~is_skewed, F.col("count"))),
        F.collect_list(F.when(is_skewed, F.struct("hash", "count"))),
    ).first()
    hot_keys = HotKeys(tuple(group_cols), dict(skewed_counts))
    deduped_df = keep_first(
        repartition_by_row_count(
            rows.filter(~hot_keys.matches), regular_row_count or 0, group_cols
        ),
        [*group_cols, *keys],
        order,
    )
    if not hot_keys:
        return deduped_df
    return deduped_df.unionByName(
        keep_first(rows.filter(hot_keys.matches), keys, order).hint(
            "rebalance", *group_cols
        )
    )


def flag_first(
    rows: DataFrame, hot_keys: HotKeys, order: SortOrder, flag_col: str
) -> DataFrame:
    """Materialize all rows, with ``flag_col`` true for the one row per key that ``keep_first`` would keep.

    Hot keys are ranked within each input partition first, so only each partition's top row is ranked globally.
    """
    salt = F.when(hot_keys.matches, F.spark_partition_id()).otherwise(0)
    flagged_df = rows.withColumn("_heat", salt).withColumn(
        flag_col, _rank([*hot_keys.keys, "_heat"], order) == 1
    )
    flagged_df = scratch.materialize(flagged_df.drop("_heat"))
    if not hot_keys:
        return flagged_df
    is_candidate = hot_keys.matches & F.col(flag_col)
    return flagged_df.filter(~is_candidate).unionByName(
        flagged_df.filter(is_candidate).withColumn(
            flag_col, _rank(hot_keys.keys, order) == 1
        )
    )


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its total row count."""

    rows: DataFrame
    total: int


def number_rows(rows: DataFrame, order: SortOrder, output_col: str) -> NumberedRows:
    """Assign consecutive 1-based row numbers in ``order`` without shuffling to a single partition.

    The rows are range-sorted and checkpointed. Each row number is the row's index within its partition plus an
    offset from the preceding partitions' row counts. The result stays sorted within and across partitions.
    """
    if shuffle_partitions(rows.sparkSession) > _MAX_SORTED_PARTITIONS:
        sorted_df = rows.repartitionByRange(
            _MAX_SORTED_PARTITIONS, *order
        ).sortWithinPartitions(*order)
    else:
        sorted_df = rows.orderBy(*order)
    indexed_df = scratch.checkpoint_partitions(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _INDEX_BITS).cast("int")
    row_index = F.col(output_col).bitwiseAND(2**_INDEX_BITS - 1)
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=1,
        )
    )
    offset = F.get(F.from_json(F.lit(json.dumps(offsets)), "array<long>"), partition_id)
    return NumberedRows(
        indexed_df.withColumn(output_col, offset + row_index),
        sum(partition_sizes.values()),
    )
