"""Ordered per-key window computations that stay parallel under key skew.

Regular keys use a standard window. Rows with hot keys are range-partitioned into *slices* of roughly equal
size, regardless of their distribution over time. Each slice is computed independently, then combined with the
carry-over from preceding slices, which is joined from a table with one row per hot key and slice.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake import scratch
from ledgerlake.functions import utc
from ledgerlake.operators.frames import join_null_safe
from ledgerlake.operators.skew import HotKeys, transform_by_key_skew, pieces

_SLICE_COLUMN = "_slice"


def with_running_values(
    df: DataFrame,
    hot_keys: HotKeys,
    order: Sequence[str],
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running values partitioned by ``hot_keys.keys`` in ascending ``order``, which must have no ties.

    Each entry in ``totals`` adds the cumulative sum of a non-null expression, including the current row. Each
    entry in ``previous`` adds the last non-null value of an expression before the current row.
    """
    totals, previous = totals or {}, previous or {}
    return transform_by_key_skew(
        df,
        hot_keys,
        lambda regular_df: _scan(
            regular_df.withColumns({**totals, **previous}),
            hot_keys.keys,
            order,
            totals,
            previous,
        ),
        lambda hot_df: _scan_in_slices(
            hot_df.withColumns({**totals, **previous}),
            hot_keys.keys,
            order,
            totals,
            previous,
        ),
    )


def with_trailing_sums(
    df: DataFrame,
    hot_keys: HotKeys,
    time: str,
    span: timedelta,
    row_id: str,
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add per-key rolling sums over the interval ``(time - span, time]`` for each row.

    Timestamps and summed expressions must not be null. The cost per row is independent of the window size.
    """
    time_micros = F.unix_micros(time)
    span_micros = utc.to_micros(span)

    def sum_with_prefix_sums(regular_df: DataFrame) -> DataFrame:
        # Spark recomputes a sliding frame for every row, but updates an expanding frame incrementally.
        window = Window.partitionBy(*hot_keys.keys).orderBy("_instant")
        cumulative_window = window.rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        expired_window = window.rangeBetween(Window.unboundedPreceding, -span_micros)
        sums = {
            name: F.sum(name).over(cumulative_window)
            - F.coalesce(F.sum(name).over(expired_window), F.lit(0))
            for name in totals
        }
        return (
            regular_df.withColumns({**totals, "_instant": time_micros})
            .withColumns(sums)
            .drop("_instant")
        )

    def sum_with_sweep_line(hot_df: DataFrame) -> DataFrame:
        # Each row emits three events: add (+1) at its timestamp, subtract (-1) one span later, and read (0).
        # The read sorts after all adds and subtracts at the row's own timestamp.
        sign = F.col("_sign")
        events = hot_df.withColumn("_sign", F.explode(F.lit([1, -1, 0]))).withColumns(
            {
                **{name: expr * sign for name, expr in totals.items()},
                "_instant": time_micros + F.when(sign < 0, span_micros).otherwise(0),
                "_reads": sign == 0,
            }
        )
        cumulative_df = _scan_in_slices(
            events, hot_keys.keys, ["_instant", "_reads", row_id], totals, ()
        )
        return cumulative_df.filter("_reads").drop("_sign", "_instant", "_reads")

    return transform_by_key_skew(
        df, hot_keys, sum_with_prefix_sums, sum_with_sweep_line
    )


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Collection[str],
    previous: Collection[str],
) -> DataFrame:
    """Replace the columns named in ``totals`` and ``previous`` with their running values."""
    window = Window.partitionBy(*keys).orderBy(*order)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumns(
        {
            **{name: F.sum(name).over(cumulative_window) for name in totals},
            **{
                name: F.last(name, ignorenulls=True).over(preceding_window)
                for name in previous
            },
        }
    )


def _scan_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Collection[str],
    previous: Collection[str],
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to ensure both downstream computations see the same slices.
    partitioned_df = df.repartitionByRange(pieces(df.sparkSession), *keys, *order)
    sliced_df = scratch.checkpoint_partitions(
        partitioned_df.withColumn(_SLICE_COLUMN, F.spark_partition_id())
    )
    slice_keys = [*keys, _SLICE_COLUMN]

    slice_aggregates = sliced_df.groupBy(*slice_keys).agg(
        *[F.sum(name).alias(name) for name in totals],
        *[
            F.max_by(name, F.when(F.col(name).isNotNull(), F.struct(*order))).alias(
                name
            )
            for name in previous
        ],
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = slice_aggregates.select(
        *slice_keys,
        F.struct(
            *[
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
                for name in totals
            ],
            *[
                F.last(name, ignorenulls=True).over(preceding_window).alias(name)
                for name in previous
            ],
        ).alias("_carried"),
    )

    # Safe to broadcast: slices are ranges, so ``carry_df`` has fewer rows than the number of slices plus hot keys.
    joined_df = join_null_safe(
        _scan(sliced_df, slice_keys, order, totals, previous),
        F.broadcast(carry_df),
        slice_keys,
    )
    carry = F.col("_carried")
    return joined_df.withColumns(
        {
            **{name: F.col(name) + carry[name] for name in totals},
            **{name: F.coalesce(F.col(name), carry[name]) for name in previous},
        }
    ).drop(_SLICE_COLUMN, "_carried")
