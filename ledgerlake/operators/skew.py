"""Hot key detection, and skew-aware joins and aggregations.

Classifying a key as hot only affects how work is distributed. It never changes the result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from math import ceil, isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake import scratch
from ledgerlake.session import shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.ledgerlake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
ROWS_PER_TASK_SETTING = "spark.ledgerlake.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

_SAMPLED_ROWS_PER_HOT_KEY = 100
_PAIRS_PER_HOT_ROW = 10
_SALT_COLUMN = "_salt"
_BAND_COLUMNS = ("_right_band", "_left_band")

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class HotKeys:
    """A table's key columns and the relative sizes of its hot keys, indexed by hash. Falsy if no key is hot."""

    keys: tuple[str, ...]
    sizes: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def find(cls, df: DataFrame, *keys: str) -> HotKeys:
        """Estimate from a sample which keys have at least ``spark.ledgerlake.hotKeyRows`` rows.

        This triggers a job, so pass a materialized table, from which only the key columns are read. The result is
        capped at the ``pieces`` most frequent keys, since any other has under a quarter of an average task's rows.
        """
        threshold = _get_hot_key_threshold(df.sparkSession)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        hot_key_counts = (
            df.select(*keys)
            .sample(fraction, seed=0)
            .groupBy(F.xxhash64(*keys).alias("hash"))
            .count()
            .filter(F.col("count") >= threshold * fraction)
            .orderBy(F.desc("count"), "hash")
            .limit(pieces(df.sparkSession))
        )
        return cls(keys, dict(hot_key_counts.collect()))

    def __bool__(self) -> bool:
        return bool(self.sizes)

    @cached_property
    def matches(self) -> Column:
        """A predicate that is true for rows with a hot key; never null."""
        return self._is_among(self.sizes) if self else F.lit(False)

    def salts(self, total_salts: int) -> Column:
        """Return the salt count for each row's key: a hot key's share of ``total_salts`` rounded up, otherwise 1."""
        total_size = sum(self.sizes.values())
        hashes_by_salt_count = defaultdict(list)
        for key_hash, size in self.sizes.items():
            hashes_by_salt_count[ceil(total_salts * size / total_size)].append(key_hash)
        # There are few distinct salt counts even with many keys, and each needs only one hash set lookup.
        return F.coalesce(
            *[
                F.when(self._is_among(hashes), salt_count)
                for salt_count, hashes in hashes_by_salt_count.items()
            ],
            F.lit(1),
        )

    def _is_among(self, hashes: Iterable[int]) -> Column:
        columns_sql = ", ".join(f"`{key}`" for key in self.keys)
        hashes_sql = ", ".join(f"{value}L" for value in hashes)
        return F.expr(f"xxhash64({columns_sql}) IN ({hashes_sql})")


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def pieces(spark: SparkSession) -> int:
    """Return the number of buckets for hot key rows: several per task, so that hashing distributes them evenly."""
    return 4 * shuffle_partitions(spark)


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target average row count for tasks that sort their input."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def repartition_by_row_count(
    df: DataFrame, row_count: int, keys: Sequence[str]
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with ``row_count`` to keep task size stable.

    By default, Spark caps the count at the session's shuffle partitions and sizes partitions by compressed bytes.
    """
    spark = df.sparkSession
    num_partitions = ceil(row_count / get_rows_per_task(spark))
    if num_partitions <= min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return df.repartition(*keys)
    return df.repartition(num_partitions, *keys)


def salted_join(
    df: DataFrame,
    dim_df: DataFrame,
    hot_keys: HotKeys,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``dim_df`` on ``hot_keys.keys``, salting hot keys to distribute them across tasks.

    Rows with a hot key are salted by ``spread_by``, a high-cardinality column, and only that key's dimension
    rows are replicated for each salt. The hot keys share a few salts per task in total, so a small dimension
    stays small. No broadcast hint is applied: Spark broadcasts automatically when either side is small
    enough. ``how`` must be an inner, left, left semi or left anti join.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would repeat the dimension rows that match nothing"
        )
    if not hot_keys:
        return df.join(dim_df, list(hot_keys.keys), how)
    salt_count = hot_keys.salts(pieces(df.sparkSession))
    salted_df = df.withColumn(_SALT_COLUMN, F.pmod(F.xxhash64(spread_by), salt_count))
    # Align the join key types, since equal values of different types can hash differently.
    replicated_df = dim_df.withColumns(
        {key: F.col(key).try_cast(df.schema[key].dataType) for key in hot_keys.keys}
    )
    replicated_df = replicated_df.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [*hot_keys.keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two materialized tables of distinct rows, handling key skew on either or both sides.

    Uses a fragment-and-replicate join: a large per-key cross product is split into a grid whose cells are joined
    in parallel. Each row is hashed to one band on its own side and replicated across all bands of the other side.
    """
    spark = left.sparkSession
    rows_per_band = isqrt(_PAIRS_PER_HOT_ROW * _get_hot_key_threshold(spark))
    tagged_keys_df = left.select(*keys, F.lit(1).alias("_left")).unionByName(
        right.select(*keys, F.lit(0).alias("_left"))
    )
    band_counts = F.struct(
        *[
            F.ceil(F.count_if(F.col("_left") == side) / rows_per_band).alias(name)
            for side, name in enumerate(_BAND_COLUMNS)
        ]
    )
    grids = tagged_keys_df.groupBy(*keys).agg(band_counts.alias("_grid"))
    skewed_grids = scratch.materialize(
        grids.filter(
            F.col(f"_grid.{_BAND_COLUMNS[0]}") * F.col(f"_grid.{_BAND_COLUMNS[1]}") > 1
        )
    )

    def replicate_to_grid(
        df: DataFrame, band_col: str, other_band_col: str
    ) -> DataFrame:
        band_count, other_band_count = (
            F.coalesce(F.col("_grid")[name], F.lit(1))
            for name in (band_col, other_band_col)
        )
        return (
            df.join(skewed_grids, list(keys), "left")
            .withColumn(band_col, F.pmod(F.xxhash64(*df.columns), band_count))
            .withColumn(
                other_band_col, F.explode(F.sequence(F.lit(0), other_band_count - 1))
            )
            .drop("_grid")
            .repartition(shuffle_partitions(spark), *keys, *_BAND_COLUMNS)
        )

    joined_df = replicate_to_grid(left, *reversed(_BAND_COLUMNS)).join(
        replicate_to_grid(right, *_BAND_COLUMNS).hint("merge"), [*keys, *_BAND_COLUMNS]
    )
    return joined_df.drop(*_BAND_COLUMNS)


def transform_by_key_skew(
    df: DataFrame,
    hot_keys: HotKeys,
    regular_transform: Transform,
    hot_transform: Transform,
) -> DataFrame:
    """Apply ``hot_transform`` to hot keys and ``regular_transform`` to the rest, evaluating ``df`` only once."""
    if not hot_keys:
        return regular_transform(df)
    materialized_df = scratch.materialize(df)
    return regular_transform(materialized_df.filter(~hot_keys.matches)).unionByName(
        hot_transform(materialized_df.filter(hot_keys.matches))
    )


def with_aggregates(
    df: DataFrame,
    hot_keys: HotKeys,
    spread_by: str,
    levels: Mapping[tuple[str, ...], Mapping[str, Column]],
) -> DataFrame:
    """Add aggregate columns computed per key, or per subgroup within each key.

    ``levels`` maps additional grouping columns to the aggregates at that level; grouping columns must not contain
    nulls. Regular keys need one shuffle for all levels. Hot keys are aggregated first and joined back.

    A task buffers its rows once per sort order. The input is counted to keep tasks small, so pass a
    materialized table.
    """

    def aggregate_with_windows(regular_df: DataFrame) -> DataFrame:
        # Sorting by the first subgroup level also satisfies the key-level window, which saves a sort.
        subgroup_cols = next(filter(None, levels), ())
        regular_df = repartition_by_row_count(
            regular_df, df.count(), hot_keys.keys
        ).sortWithinPartitions(*hot_keys.keys, *subgroup_cols)
        for extra_cols, aggregates in levels.items():
            window = Window.partitionBy(*hot_keys.keys, *extra_cols)
            regular_df = regular_df.withColumns(
                {name: expr.over(window) for name, expr in aggregates.items()}
            )
        return regular_df

    def aggregate_with_joins(hot_df: DataFrame) -> DataFrame:
        joined_df = hot_df
        for extra_cols, aggregates in levels.items():
            agg_df = hot_df.groupBy(*hot_keys.keys, *extra_cols).agg(
                *[expr.alias(name) for name, expr in aggregates.items()]
            )
            joined_df = salted_join(
                joined_df,
                agg_df,
                (
                    HotKeys.find(hot_df, *hot_keys.keys, *extra_cols)
                    if extra_cols
                    else hot_keys
                ),
                spread_by,
            )
        return joined_df

    return transform_by_key_skew(
        df, hot_keys, aggregate_with_windows, aggregate_with_joins
    )
