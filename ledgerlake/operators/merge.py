"""Operators for merging source rows into a target table.

The operators return a *change set* rather than the merged table: the new rows, plus the target rows they replace
flagged as ``retired``. ``apply_changes`` then rewrites only the partitions with deleted rows. The target is only
ever filtered by the source keys, so it is not shuffled as long as those keys are small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake import scratch
from ledgerlake.operators.frames import join_null_safe
from ledgerlake.sources.versioned import Progress, Version, VersionedTable

RETIRED = "retired"


class AmbiguousSourceError(ValueError):
    """Raised when a merge source contains duplicate keys."""


def as_inserts(df: DataFrame) -> DataFrame:
    """Return a change set that inserts the rows of ``df``."""
    return df.withColumn(RETIRED, F.lit(False))


def as_deletes(df: DataFrame) -> DataFrame:
    """Return a change set that deletes the rows of ``df`` from the target."""
    return df.withColumn(RETIRED, F.lit(True))


def merge_update(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    condition: Column,
    assignments: Mapping[str, Column],
) -> DataFrame:
    """Return the change set for SQL's ``MERGE ... WHEN MATCHED AND condition THEN UPDATE SET assignments``.

    Expressions refer to target columns unqualified and to source columns as ``source.name``. The source is
    eagerly checked for duplicate keys, so pass one that is cheap to read twice.
    """
    duplicate = source_df.groupBy(*keys).count().filter(F.col("count") > 1).first()
    if duplicate:
        raise AmbiguousSourceError(
            f"The source has several rows for one key: {duplicate.asDict()}"
        )
    matched_df = target_df.join(
        source_df.select(*keys, F.struct(*source_df.columns).alias("source")),
        list(keys),
    )
    updated_columns = [
        assignments.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name)
        for f in target_df.schema
    ]
    preimage = F.struct(*target_df.columns, F.lit(True).alias(RETIRED))
    postimage = F.struct(*updated_columns, F.lit(False).alias(RETIRED))
    return matched_df.filter(condition).select(F.inline(F.array(preimage, postimage)))


def upsert_by_preference(
    target_df: DataFrame, source_df: DataFrame, key: str, order_by: Sequence[Column]
) -> DataFrame:
    """Return the change set for an upsert that keeps the first row per key according to ``order_by``.

    Both sides must have unique, non-null keys, and ties keep the target row. The upsert is therefore idempotent
    and independent of batch order.

    Keys are mostly increasing, and those above the target's maximum are inserted directly. The rest are first
    matched against the target's key column alone, so only keys that already exist are joined to full target rows.
    """
    max_target_key = target_df.agg(F.max(key)).first()[0]
    if max_target_key is None:
        return as_inserts(source_df)
    source_df = scratch.materialize(source_df)
    is_above_max = F.col(key) > max_target_key
    candidate_keys_df = scratch.materialize(source_df.filter(~is_above_max).select(key))
    matched_keys_df = scratch.materialize(
        target_df.select(key).join(candidate_keys_df, key, "left_semi")
    )
    candidates_df = as_inserts(source_df.filter(~is_above_max)).unionByName(
        as_deletes(target_df.join(matched_keys_df, key, "left_semi"))
    )
    is_preferred = (
        F.row_number().over(Window.partitionBy(key).orderBy(*order_by, F.desc(RETIRED)))
        == 1
    )
    changes_df = (
        candidates_df.withColumn("_wins", is_preferred)
        .filter(F.col("_wins") != F.col(RETIRED))
        .drop("_wins")
    )
    return as_inserts(source_df.filter(is_above_max)).unionByName(changes_df)


class MergeResult(NamedTuple):
    """The table version committed by a merge, and its materialized change set."""

    version: Version
    changes: DataFrame


def apply_changes(
    table: VersionedTable,
    changes_df: DataFrame,
    keys: Sequence[str],
    progress: Progress | None = None,
) -> MergeResult:
    """Commit a change set as the table's next version. Partitions with only inserts get an additional directory."""
    changes_df = scratch.materialize(changes_df)
    deletes_df = changes_df.filter(RETIRED)
    inserts_df = changes_df.filter(~F.col(RETIRED)).drop(RETIRED)
    partitions = table.parts_of(deletes_df)
    if not partitions:
        return MergeResult(
            table.replace_parts(partitions, inserts_df, progress), changes_df
        )
    # Materialize the deleted keys separately so the join is planned from their size, not the whole change set's.
    retained_df = join_null_safe(
        table.read(parts=partitions),
        scratch.materialize(deletes_df.select(*keys)),
        keys,
        "left_anti",
    )
    return MergeResult(
        table.replace_parts(partitions, inserts_df, progress, staying=retained_df),
        changes_df,
    )


def read_with_change_kind(
    table: VersionedTable, merge_result: MergeResult, key: str
) -> DataFrame:
    """Read ``table`` after a merge, adding a ``change_kind`` of ``inserted``, ``replaced`` or ``kept``.

    Rows added by the merge are stored in separate directories, so unchanged rows need no join.
    """
    added_df, retained_df = table.read_new_and_old(merge_result.version.number)
    replaced_keys_df = (
        merge_result.changes.filter(RETIRED)
        .select(key, F.lit("replaced").alias("change_kind"))
        .distinct()
    )
    labelled_df = added_df.join(
        scratch.materialize(replaced_keys_df), key, "left"
    ).fillna("inserted", ["change_kind"])
    return labelled_df.unionByName(retained_df.withColumn("change_kind", F.lit("kept")))


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys ``added``, ``removed`` or ``changed`` between snapshots, with ``old_`` and ``new_`` values."""
    value_columns = [name for name in old_df.columns if name not in keys]
    joined_df = old_df.select(*keys, F.struct(*value_columns).alias("old")).join(
        new_df.select(*keys, F.struct(*value_columns).alias("new")), list(keys), "full"
    )
    change_kind = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return joined_df.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        *keys,
        change_kind.alias("change_kind"),
        *[
            F.col(side)[name].alias(f"{side}_{name}")
            for name in value_columns
            for side in ("old", "new")
        ],
    )
