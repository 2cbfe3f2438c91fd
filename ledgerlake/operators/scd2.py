"""Type-2 slowly changing dimensions: one row per key and half-open interval ``[valid_from, valid_to)``.

A null ``valid_from`` means an unknown start and sorts before every date. Incoming rows are deduplicated by key
and day before any per-key window is applied, so window partition size is bounded by the number of distinct dates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerlake.operators.ranking import keep_first, ascending_nulls_last

# Sentinel ``valid_to`` for open versions, and the delimiter between attributes in the change-detection hash.
OPEN_END = date(5999, 12, 31)
HASH_SEPARATOR = "||"


class HistoryIntegrityError(ValueError):
    """Raised when a key's intervals are not contiguous or do not end in exactly one open version."""


def valid_on(day: Column) -> Column:
    """Return a predicate for the version valid on ``day``. On a change date, the new version matches."""
    return (F.col("valid_from").isNull() | (F.col("valid_from") <= day)) & (
        F.col("valid_to") > day
    )


def format_for_export(versions: DataFrame) -> DataFrame:
    """Cast ``valid_to`` to string, since ``OPEN_END`` is out of range for pandas and many BI tools."""
    return versions.withColumn("valid_to", F.col("valid_to").cast("string"))


@dataclass(frozen=True)
class Scd2Dimension:
    """An SCD2 dimension that stores ``attributes`` and starts a new version when a ``tracked`` attribute changes."""

    key: str
    attributes: Sequence[str]
    tracked: Sequence[str]

    @property
    def fingerprint(self) -> Column:
        """MD5 of the tracked attributes. Nulls are skipped, so ``('a', null)`` equals ``(null, 'a')``."""
        return F.md5(F.concat_ws(HASH_SEPARATOR, *self.tracked))

    @property
    def _version_order(self) -> WindowSpec:
        order = [
            F.col("valid_from").asc_nulls_first(),
            "valid_to",
            "is_current",
            "hash_diff",
        ]
        return Window.partitionBy(self.key).orderBy(*order)

    def open_versions(self, df: DataFrame, valid_from: Column) -> DataFrame:
        """Convert each row to an open version starting at ``valid_from``."""
        return df.select(
            self.key,
            *self.attributes,
            valid_from.alias("valid_from"),
            self.fingerprint.alias("hash_diff"),
            F.lit(OPEN_END).alias("valid_to"),
            F.lit(True).alias("is_current"),
        )

    def observations(self, df: DataFrame, day: Column) -> DataFrame:
        """Return one candidate version per key and ``day``, keeping the first row in ascending attribute order."""
        dated_df = df.select(
            self.key, *self.attributes, day.alias("valid_from")
        ).dropna(subset=[self.key, "valid_from"])
        deduped_df = keep_first(
            dated_df, [self.key, "valid_from"], ascending_nulls_last(self.attributes)
        )
        return self.open_versions(deduped_df, F.col("valid_from"))

    def current(self, history: DataFrame) -> DataFrame:
        """Return the key and attributes of the open versions."""
        return history.where("is_current").select(self.key, *self.attributes)

    def apply(
        self, history: DataFrame, updates: DataFrame, insert_new: bool = False
    ) -> DataFrame:
        """Merge ``updates`` into ``history`` in date order and return the full history.

        Uses one shuffle regardless of the number of dates. Updates that predate a key's open version are ignored,
        as are unknown keys unless ``insert_new`` is set. The merge is idempotent.
        """
        return self.apply_marked(history, updates, insert_new).drop("is_new")

    def apply_marked(
        self,
        history: DataFrame,
        updates: DataFrame,
        insert_new: bool = False,
        then_by: Sequence[str] = (),
    ) -> DataFrame:
        """Merge like ``apply``, adding ``is_new``: true if inserted, false if previously open, null if already closed.

        ``then_by`` lists tiebreaker columns in ``updates`` for rows with the same key and day.
        """
        merged_df = self._advance(history, updates, insert_new, then_by)
        flagged_df = merged_df.withColumn("is_new", ~F.col("_stored")).drop(
            "_stored", *then_by
        )
        return history.where(~F.col("is_current")).unionByName(
            flagged_df, allowMissingColumns=True
        )

    def changes(
        self, history: DataFrame, updates: DataFrame, insert_new: bool = False
    ) -> DataFrame:
        """Return only the versions that ``apply`` closes or inserts; ``is_new`` flags the inserts."""
        flagged_df = self.apply_marked(history.where("is_current"), updates, insert_new)
        return flagged_df.where(F.col("is_new") | ~F.col("is_current"))

    def _advance(
        self,
        history: DataFrame,
        updates: DataFrame,
        insert_new: bool,
        then_by: Sequence[str],
    ) -> DataFrame:
        current_df = history.where("is_current").withColumn("_stored", F.lit(True))
        combined_df = current_df.unionByName(
            updates.withColumn("_stored", F.lit(False)), allowMissingColumns=True
        )
        order = [F.col("valid_from").asc_nulls_first(), F.desc("_stored"), *then_by]
        window = Window.partitionBy(self.key).orderBy(*order)

        is_applicable = F.bool_or("_stored").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        if insert_new:
            full_window = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            is_applicable |= ~F.bool_or("_stored").over(full_window)
        has_changed = ~F.col("hash_diff").eqNullSafe(F.lag("hash_diff").over(window))
        next_start = F.lead("valid_from").over(window)
        return (
            combined_df.withColumn("_keep", is_applicable)
            .where("_keep")
            .withColumn("_keep", has_changed)
            .where("_keep")
            .withColumns(
                {
                    "valid_to": F.coalesce(next_start, F.lit(OPEN_END)),
                    "is_current": next_start.isNull(),
                }
            )
            .drop("_keep")
        )

    def preview(self, history: DataFrame, batch: DataFrame) -> DataFrame:
        """Classify the change that ``batch`` (one update per key) would make to each key in either input."""

        def select_state(versions: DataFrame, alias: str) -> DataFrame:
            untracked_cols = [
                column for column in self.attributes if column not in self.tracked
            ]
            state = F.struct(
                "hash_diff", "valid_from", F.struct(*untracked_cols).alias("untracked")
            )
            return versions.select(self.key, state.alias(alias))

        old, new = F.col("old"), F.col("new")
        same_hash = old["hash_diff"] == new["hash_diff"]
        change_kind = (
            F.when(old.isNull(), "new")
            .when(new.isNull(), "absent")
            .when(
                same_hash & old["untracked"].eqNullSafe(new["untracked"]), "unchanged"
            )
            .when(same_hash, "name_only")
            .when(old["valid_from"] > new["valid_from"], "backdated")
            .otherwise("changed")
        )
        joined_df = select_state(history.where("is_current"), "old").join(
            select_state(batch, "new"), self.key, "full"
        )
        return joined_df.select(
            self.key,
            change_kind.alias("change_kind"),
            old["hash_diff"].alias("old_hash"),
            new["hash_diff"].alias("new_hash"),
        )

    def timeline(self, history: DataFrame) -> DataFrame:
        """Return each key's versions numbered from 1, with the previous tracked values and the duration in days."""
        return history.select(
            self.key,
            F.row_number().over(self._version_order).alias("version_no"),
            *self.tracked,
            "valid_from",
            "valid_to",
            "is_current",
            *[
                F.lag(name).over(self._version_order).alias(f"previous_{name}")
                for name in self.tracked
            ],
            F.when(~F.col("is_current"), F.datediff("valid_to", "valid_from")).alias(
                "days_valid"
            ),
        )

    def counts(self, history: DataFrame) -> DataFrame:
        """Return a single row with the total, open and closed version counts."""
        return history.agg(
            F.count("*").alias("total_versions"),
            F.count_if("is_current").alias("open_versions"),
            F.count_if(~F.col("is_current")).alias("closed_versions"),
        )

    def verify(self, history: DataFrame) -> dict[str, int]:
        """Return version counts; raise ``HistoryIntegrityError`` on a gap, overlap or invalid open version count."""
        next_version = F.lead(F.struct("valid_from")).over(self._version_order)
        is_contiguous = (
            next_version["valid_from"].eqNullSafe(F.col("valid_to"))
            & F.col("valid_to").isNotNull()
        )
        has_valid_range = F.col("valid_from").isNull() | (
            F.col("valid_from") <= F.col("valid_to")
        )
        is_valid = has_valid_range & F.when(
            next_version.isNull(), F.col("is_current")
        ).otherwise(is_contiguous & ~F.col("is_current"))
        key_stats = (
            history.withColumn("sound", is_valid.eqNullSafe(True))
            .groupBy(self.key)
            .agg(
                F.count("*").alias("versions"),
                F.count_if("is_current").alias("open"),
                F.bool_and("sound").alias("sound"),
            )
        )
        closed_count = F.col("versions") - F.col("open")
        summary = key_stats.agg(
            F.sum("versions").alias("total_versions"),
            F.sum("open").alias("open_versions"),
            F.sum(closed_count).alias("closed_versions"),
            F.count_if(closed_count > 0).alias("changed_keys"),
            F.max("versions").alias("most_versions"),
            F.count_if(~F.col("sound")).alias("broken"),
            F.min(F.when(~F.col("sound"), F.col(self.key))).alias("example"),
        )
        counts = summary.first().asDict()
        invalid_count = counts.pop("broken")
        example_key = counts.pop("example")
        if invalid_count:
            raise HistoryIntegrityError(
                f"{invalid_count} keys have inconsistent versions, among them {self.key} {example_key}"
            )
        return {name: count or 0 for name, count in counts.items()}
