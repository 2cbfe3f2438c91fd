"""Rule-driven cleaning: validate, convert, then deduplicate by key."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.ranking import keep_first, ascending_nulls_last


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning rules for one table. Audits and the quarantine derive from the same rules, so they cannot drift.

    ``checks`` maps each rejection reason to a SQL predicate that valid rows satisfy; a null result fails the check.
    ``conversions`` maps string columns to the functions that normalise or cast them.
    """

    key: str
    checks: Mapping[str, str]
    conversions: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)

    @property
    def is_valid(self) -> Column:
        """Whether a row passes all checks; never null."""
        return F.expr(f"({self._all_checks}) IS TRUE")

    @property
    def rejection(self) -> Column:
        """The rejection reason for the first failed check, or null for a valid row."""
        return F.coalesce(
            *[
                F.when(F.expr(f"({predicate}) IS NOT TRUE"), reason)
                for reason, predicate in self.checks.items()
            ]
        )

    @property
    def _all_checks(self) -> str:
        return " AND ".join(f"({predicate})" for predicate in self.checks.values())

    def validate(self, df: DataFrame) -> DataFrame:
        """Filter to valid rows without converting them. Simple comparisons are pushed down to the Parquet scan."""
        return df.filter(self._all_checks)

    def convert(self, df: DataFrame) -> DataFrame:
        """Apply the conversions only to columns that are still strings, so that cleaning is idempotent."""
        string_columns = {name for name, dtype in df.dtypes if dtype == "string"}
        return df.withColumns(
            {
                name: converter(F.col(name))
                for name, converter in self.conversions.items()
                if name in string_columns
            }
        )

    def valid_rows(self, df: DataFrame) -> DataFrame:
        """Validate and convert rows without deduplicating. Also supports streaming DataFrames."""
        return self.convert(self.validate(df))

    def preference(self, df: DataFrame) -> list[Column]:
        """Return the deduplication sort order: non-key columns ascending, nulls last, regardless of arrival order."""
        return ascending_nulls_last(name for name in df.columns if name != self.key)

    def clean(self, df: DataFrame) -> DataFrame:
        """Validate, convert and deduplicate by key. Values from different rows are never combined."""
        return keep_first(self.valid_rows(df), [self.key], self.preference(df))
