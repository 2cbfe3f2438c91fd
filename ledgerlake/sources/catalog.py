"""Tables registered in the session catalog for dashboards and other SQL clients."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.frames import any_null, move_keys_first
from ledgerlake.sources import files
from ledgerlake.sources.versioned import VersionedTable


class NullSortKeyError(ValueError):
    """Raised when a row being published has a null in a sort key column."""


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Namespace:
    """A catalog database called ``name``, with table data stored under ``location``."""

    spark: SparkSession
    name: str
    location: str

    def create_if_missing(self) -> None:
        location = _quote_literal(files.qualify(self.spark, self.location))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.name)} LOCATION {location}"
        )

    def qualified(self, table_name: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table_name)}"

    def read(self, table_name: str) -> DataFrame:
        return self.spark.table(self.qualified(table_name))

    def stored(self, table_name: str) -> VersionedTable:
        """Return the backing table. Its latest version is the published one, so no catalog lookup is needed."""
        return VersionedTable(self.spark, f"{self.location}/{table_name}")

    def publish(
        self, df: DataFrame, table_name: str, sort_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return it as read from the catalog.

        Rows are sorted by ``sort_keys``, which become the leading columns. Data is written to a new directory
        before the catalog is updated, so null keys or a failed write leave the existing table unchanged.
        """
        if sort_keys:
            if not df.filter(any_null(sort_keys)).isEmpty():
                raise NullSortKeyError(
                    f"Cannot publish {table_name}: one of {list(sort_keys)} holds nulls"
                )
            df = move_keys_first(df, sort_keys).orderBy(*sort_keys)
        self.stored(table_name).overwrite(df, replace_schema=True)
        return self.attach(table_name)

    def attach(self, table_name: str) -> DataFrame:
        """Register a table's latest published version in the catalog. Required in sessions with an empty catalog."""
        backing_table = self.stored(table_name)
        qualified_name = self.qualified(table_name)
        latest_version = backing_table.version()
        path = files.qualify(
            self.spark, f"{backing_table.path}/{latest_version.folders[0]}"
        )
        self.create_if_missing()
        expected_dtypes = [
            (column.name, column.dataType.simpleString())
            for column in latest_version.schema
        ]
        if (
            self.spark.catalog.tableExists(qualified_name)
            and self.read(table_name).dtypes == expected_dtypes
        ):
            self.spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION {_quote_literal(path)}"
            )
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
            self.spark.catalog.createTable(
                qualified_name, path, source="parquet", schema=latest_version.schema
            )
        return self.read(table_name)
