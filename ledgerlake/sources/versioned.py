"""Versioned Parquet tables with time travel.

Each write goes to a new directory, then commits a small, numbered history entry listing the directories in the
new version. Reading a version is a single scan of those directories. An incomplete write has no entry, so it is
never visible to readers. Files are never overwritten or deleted. Concurrent writers are not supported.

A table with a ``PartitionLayout`` has one subdirectory per partition, such as an ID range or a day. A job can
then read and rewrite only the affected partitions, and the new version reuses the remaining directories.
"""

from __future__ import annotations

import json
import time
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.operators.frames import empty_frame, union_with_label, union_all
from ledgerlake.session import parquet_codec
from ledgerlake.sources import files
from ledgerlake.sources.layouts import PartitionLayout

Progress = Mapping[str, int]
Repartitioner = Callable[[DataFrame, Sequence[str]], DataFrame]

_PART, _FILE = "part", "_file"


class SchemaMismatchError(ValueError):
    """Raised when the column names or types being written do not match the table schema."""


class VersionNotFoundError(LookupError):
    """Raised when the table or the requested version does not exist."""


@dataclass(frozen=True)
class Version:
    """A commit in a table's history.

    ``progress`` tracks the position consumed from each source. It is committed with the data, so a restarted
    job knows exactly where to resume. ``new_load`` is the directory containing the rows added by this version.
    """

    columns: dict
    number: int = 0
    committed_micros: int = 0
    operation: str = "create"
    rows_written: int = 0
    table_rows: int = 0
    folders: Sequence[str] = ()
    layout: PartitionLayout | None = None
    partition_by: Sequence[str] = ()
    progress: Progress = field(default_factory=dict)
    new_load: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)

    def parts_unlike(self, other: Version) -> set[int]:
        """Return the IDs of partitions whose directories differ between the two versions."""
        return {
            _parse_partition_id(folder)
            for folder in set(self.folders) ^ set(other.folders)
        }


def _parse_partition_id(folder: str) -> int:
    """Parse the partition ID from a directory path, defaulting to 0 for tables without a layout."""
    return int(folder.partition(f"/{_PART}=")[2] or 0)


def _rebalance(rows: DataFrame, shuffle_keys: Sequence[str]) -> DataFrame:
    """Shuffle each output file's rows into one task, splitting oversized partitions."""
    return rows.hint("rebalance", *shuffle_keys)


@dataclass(frozen=True)
class VersionedTable:
    """A versioned Parquet table stored at ``path``."""

    spark: SparkSession
    path: str

    def exists(self, version_no: int = 0) -> bool:
        """Return whether the table, or the given version of it, exists."""
        return files.exists(self.spark, self._entry_path(version_no))

    def version(self, version_no: int | None = None) -> Version:
        """Return the history entry for a version, defaulting to the latest."""
        version_no = self._newest_number() if version_no is None else version_no
        if not self.exists(version_no):
            raise VersionNotFoundError(f"{self.path} has no version {version_no}")
        entry = json.loads(files.read_text(self.spark, self._entry_path(version_no)))
        return Version(
            **{
                **entry,
                "layout": entry["layout"] and PartitionLayout(**entry["layout"]),
            }
        )

    def progress(self, source: str) -> int | None:
        """Return the last committed position for ``source``, if any."""
        return self.version().progress.get(source) if self.exists() else None

    def read(
        self,
        version_no: int | None = None,
        parts: Collection[int] | None = None,
        without: int | None = None,
    ) -> DataFrame:
        """Read a snapshot of a version, defaulting to the latest. Later writes do not affect the result.

        ``parts`` limits the scan to those partitions. ``without`` excludes the directories listed by that version.
        """
        version = self.version(version_no)
        excluded = set() if without is None else set(self.version(without).folders)
        selected = [
            folder
            for folder in version.folders
            if parts is None or _parse_partition_id(folder) in parts
        ]
        return self._scan(
            version, [folder for folder in selected if folder not in excluded]
        )

    def read_new_and_old(self, version_no: int) -> tuple[DataFrame, DataFrame]:
        """Read a version as two DataFrames: the rows it added and the rows retained from earlier versions."""
        version = self.version(version_no)
        added = {
            folder
            for folder in version.folders
            if folder.partition(f"/{_PART}=")[0] == version.new_load
        }
        return self._scan(version, sorted(added)), self._scan(
            version, sorted(set(version.folders) - added)
        )

    def parts_of(self, rows: DataFrame) -> set[int]:
        """Return the partition IDs of ``rows``. This triggers a job, so the input should be cheap to recompute."""
        layout = self.version().layout or PartitionLayout("0")
        return {row[0] for row in rows.selectExpr(layout.part).distinct().collect()}

    def across_versions(self, report_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``report_fn`` to every version and union the results, with ``version_no`` as the first column."""
        reports = {
            version_no: report_fn(self.read(version_no))
            for version_no in range(self.version().number + 1)
        }
        return union_with_label(reports, "version_no").withColumn(
            "version_no", F.col("version_no").cast("long")
        )

    def history(self) -> DataFrame:
        """Return the commit history with one row per version, latest first."""
        schema = "number long, committed_micros long, operation string, rows_written long, table_rows long"
        return (
            self.spark.read.json(f"{self.path}/history", schema=schema)
            .select(
                F.col("number").alias("version_no"),
                F.timestamp_micros("committed_micros").alias("committed_at"),
                "operation",
                "rows_written",
                "table_rows",
            )
            .orderBy(F.desc("version_no"))
        )

    def create_if_missing(
        self,
        schema: StructType,
        progress: Progress | None = None,
        layout: PartitionLayout | None = None,
    ) -> None:
        """Commit an empty version 0 if the table does not exist."""
        if not self.exists():
            self._record(None, Version(schema.jsonValue(), layout=layout), progress)

    def overwrite(
        self,
        rows: DataFrame,
        replace_schema: bool = False,
        layout: PartitionLayout | None = None,
        partition_by: Sequence[str] = (),
        expected_rows: int | None = None,
        progress: Progress | None = None,
        gather: Repartitioner = _rebalance,
    ) -> Version:
        """Overwrite the table. If ``expected_rows`` is set, a row count mismatch aborts the commit.

        Pass a ``layout`` to support later merges, or ``partition_by`` for Spark's native partition pruning.
        ``gather`` repartitions the rows by the layout's partition and file bucket columns, and may also drop rows.
        """
        if layout and partition_by:
            raise ValueError("A table has either a layout or partition columns")
        parent = self.version() if self.exists() else None
        if parent and not replace_schema:
            rows = _conform(rows, parent.schema)
        base = Version(
            rows.schema.jsonValue(),
            operation="overwrite",
            layout=layout,
            partition_by=partition_by,
        )
        version = self._extend(base, rows, gather)
        if expected_rows not in (None, version.table_rows):
            raise ValueError(
                f"Wrote {version.table_rows} rows for {self.path} but expected {expected_rows}"
            )
        return self._record(parent, version, progress)

    def append(
        self, rows: DataFrame, progress: Progress | None = None, onto: int | None = None
    ) -> Version:
        """Append to version ``onto`` (default: latest) without rewriting existing data. Columns are matched by name."""
        parent = self.version()
        base = parent if onto is None else self.version(onto)
        version = self._extend(
            replace(base, operation="append"), _conform(rows, base.schema)
        )
        return self._record(parent, version, progress)

    def replace_parts(
        self,
        parts: Collection[int],
        rows: DataFrame,
        progress: Progress | None = None,
        staying: DataFrame | None = None,
    ) -> Version:
        """Overwrite the partitions in ``parts`` with ``rows``. Rows belonging to other partitions are appended.

        ``staying`` holds existing rows to retain from ``parts``. They are already grouped by file, so they are
        written without a shuffle.
        """
        parent = self.version()
        retained_folders = [
            folder
            for folder in parent.folders
            if _parse_partition_id(folder) not in parts
        ]
        retained_count = parent.table_rows if retained_folders else 0
        if 0 < len(retained_folders) < len(parent.folders):
            retained_count -= self.read(parent.number, parts).count()
        base = replace(
            parent,
            operation="merge",
            folders=retained_folders,
            table_rows=retained_count,
        )
        if staying is not None:
            base = self._extend(
                base, _conform(staying, parent.schema), gather=lambda df, _: df
            )
        version = self._extend(base, _conform(rows, parent.schema))
        return self._record(
            parent,
            replace(version, rows_written=version.table_rows - retained_count),
            progress,
        )

    def add_column(
        self, name: str, data_type: str, progress: Progress | None = None
    ) -> Version:
        """Add a column that is null for all existing rows. No data is rewritten."""
        parent = self.version()
        schema_json = parent.schema.add(name, data_type).jsonValue()
        version = replace(
            parent,
            operation="add_column",
            columns=schema_json,
            rows_written=0,
            new_load=None,
        )
        return self._record(parent, version, progress)

    def _extend(
        self, base: Version, rows: DataFrame, gather: Repartitioner = _rebalance
    ) -> Version:
        """Write and count ``rows`` in one pass, and return ``base`` with the new load's directories added."""
        load = f"data/{files.unique_name('load')}"
        partition_by = base.partition_by
        observation = Observation()
        if base.layout:
            keyed_df = rows.withColumns(
                {_PART: F.expr(base.layout.part), _FILE: F.expr(base.layout.files)}
            )
            rows = gather(keyed_df, [_PART, _FILE]).drop(_FILE)
            partition_by = [_PART]
        output_df = rows.observe(observation, F.count("*").alias("rows"))
        output_df.write.partitionBy(*partition_by).parquet(
            f"{self.path}/{load}", compression=parquet_codec(self.spark)
        )
        count = observation.get["rows"]
        new_folders = [load] if count or not base.folders else []
        if base.layout:
            new_folders = [
                f"{load}/{name}"
                for name in files.list_names(self.spark, f"{self.path}/{load}")
            ]
        all_folders = [*base.folders, *new_folders]
        return replace(
            base,
            folders=all_folders,
            new_load=load,
            rows_written=count,
            table_rows=base.table_rows + count,
        )

    def _record(
        self, parent: Version | None, version: Version, progress: Progress | None = None
    ) -> Version:
        version = replace(
            version,
            number=parent.number + 1 if parent else 0,
            committed_micros=max(
                time.time_ns() // 1000, parent.committed_micros if parent else 0
            ),
            progress={**version.progress, **(progress or {})},
        )
        files.create_text(
            self.spark, self._entry_path(version.number), json.dumps(asdict(version))
        )
        return version

    def _scan(self, version: Version, folders: Sequence[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        reader = self.spark.read.schema(version.schema)
        if not paths:
            return empty_frame(self.spark, version.schema)
        if not version.partition_by:
            return reader.parquet(*paths)
        # Spark's partition discovery handles one root path at a time and moves partition columns to the end.
        return union_all(map(reader.parquet, paths)).select(*version.schema.names)

    def _newest_number(self) -> int:
        # Version numbers are contiguous, so use exponential search instead of listing a long history.
        upper_bound = 1
        while self.exists(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=lambda n: not self.exists(n),
            )
            - 1
        )

    def _entry_path(self, version_no: int) -> str:
        return f"{self.path}/history/{version_no:012d}.json"


def _conform(rows: DataFrame, schema: StructType) -> DataFrame:
    expected_dtypes = [
        (column.name, column.dataType.simpleString()) for column in schema
    ]
    if sorted(rows.dtypes) != sorted(expected_dtypes):
        raise SchemaMismatchError(
            f"The table has the columns {expected_dtypes}, but the rows have {rows.dtypes}"
        )
    return rows.select(*schema.names)
