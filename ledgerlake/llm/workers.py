"""Helpers for running this package's Python code on Spark executors."""

from __future__ import annotations

import io
from collections.abc import Callable, Hashable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ledgerlake import scratch
from ledgerlake.llm.frames import coalesce_to_empty
from ledgerlake.sources import files

# Rows converted from Arrow to Python objects at a time. Keeps task memory close to the size of the Arrow batch.
_ROW_BATCH_SIZE = 256

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to executors once per application, like ``--py-files``, so it need not be installed."""
    package_dir = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as zip_file:
        for module_path in package_dir.rglob("*.py"):
            zip_file.write(module_path, module_path.relative_to(package_dir.parent))
    temp_dir = files.TemporaryFolder(
        spark, scratch.shared_root(spark), "ledgerlake-code"
    )
    zip_path = f"{temp_dir.path}/{files.unique_name(package_dir.name)}.zip"
    files.create_file_atomically(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _contexts_with_library.add(spark.sparkContext)


def to_utf8(column_name: str) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as an empty string."""
    return coalesce_to_empty(column_name).cast("binary")


def iter_batches(columns: Sequence[pa.Array]) -> Iterator[list[list]]:
    """Yield equal-length Arrow ``columns`` as Python lists, in small batches of rows."""
    for offset in range(0, len(columns[0]), _ROW_BATCH_SIZE):
        yield [column.slice(offset, _ROW_BATCH_SIZE).to_pylist() for column in columns]


def apply_udf(
    spark: SparkSession,
    func: Callable[..., object],
    return_type: str,
    *inputs: Column | str,
) -> Column:
    """Apply ``func`` to each row's ``inputs`` as an Arrow UDF. ``return_type`` is a DDL type string."""
    return apply_udf_factory(spark, lambda: func, return_type, *inputs)


def apply_udf_factory(
    spark: SparkSession,
    factory: Callable[[], Callable],
    return_type: str,
    *inputs: Column | str,
) -> Column:
    """Like ``apply_udf``, but get the function from ``factory`` inside the task, e.g. from a broadcast variable."""
    ship_library(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        func = factory()
        chunks = [
            pa.array(list(map(func, *values)), arrow_type)
            for values in iter_batches(columns)
        ]
        return pa.concat_arrays(chunks or [pa.array([], arrow_type)])

    # The function is pure. Marking it nondeterministic only stops Spark inlining it into filters and running it twice.
    return F.arrow_udf(process_batch, spark_type).asNondeterministic()(*inputs)


class BoundedCache(dict):
    """A size-bounded memoization cache for a pure function, with the lookup speed of a plain dict.

    When full, it evicts the newest half of its entries. Frequent keys tend to be inserted early and so stay
    cached, while the remaining space adapts to the input.
    """

    def __init__(
        self, func: Callable, capacity: int, max_key_length: int | None = None
    ) -> None:
        super().__init__()
        self._function = func
        self._capacity = capacity
        self._longest_key = max_key_length

    def __missing__(self, key: Hashable) -> object:
        value = self._function(key)
        if self._longest_key is None or len(key) <= self._longest_key:
            if len(self) >= self._capacity:
                while len(self) > self._capacity // 2:
                    self.popitem()
            self[key] = value
        return value
