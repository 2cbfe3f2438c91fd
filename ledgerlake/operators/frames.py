"""Small helpers for reshaping and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(
    dfs: Mapping[str | int, DataFrame], label_column: str
) -> DataFrame:
    """Union the DataFrames, prepending a ``label_column`` that identifies each row's source."""
    return union_all(
        df.select(F.lit(label).alias(label_column), "*") for label, df in dfs.items()
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it can be pruned."""
    return (
        spark.range(1)
        .limit(0)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
    )


def create_report_frame(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame of job metrics, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema)


def checksum(df: DataFrame) -> int:
    """Compute an order-independent checksum. Rows must be distinct; collisions are possible but very unlikely."""
    return (
        df.agg(F.bit_xor(F.xxhash64(F.to_json(F.struct(*df.columns))))).first()[0] or 0
    )


def any_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when any of ``columns`` is null."""
    return reduce(or_, [F.col(name).isNull() for name in columns], F.lit(False))


def move_keys_first(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Move ``keys`` to the front; the other columns keep their order."""
    return df.select(*keys, *[name for name in df.columns if name not in keys])


def override_where(
    df: DataFrame, condition: Column | str, values: Mapping[str, object]
) -> DataFrame:
    """Set columns to ``values`` (literals or expressions) in rows matching ``condition`` (a Column or SQL string)."""
    predicate = F.expr(condition) if isinstance(condition, str) else condition
    return df.withColumns(
        {
            name: F.when(predicate, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, keeping the join key columns from ``left``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )
