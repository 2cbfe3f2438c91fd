"""Shared test helpers for locating sample data, running DuckDB queries and comparing results."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlake.operators.skew import HOT_KEY_ROWS_SETTING
from ledgerlake.session import temporary_settings
from ledgerlake.sqltext import load_statement

INJECTED_FAILURE_MESSAGE = "stopped by the test"

# Exercise large-scale code paths on small tables: lower the hot key threshold and disable auto broadcast joins.
LARGE_SCALE_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# A time zone that is behind UTC and observes daylight saving time.
NON_UTC_SETTINGS = {"spark.sql.session.timeZone": "America/New_York"}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "BLOB": "binary"}


def sample_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL statement in DuckDB with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
        )
    return connection.sql(sql)


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in order, with naive UTC timestamps regardless of the system time zone."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in df.toArrow().columns
    ]
    return list(zip(*[column.to_pylist() for column in columns]))


def row_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, normalizing NaN so that it compares equal to itself."""
    tuples = collect_tuples(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple("NaN" if value != value else value for value in row) for row in tuples
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual_counts = row_multiset(actual)
    expected_counts = row_multiset(expected)
    extra = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows exactly match the DuckDB result of ``sql``."""
    expected = run_sql(sql, data_dir)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(actual, expected.fetchall())


def executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def planned_shuffles(spark: SparkSession, column: str) -> Iterator[list[str]]:
    """Record the partitioning of each shuffle that includes ``column``, for DataFrames written within the context."""
    df_class, shuffles = type(spark.range(0)), []
    original_write = df_class.write.fget

    def write_spy(df: DataFrame):
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        shuffles.extend(
            re.findall(rf"\) Exchange\nInput .*\b{column}#.*\nArguments: (.*)", plan)
        )
        return original_write(df)

    with patch.object(df_class, "write", property(write_spy)):
        yield shuffles


def get_parquet_codecs(directory: Path | str) -> set[str]:
    """Return the compression codecs of the non-empty Parquet files under ``directory``."""
    footers = map(pq.read_metadata, Path(directory).rglob("*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def make_df(
    spark: SparkSession, schema_or_ddl: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples, treating naive timestamps as UTC."""
    schema = (
        StructType.fromDDL(schema_or_ddl)
        if isinstance(schema_or_ddl, str)
        else schema_or_ddl
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def fetch_sql_records(name: str, data_dir: str) -> list[dict]:
    """Run one of the library's SQL statements in DuckDB and return its rows as dicts."""
    result = run_sql(load_statement(name), data_dir)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def inject_task_failure(df: DataFrame, condition: str) -> DataFrame:
    """Return ``df`` with an expression that fails any task processing a row that matches ``condition``."""
    column = df.columns[0]
    return df.withColumn(
        column,
        F.when(F.expr(condition), F.raise_error(INJECTED_FAILURE_MESSAGE)).otherwise(
            F.col(column)
        ),
    )


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    with temporary_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = Counter(
            row[0] for row in collect_tuples(df.select(F.spark_partition_id(), "*"))
        )
    return max(partition_sizes.values()) / partition_sizes.total()
