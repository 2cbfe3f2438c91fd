"""Read and write CSV extracts: UTF-8, comma-delimited, with a header per file and quotes escaped by doubling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ledgerlake.functions import parsing

HEADER_LINE = 1

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_PARSERS = {
    StringType(): lambda column: column,
    LongType(): parsing.parse_long,
    DoubleType(): parsing.parse_double,
    DateType(): parsing.parse_date,
    TimestampType(): parsing.parse_timestamp,
}


def _string_schema(column_names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in column_names])


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(
        *[
            _PARSERS[field.dataType](F.col(field.name)).alias(field.name)
            for field in schema
        ]
    )


def read_extract(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV extract, skipping headers and blank lines. Empty or unparseable fields become null.

    Fields are matched to ``schema`` by position. Without one, Spark infers it in an extra pass over the files.
    """
    reader = spark.read.options(header=True, **_CSV_OPTIONS)
    if schema is None:
        return reader.csv(path, inferSchema=True)
    return _cast_to_schema(
        reader.csv(path, schema=_string_schema(schema.names)), schema
    )


def write_extract(df: DataFrame, path: str) -> None:
    """Overwrite the extract at ``path``. Whitespace is preserved so blank values are not read back as null."""
    df.write.mode("overwrite").options(header=True, **_CSV_OPTIONS).csv(path)


def split_lines(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split an extract archived as a table of numbered CSV lines into string columns."""
    df = lines_df.filter(
        (F.col("line_no") != HEADER_LINE) & F.col("line_text").rlike(r"\S")
    )
    return df.select(
        F.inline(
            F.array(
                F.from_csv(
                    "line_text", _string_schema(columns).simpleString(), _CSV_OPTIONS
                )
            )
        )
    )


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse an extract archived as a table of numbered CSV lines, with the same result as ``read_extract``."""
    return _cast_to_schema(split_lines(lines_df, schema.names), schema)
