"""Read and write plain Parquet tables, including those delivered to the landing directory by source systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlake import schemas
from ledgerlake.session import parquet_codec
from ledgerlake.sources import files

DELIVERED_TABLES = {
    "client_extract": schemas.CLIENT,
    "account_extract": schemas.ACCOUNT,
    "tx_events": schemas.TRANSACTION,
    "client_updates": schemas.CLIENT_UPDATE,
    "account_updates": schemas.ACCOUNT_UPDATE,
    "client_csv": schemas.CSV_LINE,
    "account_csv": schemas.CSV_LINE,
    "tx_messages": schemas.MESSAGE,
    "tx_recent": schemas.TRANSACTION,
    "fraud_claims": schemas.FRAUD_CLAIM,
}

# Approximate micro-batch size when processing a backlog, which limits the work repeated after a failure.
BATCH_BYTES = 64 * 2**30


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    file_mask: str | None = None,
) -> DataFrame:
    """Read a Parquet table, optionally only files matching ``file_mask``. Passing a schema avoids an inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path, pathGlobFilter=file_mask)


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite an entire Parquet table and read it back."""
    rows.write.mode("overwrite").parquet(
        path, compression=parquet_codec(rows.sparkSession)
    )
    return read_table(rows.sparkSession, path, rows.schema)


def stream_table(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream existing and new files from a Parquet table. Each micro-batch contains at least one file."""
    if files.is_file(spark, path):
        # The file source requires a directory or glob, so pass a single file as a glob that matches only that file.
        directory, separator, name = path.rpartition("/")
        path = f"{directory}{separator}{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def delivered_path(data_dir: str, name: str) -> str:
    """Return the path of the delivered table ``name``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_delivered(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``DELIVERED_TABLES``. Timestamps without a time zone are interpreted as UTC."""
    return read_table(spark, delivered_path(data_dir, name), DELIVERED_TABLES[name])


def stream_delivered(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``DELIVERED_TABLES`` as a stream."""
    return stream_table(spark, delivered_path(data_dir, name), DELIVERED_TABLES[name])
