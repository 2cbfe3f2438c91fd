"""Topics of unkeyed messages, backed by Kafka or by a directory of Parquet files.

Both return rows matching ``schemas.MESSAGE``, so jobs are independent of the backend.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.session import parquet_codec
from ledgerlake.sources import files, parquet


class Topic(Protocol):
    """An append-only log of messages."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest offset in micro-batches of bounded size."""

    def publish(self, payloads_df: DataFrame) -> None:
        """Publish each row's binary ``payload`` column as a message."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. Concurrent publishers are not supported."""

    path: str
    batch_bytes: int = parquet.BATCH_BYTES

    def read(self, spark: SparkSession) -> DataFrame:
        return parquet.read_table(spark, self.path, schemas.MESSAGE)

    def stream(self, spark: SparkSession) -> DataFrame:
        return parquet.stream_table(spark, self.path, schemas.MESSAGE, self.batch_bytes)

    def publish(self, payloads_df: DataFrame) -> None:
        spark = payloads_df.sparkSession
        end_offsets = {}
        if files.exists(spark, self.path):
            end_offsets = dict(
                self.read(spark)
                .groupBy("msg_partition")
                .agg(F.max("msg_offset") + 1)
                .collect()
            )
        # Each task writes to the topic partition matching its Spark partition ID, continuing from the end offset.
        start_offsets = [
            end_offsets.get(partition, 0)
            for partition in range(max(end_offsets, default=0) + 1)
        ]
        start_offset = F.get(
            F.from_json(F.lit(json.dumps(start_offsets)), "array<long>"),
            F.spark_partition_id(),
        )
        index_in_partition = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
        payloads_df.select(
            F.spark_partition_id().cast("long").alias("msg_partition"),
            (index_in_partition + F.coalesce(start_offset, F.lit(0))).alias(
                "msg_offset"
            ),
            F.current_timestamp().alias("arrived_at"),
            "payload",
        ).write.mode("append").parquet(self.path, compression=parquet_codec(spark))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Spark's ``spark-sql-kafka`` package must be on the classpath."""

    servers: str
    name: str
    batch_messages: int = 500_000_000
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def read_options(self) -> dict[str, str]:
        """The Kafka connector's read options. Values in ``options`` override the defaults."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # Without this limit, each topic partition is read by a single task regardless of its size.
            "maxRecordsPerPartition": "1000000",
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.format("kafka").options(**self.read_options).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger", self.batch_messages
        )
        return from_kafka_records(reader.options(**self.read_options).load())

    def publish(self, payloads_df: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        payloads_df.select(F.col("payload").alias("value")).write.format(
            "kafka"
        ).options(**options).save()


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka connector to ``schemas.MESSAGE``."""
    return records_df.select(
        F.col("partition").cast("long").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").alias("payload"),
    )


def delivered_topic(data_dir: str) -> FolderTopic:
    """Return the delivered backlog of transaction messages as a topic."""
    return FolderTopic(parquet.delivered_path(data_dir, "tx_messages"))
