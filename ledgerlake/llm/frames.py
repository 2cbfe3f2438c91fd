"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import scratch
from ledgerlake.operators.frames import union_all
from ledgerlake.operators.ranking import keep_first
from ledgerlake.operators.skew import HotKeys, salted_join
from ledgerlake.session import estimated_bytes
from ledgerlake.sources.parquet import delivered_path, read_table

BROADCAST_BYTES_SETTING = "spark.ledgerlake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from ``data_dir``: ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    return read_table(spark, delivered_path(data_dir, table_name))


def coalesce_to_empty(col_name: str) -> Column:
    """Replace nulls with empty strings, casting first because an all-null column may be stored as any type."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns with the same names."""
    name = unique_column_name(df, "fields")
    tmp_df = df.withColumn(name, struct)
    return tmp_df.withColumns(
        {field: F.col(name)[field] for field in tmp_df.schema[name].dataType.names}
    ).drop(name)


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Return a uniform value in [0, 1) that depends only on ``seeds``, so it is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(2**53)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized table fits within ``spark.ledgerlake.broadcastBytes``, on disk and as JSON.

    Repeated values compress to almost nothing, so file size is only used to reject large tables early.
    """
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    json_bytes = F.octet_length(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
    return (
        estimated_bytes(df) <= max_bytes
        and (df.agg(F.sum(json_bytes)).first()[0] or 0) <= max_bytes
    )


def attach(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have one row per ``join_key``.

    The lookup table is materialized first and broadcast if it fits, avoiding a shuffle of ``df``. Otherwise both
    sides are shuffled regardless of Spark's size estimate, and hot keys are salted by input partition ID, which
    distributes even identical rows.
    """
    lookup_df = scratch.materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_key, how)
    salt_col = unique_column_name(df, "origin")
    tagged_df = df.withColumn(salt_col, F.spark_partition_id())
    return salted_join(
        tagged_df, lookup_df.hint("merge"), HotKeys.find(df, join_key), salt_col, how
    ).drop(salt_col)


class LabelledSample(NamedTuple):
    """Training rows ``(doc_id, text, label)`` and the number of IDs labelled 0 and 1 before sampling."""

    rows: DataFrame
    labelled: tuple[int, int]


def sample_labelled(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, per_class: int, seed: int
) -> LabelledSample:
    """Sample at most ``per_class`` IDs for each class of the 0/1 column ``label_col`` and join their texts.

    Other values and nulls are ignored. Duplicate IDs resolve to the maximum label and the text that sorts first.
    Only the sampled IDs are broadcast, and only their texts are shuffled.
    """
    valid_df = labels_df.select(
        "doc_id", F.col(label_col).try_cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1))
    deduped_df = valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    counts = dict(deduped_df.groupBy("label").count().collect())
    class_counts = counts.get(0, 0), counts.get(1, 0)
    rand = deterministic_uniform(F.lit(seed), "doc_id")
    # Downsample to about twice the limit first, so the final sort stays small regardless of the label count.
    sampled_df = union_all(
        deduped_df.filter((F.col("label") == label) & (rand * count < 2 * per_class))
        .orderBy(rand, "doc_id")
        .limit(per_class)
        for label, count in enumerate(class_counts)
    )
    texts_df = docs_df.select("doc_id", "text").join(F.broadcast(sampled_df), "doc_id")
    return LabelledSample(
        keep_first(texts_df, ["doc_id"], [F.asc_nulls_last("text")]), class_counts
    )
