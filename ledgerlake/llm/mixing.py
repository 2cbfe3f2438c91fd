"""Mix sources to target weights by Poisson sampling, using only built-in Spark functions.

A source's sampling rate is its target size divided by its actual size. Each document's copy count follows a
Poisson distribution with that mean, drawn by inverse transform sampling from a hash of the id. No step ranks
or collects a source's documents, so the cost per row does not depend on the size of the source.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake import scratch
from ledgerlake.llm.frames import attach, unique_column_name, deterministic_uniform
from ledgerlake.operators.skew import HotKeys
from ledgerlake.session import shuffle_partitions

# Counts further than _TAIL_STDDEVS * (stddev + 1) from the mean have a probability below 2^-53.
_TAIL_STDDEVS = 12
# Documents with more copies than this are replicated across several tasks.
_COPIES_PER_TASK = 1_000


def fixed_weights(weights: Mapping[str, float], others: float = 0.0) -> Column:
    """Return relative target weights by source name. Unlisted and null sources default to ``others``."""
    if min([others, *weights.values()]) < 0:
        raise ValueError("Weights cannot be negative")
    entries = chain.from_iterable(
        (F.lit(source), F.lit(float(weight))) for source, weight in weights.items()
    )
    return F.coalesce(
        F.create_map(*entries).cast("map<string,double>")[F.col("source")],
        F.lit(float(others)),
    )


def tempered_weights(exponent: float = 0.5) -> Column:
    """Weight each source by ``size ** exponent``: 1 preserves the proportions and 0 makes them uniform."""
    return F.pow("size", F.lit(exponent))


def compute_sampling_rates(
    docs: DataFrame, weights: Column, epochs: float = 1.0, size: Column | None = None
) -> DataFrame:
    """Compute the ``size``, target ``share`` of the mix and sampling ``rate`` for each ``source``.

    ``weights`` is an expression over ``source`` and ``size``. The ``size`` argument measures one document and
    defaults to its text length in bytes; null counts as 0. The mix is ``epochs`` times the size of the corpus.
    A source gets a rate of 0 if its size is 0 or its weight is null, non-finite or non-positive.
    """
    doc_size = F.coalesce(F.octet_length("text") if size is None else size, F.lit(0))
    source_sizes = (
        docs.select("source", doc_size.alias("size"))
        .groupBy("source")
        .agg(F.sum("size").alias("size"))
    )
    weight = F.when(
        (F.col("size") > 0) & (weights > 0) & (weights < math.inf),
        weights.cast("double"),
    ).otherwise(0.0)
    sources = scratch.materialize(source_sizes.withColumn("weight", weight))
    total_size, total_weight = sources.agg(
        F.sum("size").cast("double"), F.sum("weight")
    ).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = F.when(
        share > 0, share * (epochs * (total_size or 0.0)) / F.col("size")
    ).otherwise(0.0)
    return sources.select("source", "size", share.alias("share"), rate.alias("rate"))


def build_poisson_tables(rates: DataFrame) -> DataFrame:
    """Build a Poisson CDF lookup table for each ``source`` with a positive ``rate``.

    ``fewest`` is the minimum copy count, and ``cdf`` holds the cumulative probabilities starting at that count.
    Probabilities are computed by recurrence in log space, so rates in the thousands do not underflow.
    """
    half_width = _TAIL_STDDEVS * (F.sqrt("rate") + 1)
    support = F.sequence(
        F.greatest(F.floor(F.col("rate") - half_width), F.lit(0)),
        F.ceil(F.col("rate") + half_width),
    )
    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy("copies")
    log_ratio = F.when(
        F.col("copies") > 0, F.log(F.col("rate") / F.col("copies"))
    ).otherwise(0.0)
    return (
        rates.filter(F.col("rate") > 0)
        .select("source", "rate", F.explode(support).alias("copies"))
        .withColumn("log_mass", F.sum(log_ratio).over(cumulative_window))
        .withColumn(
            "mass", F.exp(F.col("log_mass") - F.max("log_mass").over(source_window))
        )
        .withColumn("below", F.sum("mass").over(cumulative_window))
        .withColumn("cdf", F.col("below") / F.max("below").over(source_window))
        .groupBy("source")
        .agg(
            F.min("copies").alias("fewest"),
            F.sort_array(F.collect_list("cdf")).alias("cdf"),
        )
    )


def _salt_columns(docs: DataFrame) -> list[Column]:
    """Return salt columns that spread hot ``doc_id`` values, including null, across shuffle partitions."""
    hot_keys = HotKeys.find(docs, "doc_id")
    return [F.when(hot_keys.matches, F.spark_partition_id())] if hot_keys else []


def replicate(
    docs: DataFrame, rates: DataFrame, seed: int = 0, copy: str = "copy"
) -> DataFrame:
    """Replicate each row by Poisson sampling at its source's ``rate``, with a zero-based index in column ``copy``."""
    cdf_tables = scratch.materialize(build_poisson_tables(rates))
    key_col, table_col, count_col, start_col = (
        unique_column_name(docs, name) for name in ("key", "table", "count", "first")
    )
    null_safe_key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    cdf_lookup = cdf_tables.select(
        null_safe_key.alias(key_col), F.struct("fewest", "cdf").alias(table_col)
    )
    docs_with_cdf = attach(
        docs.withColumn(key_col, null_safe_key), cdf_lookup, key_col, "inner"
    )
    uniform = deterministic_uniform(F.lit(f"{seed}/copies"), "doc_id")
    num_copies = F.col(table_col)["fewest"] + F.size(
        F.filter(F.col(table_col)["cdf"], lambda prob: prob <= uniform)
    )
    docs_with_counts = docs_with_cdf.withColumn(count_col, num_copies).drop(
        key_col, table_col
    )

    def explode_range(start: Column, stop: Column, step: int = 1) -> Column:
        return F.explode(F.when(stop > start, F.sequence(start, stop - 1, F.lit(step))))

    batches = docs_with_counts.withColumn(
        start_col, explode_range(F.lit(0), F.col(count_col), _COPIES_PER_TASK)
    )
    if not cdf_tables.filter(
        F.col("fewest") + F.size("cdf") > _COPIES_PER_TASK
    ).isEmpty():
        batches = batches.repartition(
            shuffle_partitions(docs.sparkSession),
            "doc_id",
            start_col,
            *_salt_columns(docs),
        )
    batch_end = F.least(F.col(count_col), F.col(start_col) + _COPIES_PER_TASK)
    return batches.withColumn(copy, explode_range(F.col(start_col), batch_end)).drop(
        count_col, start_col
    )


def mix(
    docs: DataFrame,
    weights: Column,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
    copy: str = "copy",
    order: str = "shuffle_key",
) -> DataFrame:
    """Resample ``docs (doc_id, source, text, ...)`` to the target ``weights`` and shuffle the result globally.

    Adds or replaces the columns named by ``copy`` and ``order``. The latter is a per-copy hash used as the
    partition and sort key. The same seed produces the same rows regardless of input partitioning.

    A null source is treated as its own source, and null or empty text is sampled like any other. Duplicate rows
    each contribute to the source size and get the same copy count; hot ids are salted to avoid skew.
    Empty input produces empty output.
    """
    copies = replicate(
        docs, compute_sampling_rates(docs, weights, epochs, size), seed, copy
    )
    keyed_copies = copies.withColumn(
        order, F.xxhash64(F.lit(f"{seed}/order"), "doc_id", copy)
    )
    return keyed_copies.repartition(order, *_salt_columns(docs)).sortWithinPartitions(
        order
    )
