"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes all of ``docs``. ``sf_dir`` is the corpus directory,
whose ``documents`` and ``labels`` tables are used to train the two filters. Every stage except the last preserves
its input columns, including extra columns with any name. Every stage returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake import scratch
from ledgerlake.llm import mixing, quality, queries, simhash, toxicity
from ledgerlake.llm.frames import read_corpus, unique_column_name


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or mostly boilerplate; null or empty text counts as too short."""
    return quality.drop_low_quality(docs, queries.train_line_model(spark, sf_dir))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability of at least 0.5; null text is scored as an empty string."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near-duplicates and repeated rows, keeping one row with the smallest id per group."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Upsampled copies keep their ``doc_id``."""
    copy_col = unique_column_name(docs, "copy")
    order_col = unique_column_name(docs, "order")
    weights = mixing.tempered_weights(queries.MIXING_EXPONENT)
    return mixing.mix(docs, weights, copy=copy_col, order=order_col).drop(
        copy_col, order_col
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of every row, including copies, into a layout for ``packing.assemble_sequences``.

    Null or empty text produces only the end-of-document token.
    """
    return queries.build_sequence_layout(docs, with_ids=True)


STAGES = [
    ("quality_rules", drop_poor),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.materialize(stage(spark, docs, sf_dir))
    return docs
