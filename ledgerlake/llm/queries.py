"""Queries that run each corpus operator with production parameters on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    crf,
    extraction,
    licenses,
    mixing,
    packing,
    quality,
    search,
    simhash,
    tokens,
    toxicity,
    urls,
)
from ledgerlake.llm.frames import read_corpus

CONTEXT_TOKENS = 2048
HOLDOUT_MODULUS = 5
QUERY_SAMPLE_MODULUS = 20
NUM_NEIGHBOURS = 20
# Weight sources by the square root of their size to upsample small ones without letting them dominate.
MIXING_EXPONENT = 0.5
URL_RULES = (
    urls.ListedRule(urls.ALLOW, "org", "/"),
    urls.ListedRule(urls.BLOCK, "example.org", "/es/"),
    urls.ListedRule(urls.BLOCK, "example.org", "/en/1"),
    urls.ListedRule(urls.ALLOW, "com", "/fr/"),
    urls.ListedRule(urls.BLOCK, "com", "/de/"),
)


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "documents").select("doc_id", "text")


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "labels").filter(~is_held_out())


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.Model:
    """Train the toxicity model on labelled documents, excluding the holdout set."""
    return toxicity.fit(
        _read_texts(spark, data_dir), _read_training_labels(spark, data_dir)
    )


def train_line_model(spark: SparkSession, data_dir: str) -> crf.LinearChainCRF:
    """Train the content/boilerplate line classifier on labelled documents, excluding the holdout set."""
    return quality.fit(
        _read_texts(spark, data_dir), _read_training_labels(spark, data_dir)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, 0/1 prediction and holdout flag."""
    scored = toxicity.score(
        _read_texts(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 2,048-token context window."""
    return tokens.count_tokens(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked.

    Pages matched by ``URL_RULES`` provide the labels for mining rules that classify the remaining pages.
    """
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return urls.classify_urls(
        pages, URL_RULES, urls.mine_rules(urls.label_by_rules(pages, URL_RULES))
    ).drop("url")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = extraction.extract(pages, extraction.build_style_trees(pages))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled, corpus-sized mix with each source weighted by the square root of its size."""
    return mixing.mix(
        read_corpus(spark, data_dir, "documents"),
        mixing.tempered_weights(MIXING_EXPONENT),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, content ratio and pass/fail flags."""
    return quality.assess_quality(
        _read_texts(spark, data_dir), train_line_model(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "content_share",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest and the known licences it matches or contains."""
    return licenses.scan(
        _read_texts(spark, data_dir), licenses.built_in_catalogue(spark)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    return simhash.find_near_duplicate_groups(_read_texts(spark, data_dir)).withColumn(
        "fingerprint", simhash.to_hex("fingerprint")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth vector, excluding self-matches."""
    vectors = search.quantize(read_corpus(spark, data_dir, "embeddings"))
    return search.find_top_matches(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_MODULUS == 0),
        vectors,
        NUM_NEIGHBOURS,
    )


def build_sequence_layout(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Return each chunk's packed position and token checksum, plus its ``token_ids`` if ``with_ids`` is set."""
    payload_cols = ["token_ids"] if with_ids else []
    metadata_cols = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    chunks = (
        packing.tokenize_and_chunk(docs)
        .withColumn("ids_crc32", F.crc32("token_ids"))
        .select(*metadata_cols, "row_id", *payload_cols)
    )
    return packing.pack(chunks).select(
        *metadata_cols, "sequence_id", "offset", *payload_cols
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout of all documents packed into sequences of at most 4,096 tokens."""
    return build_sequence_layout(_read_texts(spark, data_dir))
