"""Quality filtering: classify lines as content or boilerplate, then filter documents by their content ratio.

A conditional random field (CRF) scores each line on shape features and favours consecutive lines with the same
label, so short or unusual lines are classified in context. Documents must also pass two base rules: a minimum
word count and a maximum repetition rate. Words are split on ASCII whitespace and lines on line feeds.
"""

from __future__ import annotations

import math
import random
import unicodedata
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm import crf, workers
from ledgerlake.llm.frames import (
    sample_labelled,
    unique_column_name,
    with_struct_fields,
)
from ledgerlake.operators.ranking import top_k

SYMBOLS = "#*$%&|<>"
FEATURES = (
    "constant",
    "length",
    "word length",
    "capitals among letters",
    "digits among characters",
    "symbols per word",
    "sentence ends per word",
    "doubled sentence ends per word",
    "starts with a capital",
    "repeats an earlier line",
)

_SENTENCE_TERMINATORS = ".!?…。！？"
_REPEAT_NGRAM_SIZE = 5
# The line and word length features saturate at these values; every feature is in the range [0, 1].
_LONG_LINE_WORDS, _LONG_WORD_CHARACTERS = 64, 16
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, content_share double"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_content_share: float = 0.5


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training the line classifier on labelled documents.

    Up to ``per_class`` documents from each class are split into segments of ``run_lines`` lines, and up to
    ``runs_per_class`` segments are sampled per class. The segments are shuffled and concatenated so that training
    sequences contain both label runs and label transitions, like a page with boilerplate around its content.
    """

    per_class: int = 1_000
    runs_per_class: int = 2_000
    run_lines: int = 4
    sequence_lines: int = 6
    seed: int = 0


def _classify_char(code_point: int) -> str:
    """Map a code point to its character class.

    The classes are ``A`` (uppercase), ``a`` (other letter), ``0`` (digit), ``.`` (sentence terminator),
    ``,`` (other punctuation) and ``#`` (symbol). Line feeds are kept; other ASCII whitespace becomes a space.
    """
    character = chr(code_point)
    category = unicodedata.category(character)
    if character in " \t\n\v\f\r":
        return "\n" if character == "\n" else " "
    if character in _SENTENCE_TERMINATORS:
        return "."
    if character in SYMBOLS:
        return "#"
    return (
        "A"
        if category == "Lu"
        else {"L": "a", "M": "a", "N": "0", "P": ",", "Z": ","}.get(category[0], "#")
    )


_CHAR_CLASS_CACHE = workers.BoundedCache(_classify_char, capacity=2**16)


@dataclass(frozen=True)
class _FeaturizedLines:
    """Line numbers, non-whitespace character counts and ``FEATURES`` for the non-blank lines of a text."""

    numbers: list[int]
    characters: list[int]
    features: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> _FeaturizedLines:
        shapes = text.decode(errors="replace").translate(_CHAR_CLASS_CACHE).split("\n")
        line_numbers = []
        char_counts = []
        rows = []
        seen = set()
        for line_number, (line, raw_shape) in enumerate(zip(text.split(b"\n"), shapes)):
            if shape := raw_shape.strip():
                line_numbers.append(line_number)
                char_counts.append(len(shape) - shape.count(" "))
                rows.append(_line_features(shape, char_counts[-1], line in seen))
                seen.add(line)
        return cls(
            line_numbers,
            char_counts,
            np.minimum(np.array(rows, float).reshape(-1, len(FEATURES)), 1.0),
        )


def _line_features(shape: str, num_chars: int, is_duplicate: bool) -> tuple[float, ...]:
    num_words = len(shape.split())
    num_uppercase = shape.count("A")
    return (
        1.0,
        math.log(num_words, _LONG_LINE_WORDS),
        num_chars / num_words / _LONG_WORD_CHARACTERS,
        num_uppercase / (num_uppercase + shape.count("a") + 1),
        shape.count("0") / num_chars,
        shape.count("#") / num_words,
        shape.count(".") / num_words,
        shape.count("..") / num_words,
        shape[0] == "A",
        is_duplicate,
    )


def count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by duplicate 5-grams, including the first occurrence of each."""
    word_to_id: dict[bytes, int] = {}
    word_ids = np.fromiter(
        map(word_to_id.setdefault, words, count()), np.int64, len(words)
    )
    # Encode each n-gram as one integer, which is collision-free and uses a tenth of the memory of a tuple.
    ngram_ids = word_ids
    for shift in range(1, _REPEAT_NGRAM_SIZE):
        if (int(ngram_ids.max(initial=0)) + 1) * len(words) >= 2**63:
            ngram_ids = np.unique(ngram_ids, return_inverse=True)[1]
        ngram_ids = ngram_ids[:-1] * len(words) + word_ids[shift:]
    order = np.argsort(ngram_ids)
    duplicate_indices = np.flatnonzero(np.diff(ngram_ids[order]) == 0)
    if not len(duplicate_indices):
        return 0
    starts = np.sort(
        np.concatenate([order[duplicate_indices], order[duplicate_indices + 1]])
    )
    return _REPEAT_NGRAM_SIZE + int(
        np.minimum(np.diff(starts), _REPEAT_NGRAM_SIZE).sum()
    )


def _compute_metrics(model: crf.LinearChainCRF, text: bytes) -> tuple:
    words = text.split()
    lines = _FeaturizedLines.of(text)
    total_chars = sum(lines.characters)
    content_chars = sum(
        size
        for size, label in zip(lines.characters, model.decode(lines.features))
        if label
    )
    num_symbols = len(text) - len(text.translate(None, SYMBOLS.encode()))
    num_dup_lines = int(
        lines.features[:, FEATURES.index("repeats an earlier line")].sum()
    )
    return (
        len(words),
        total_chars,
        num_symbols,
        num_dup_lines,
        count_repeated_words(words),
        content_chars / max(total_chars, 1),
    )


def _find_boilerplate_lines(model: crf.LinearChainCRF, text: bytes) -> list[int]:
    lines = _FeaturizedLines.of(text)
    return [
        line_number
        for line_number, label in zip(lines.numbers, model.decode(lines.features))
        if not label
    ]


def _extract_feature_sequences(segment_length: int, text: bytes) -> list[bytes]:
    features = _FeaturizedLines.of(text).features
    return [
        features[start : start + segment_length].tobytes()
        for start in range(0, len(features), segment_length)
    ]


def fit(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> crf.LinearChainCRF:
    """Train the line classifier on ``docs (doc_id, text)`` and ``labels (doc_id, quality)``.

    Each line inherits its document's label. Null labels are ignored and ids are deduplicated. If either class
    has no lines, the model labels every line as content, so only the base rules reject documents.
    """
    sample = sample_labelled(
        docs, labels, "quality", config.per_class, config.seed
    ).rows
    doc_segments = workers.apply_udf(
        docs.sparkSession,
        partial(_extract_feature_sequences, config.run_lines),
        "array<binary>",
        workers.to_utf8("text"),
    )
    segments = sample.withColumn("runs", doc_segments).select(
        "doc_id", "label", F.posexplode("runs").alias("number", "run")
    )
    hashed_segments = segments.select(
        F.xxhash64(F.lit(config.seed), "doc_id", "number").alias("lot"), "label", "run"
    )
    sampled_rows = sorted(
        top_k(
            hashed_segments, ["label"], ["lot"], config.runs_per_class, "rank"
        ).collect()
    )
    if len({row["label"] for row in sampled_rows}) < 2:
        return crf.LinearChainCRF.indifferent(len(FEATURES))
    random.Random(config.seed).shuffle(sampled_rows)
    feature_blocks = [
        np.frombuffer(row["run"]).reshape(-1, len(FEATURES)) for row in sampled_rows
    ]
    features = np.concatenate(feature_blocks)
    targets = np.repeat(
        [row["label"] for row in sampled_rows], [len(block) for block in feature_blocks]
    )
    sequence_length = min(config.sequence_lines, len(targets))
    indices = (
        np.arange(len(targets) // sequence_length * sequence_length)
        .reshape(-1, sequence_length)
        .T
    )
    return crf.fit(features[indices], targets[indices])


def _metrics_column(docs: DataFrame, model: crf.LinearChainCRF) -> Column:
    return workers.apply_udf(
        docs.sparkSession,
        partial(_compute_metrics, model),
        _METRICS_SCHEMA,
        workers.to_utf8("text"),
    )


def _with_verdicts(metrics: Column, thresholds: QualityThresholds) -> Column:
    num_words = metrics["n_words"]
    base_failed = (num_words < thresholds.min_words) | (
        100 * metrics["n_repeat_words"] > thresholds.max_repeat_percent * num_words
    )
    passed = ~base_failed & (metrics["content_share"] >= thresholds.min_content_share)
    return metrics.withField("base_failed", base_failed).withField("kept", passed)


def assess_quality(
    docs: DataFrame,
    model: crf.LinearChainCRF,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and pass/fail flags for each row's full ``text``, in one pass with no shuffle.

    Adds or replaces ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters in ``SYMBOLS``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier one), ``n_repeat_words``, ``content_share``
    (fraction of word characters in content lines), ``base_failed`` and ``kept``. Thresholds are inclusive.
    Null or empty text gets all-zero metrics and fails. Duplicate rows get identical results.
    """
    metrics_col = unique_column_name(docs, "measures")
    docs_with_metrics = docs.withColumn(metrics_col, _metrics_column(docs, model))
    return with_struct_fields(
        docs_with_metrics, _with_verdicts(F.col(metrics_col), thresholds)
    ).drop(metrics_col)


def drop_low_quality(
    docs: DataFrame,
    model: crf.LinearChainCRF,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, with their columns unchanged."""
    metrics_col = unique_column_name(docs, "measures")
    return (
        docs.withColumn(metrics_col, _metrics_column(docs, model))
        .filter(_with_verdicts(F.col(metrics_col), thresholds)["kept"])
        .drop(metrics_col)
    )


def mark_boilerplate(
    docs: DataFrame, model: crf.LinearChainCRF, output_col: str = "boilerplate_lines"
) -> DataFrame:
    """Add or replace ``output_col`` with each document's zero-based boilerplate line numbers."""
    line_numbers = workers.apply_udf(
        docs.sparkSession,
        partial(_find_boilerplate_lines, model),
        "array<int>",
        workers.to_utf8("text"),
    )
    return docs.withColumn(output_col, line_numbers)
