"""Toxicity classifier: logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Each feature has
its own learning rate, and L1 regularization keeps nearly all weights at exactly zero. Shards of the labelled sample
are trained in parallel and their sparse weights averaged; scoring is one pass with those weights broadcast.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlake.llm import workers
from ledgerlake.llm.frames import sample_labelled, unique_column_name

THRESHOLD = 0.5

_WORD = re.compile(r"\w+")
# Offsets between the words of a pair: 1 is a bigram, 2 skips one word.
_PAIR_DISTANCES = (1, 2)
# Prefixes of this length act as stems, so that a word's weight generalizes to its other forms.
# A stem that occurs in several forms adds another feature, which separates a text's topic from a chance prefix match.
_STEM_LENGTH = 5
_WORD_SEED, _STEM_SEED, _RECURRING_STEM_SEED = range(3)
# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INTERCEPT = -1


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    At most ``per_class`` documents are sampled from each class, with about ``per_shard`` documents per task.
    A feature's learning rate is ``alpha / (beta + norm of its gradients)``. ``dropout`` is the fraction of features
    masked in each step, so that every toxic word gets weight and not only the first that explains a label.
    ``max_weights`` caps the broadcast size; ``l1`` usually leaves a few thousand non-zero weights.
    """

    per_class: int = 10_000
    per_shard: int = 4_000
    epochs: int = 8
    least_steps: int = 2_000
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 6.0
    l2: float = 0.01
    dropout: float = 0.25
    max_weights: int = 200_000
    seed: int = 0


@dataclass(frozen=True)
class Model:
    """A sparse logistic regression model, with its non-zero weights sorted by feature hash."""

    hashes: np.ndarray
    weights: np.ndarray
    intercept: float

    def probability(self, text: bytes) -> float:
        """Return the predicted probability that ``text`` is toxic."""
        return _sigmoid(
            self.intercept
            + self.weights[_find_sorted_indices(self.hashes, features(text))].sum()
        )


def features(text: bytes) -> np.ndarray:
    """Return the sorted, distinct 32-bit hashes of all words, stems, bigrams and skip-grams in ``text``."""
    words = _WORD.findall(text.decode(errors="replace").casefold())
    unigrams = _hash_words(words, _WORD_SEED)
    stems = Counter(
        [word[:_STEM_LENGTH] for word in set(words) if len(word) >= _STEM_LENGTH]
    )
    recurring_stems = [stem for stem, num_forms in stems.items() if num_forms > 1]
    ngrams = [
        unigrams,
        _hash_words(stems, _STEM_SEED),
        _hash_words(recurring_stems, _RECURRING_STEM_SEED),
    ]
    ngrams += [
        unigrams[:-dist] * _HASH_MULTIPLIER + np.uint64(dist) + unigrams[dist:]
        for dist in _PAIR_DISTANCES
    ]
    hashes = np.sort(
        (np.concatenate(ngrams) * _HASH_MULTIPLIER >> np.uint64(32)).astype(np.uint32)
    )
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _hash_words(words: Collection[str], seed: int) -> np.ndarray:
    return np.fromiter(
        map(xxh64_intdigest, map(str.encode, words), repeat(seed)),
        np.uint64,
        len(words),
    )


def _sigmoid(margin: float) -> float:
    exp_term = math.exp(-abs(margin))
    return (1.0 if margin >= 0 else exp_term) / (1.0 + exp_term)


def ftrl_proximal(
    examples: list[np.ndarray], targets: list[int], config: TrainingConfig
) -> Model:
    """Train a model on feature sets and their 0/1 targets, ignoring features that occur in only one example."""
    hashes, occurrences = np.unique(np.concatenate(examples), return_counts=True)
    hashes = hashes[occurrences > 1]
    intercept_idx = len(hashes)
    feature_indices = [_find_sorted_indices(hashes, example) for example in examples]
    z_accumulator = np.zeros(intercept_idx + 1)
    gradient_norm = np.zeros(intercept_idx + 1)

    def compute_weights(z: np.ndarray, norm: np.ndarray) -> np.ndarray:
        return (z.clip(-config.l1, config.l1) - z) / (
            (config.beta + norm) / config.alpha + config.l2
        )

    rng = np.random.default_rng(config.seed)
    for _ in range(max(config.epochs, math.ceil(config.least_steps / len(examples)))):
        for row in rng.permutation(len(examples)):
            retained_idx = feature_indices[row][
                rng.random(len(feature_indices[row])) >= config.dropout
            ]
            active_idx = np.append(retained_idx, intercept_idx)
            z, norm = z_accumulator[active_idx], gradient_norm[active_idx]
            weights = compute_weights(z, norm)
            gradient = _sigmoid(weights.sum()) - targets[row]
            new_norm = np.sqrt(norm * norm + gradient * gradient)
            z_accumulator[active_idx] = (
                z + gradient - (new_norm - norm) / config.alpha * weights
            )
            gradient_norm[active_idx] = new_norm
    weights = compute_weights(z_accumulator, gradient_norm)
    nonzero_idx = np.flatnonzero(weights[:intercept_idx])
    return Model(
        hashes[nonzero_idx], weights[nonzero_idx], float(weights[intercept_idx])
    )


def _find_sorted_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of ``keys`` in ``sorted_keys``, skipping any that are missing."""
    indices = np.searchsorted(sorted_keys, keys)
    in_bounds = indices < len(sorted_keys)
    return indices[in_bounds][
        sorted_keys[indices[in_bounds]] == keys[in_bounds]
    ].astype(np.int32)


def fit(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Model:
    """Train a model deterministically on ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``.

    Null labels are ignored and ids are deduplicated. If either class is missing, the model is intercept-only
    and predicts the smoothed fraction of toxic labels, which is 0.25 when there are no labels.
    """
    sample = sample_labelled(docs, labels, "toxic", config.per_class, config.seed)
    num_clean, num_toxic = sample.labelled
    baseline_model = Model(
        np.empty(0, np.uint32),
        np.empty(0),
        math.log((num_toxic + 0.5) / (num_clean + 1.5)),
    )
    if not num_clean or not num_toxic:
        return baseline_model
    sampled_clean = min(num_clean, config.per_class)
    sampled_toxic = min(num_toxic, config.per_class)
    num_shards = math.ceil((sampled_clean + sampled_toxic) / config.per_shard)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        model = ftrl_proximal(
            [features(text.as_py()) for text in shard["text"]],
            shard["label"].to_pylist(),
            config,
        )
        hashes = np.append(model.hashes.astype(np.int64), _INTERCEPT)
        scaled_weights = np.append(model.weights, model.intercept) * len(shard)
        return pa.table(
            {
                "hash": hashes,
                "weighted": scaled_weights,
                "examples": np.full(len(hashes), len(shard)),
            }
        )

    workers.ship_library(docs.sparkSession)
    shard_id = (
        F.pmod(F.xxhash64("doc_id"), F.lit(num_shards)).cast("int").alias("shard")
    )
    totals_df = (
        sample.rows.select(
            shard_id, "doc_id", workers.to_utf8("text").alias("text"), "label"
        )
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "hash long, weighted double, examples long")
        .groupBy("hash")
        .agg(
            F.sum(F.col("weighted").cast("decimal(28,12)")).alias("weighted"),
            F.sum("examples").alias("examples"),
        )
        .orderBy((F.col("hash") == _INTERCEPT).desc(), F.abs("weighted").desc(), "hash")
        .limit(config.max_weights + 1)
    )
    totals = sorted(totals_df.collect())
    if not totals:
        return baseline_model
    means = np.array([float(row["weighted"]) for row in totals]) / totals[0]["examples"]
    # The classes were sampled at different rates, so correct the intercept for the known shift in log-odds.
    correction = math.log((sampled_clean / num_clean) / (sampled_toxic / num_toxic))
    return Model(
        np.array([row["hash"] for row in totals[1:]], np.uint32),
        means[1:],
        float(means[0]) + correction,
    )


def score(docs: DataFrame, model: Model, output_col: str = "score") -> DataFrame:
    """Add or replace ``output_col`` with the probability that each row's full ``text`` is toxic.

    The score depends only on ``text``, so duplicate rows get the same score. Null or empty text uses the intercept.
    """
    spark = docs.sparkSession
    bc_model = spark.sparkContext.broadcast(model)
    probability = workers.apply_udf_factory(
        spark, lambda: bc_model.value.probability, "double", workers.to_utf8("text")
    )
    return docs.withColumn(output_col, probability)


def drop_toxic(
    docs: DataFrame, model: Model, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        score(docs, model, score_col)
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )
