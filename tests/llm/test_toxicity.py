from __future__ import annotations

import math
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import queries, toxicity
from ledgerlake.llm.frames import read_corpus, sample_labelled
from tests.llm import corpus
from tests.support import make_df, sample_dir, collect_tuples


def test_every_document_has_probability_and_held_out_flag(spark, folder):
    scores = collect_tuples(queries.toxicity_scores(spark, folder))
    assert sorted(row[0] for row in scores) == sorted(
        corpus.column(folder, "documents", "text")
    )
    for doc_id, is_held_out, score, predicted in scores:
        assert is_held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)


def test_sparse_model_has_high_recall_and_few_false_positives_on_held_out_data(spark):
    data_dir = sample_dir("sf0.1")
    model = queries.train_toxicity_model(spark, data_dir)
    texts = corpus.column(data_dir, "documents", "text")
    predictions_by_label = {0: [], 1: []}
    for doc_id, label in corpus.column(data_dir, "labels", "toxic").items():
        if zlib.crc32(str(doc_id).encode()) % 5 == 0:
            predictions_by_label[label].append(
                model.probability(texts[doc_id].encode()) >= 0.5
            )
    assert (
        np.mean(predictions_by_label[1]) > 0.8
        and np.mean(predictions_by_label[0]) < 0.01
    )
    assert len(model.hashes) < 2_000


def test_held_out_labels_do_not_leak_into_training(spark, odd_corpus, tmp_path):
    tables = corpus.generate_edge_case_rows()
    tables["labels"] = [
        row if zlib.crc32(str(row[0]).encode()) % 5 else (row[0], 1, 1)
        for row in tables["labels"]
    ]
    retrained_model = queries.train_toxicity_model(
        spark, corpus.write_tables(tmp_path, **tables)
    )
    original_model = queries.train_toxicity_model(spark, odd_corpus)
    assert (
        retrained_model.weights.tolist() == original_model.weights.tolist()
        and retrained_model.intercept == original_model.intercept
    )


def test_shard_averaged_model_is_invariant_to_partitioning_and_duplicates(
    spark, odd_corpus
):
    docs_df, labels_df = (
        read_corpus(spark, odd_corpus, name) for name in ("documents", "labels")
    )
    config = toxicity.TrainingConfig(per_shard=120)
    model = toxicity.fit(docs_df, labels_df, config)
    retrained_model = toxicity.fit(
        docs_df.union(docs_df).repartition(5),
        labels_df.union(labels_df).repartition(3),
        config,
    )
    assert (
        retrained_model.hashes.tolist() == model.hashes.tolist()
        and retrained_model.weights.tolist() == model.weights.tolist()
    )
    long_text = "filler " * 50_000
    assert model.probability(f"{long_text} {corpus.INSULTS[0].upper()}!".encode()) > 0.5
    assert model.probability(long_text.encode()) < 0.5


def test_ftrl_proximal_matches_published_update_rule():
    examples = [[1, 2], [2, 3], [1, 3], [3]]
    targets = [1, 0, 1, 0]
    config = toxicity.TrainingConfig(
        epochs=30, least_steps=1, alpha=0.5, l1=0.8, l2=0.1, dropout=0.0
    )
    z = dict.fromkeys(range(4), 0.0)
    n = dict.fromkeys(range(4), 0.0)

    def compute_weight(i):
        denominator = (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        return (
            0.0
            if abs(z[i]) <= config.l1
            else -(z[i] - math.copysign(config.l1, z[i])) / denominator
        )

    rng = np.random.default_rng(config.seed)
    for _ in range(config.epochs):
        for row_index in rng.permutation(len(examples)):
            rng.random(len(examples[row_index]))
            weights = {i: compute_weight(i) for i in [0, *examples[row_index]]}
            gradient = 1 / (1 + math.exp(-sum(weights.values()))) - targets[row_index]
            for i, value in weights.items():
                z[i] += (
                    gradient
                    - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i]))
                    / config.alpha
                    * value
                )
                n[i] += gradient**2
    model = toxicity.ftrl_proximal(
        [np.array(example, np.uint32) for example in examples], targets, config
    )
    learned_weights = {
        0: model.intercept,
        **dict(zip(model.hashes.tolist(), model.weights)),
    }
    assert [learned_weights.get(i, 0.0) for i in range(4)] == pytest.approx(
        [compute_weight(i) for i in range(4)]
    )


def count_shared_features(first_text, second_text):
    return len(
        np.intersect1d(toxicity.features(first_text), toxicity.features(second_text))
    )


def test_stem_adds_extra_feature_only_for_distinct_word_forms():
    assert count_shared_features(b"grumbles grumbled", b"grumbling grumbler") == 2
    assert count_shared_features(b"grumbles grumbles", b"grumbling grumbler") == 1


def test_bigram_and_skip_gram_features_capture_word_order():
    assert (
        count_shared_features(b"go away", b"Go, AWAY!"),
        count_shared_features(b"go away", b"away go"),
    ) == (3, 2)
    assert (
        count_shared_features(b"go far away", b"go now away"),
        count_shared_features(b"go far away", b"go away"),
    ) == (3, 2)


def test_sample_size_is_capped_per_class(spark, odd_corpus):
    docs_df, labels_df = (
        read_corpus(spark, odd_corpus, name) for name in ("documents", "labels")
    )
    sample = sample_labelled(
        docs_df.union(docs_df),
        labels_df.filter(F.col("doc_id") >= 0),
        "toxic",
        per_class=25,
        seed=0,
    )
    assert dict(collect_tuples(sample.rows.groupBy("label").count())) == {0: 25, 1: 25}
    assert sample.labelled == (260, 81)


@pytest.mark.parametrize(
    "labels",
    [[], [(1, 1, 0)], [(8, 1, 0), (9, 1, 1)]],
    ids=["none", "one class", "no texts"],
)
def test_drops_no_documents_when_training_data_is_insufficient(spark, labels):
    docs_df = make_df(spark, corpus.TEXT_SCHEMA, [(1, "text"), (2, None)])
    model = toxicity.fit(
        docs_df, make_df(spark, corpus.TABLE_SCHEMAS["labels"], labels)
    )
    assert toxicity.drop_toxic(docs_df, model).count() == 2
