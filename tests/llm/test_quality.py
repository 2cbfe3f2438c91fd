from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from ledgerlake.llm import crf, quality, queries
from ledgerlake.sqltext import load_statement
from tests.llm import corpus
from tests.support import assert_matches_sql, executed_plan, make_df, collect_tuples


@pytest.fixture(scope="module")
def model(spark, odd_corpus):
    return queries.train_line_model(spark, odd_corpus)


def brute_force_label_scores(model, features):
    label_sequences = [
        np.array(labels) for labels in product((0, 1), repeat=len(features))
    ]
    emission_scores = features @ model.weights
    return {
        tuple(y): emission_scores @ y + model.transitions[y[:-1], y[1:]].sum()
        for y in label_sequences
    }


def test_base_quality_metrics_match_sql(spark, folder):
    quality_df = queries.quality_verdicts(spark, folder)
    assert_matches_sql(
        quality_df.drop("kept", "content_share"),
        load_statement("base_quality_measures"),
        folder,
    )
    assert quality_df.filter(
        "kept IS DISTINCT FROM (NOT base_failed AND content_share >= 0.5)"
    ).isEmpty()


def test_predictions_match_labels_for_held_out_documents_passing_base_rules(
    spark, sample
):
    predictions = dict(
        collect_tuples(
            queries.quality_verdicts(spark, sample)
            .filter("NOT base_failed")
            .select("doc_id", "kept")
        )
    )
    labels = corpus.column(sample, "labels", "quality")
    held_out_ids = [
        doc_id
        for doc_id in labels.keys() & predictions.keys()
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    assert {labels[doc_id] for doc_id in held_out_ids} == {0, 1}
    assert [predictions[doc_id] for doc_id in held_out_ids] == [
        labels[doc_id] for doc_id in held_out_ids
    ]


@pytest.mark.parametrize("length", range(1, 9))
def test_crf_decoding_and_expectations_match_brute_force(length):
    rng = np.random.default_rng(length)
    for _ in range(10):
        model = crf.LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
        features = rng.normal(size=(length, 3))
        scores = brute_force_label_scores(model, features)
        assert tuple(model.decode(features)) == max(scores, key=scores.get)
        label_sequences = np.array(list(scores))
        weights = np.exp(list(scores.values()))
        marginals, transition_counts = model.expectations(features[:, None])
        assert marginals[:, 0] == pytest.approx(
            np.average(label_sequences, axis=0, weights=weights)
        )
        zero_to_one_counts = (np.diff(label_sequences) == 1).sum(axis=1)
        assert transition_counts[0, 1] == pytest.approx(
            np.average(zero_to_one_counts, weights=weights)
        )


@pytest.mark.parametrize(
    ("length", "different"), [(0, 1), (4, 1), (5, 1), (6, 1), (300, 3), (60_000, 12)]
)
def test_repeated_word_count_matches_brute_force(length, different):
    words = random.Random(length).choices(range(different), k=length)
    ngrams = [tuple(words[start : start + 5]) for start in range(length - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    assert quality.count_repeated_words(words) == len(repeated_positions)


def test_ambiguous_line_takes_label_of_adjacent_lines(model):
    single_feature_crf = crf.LinearChainCRF(np.ones(1), model.transitions)
    assert single_feature_crf.decode(np.array([[9.0], [0.0], [9.0]])) == [1, 1, 1]
    assert single_feature_crf.decode(np.array([[-9.0], [0.0], [-9.0]])) == [0, 0, 0]


def test_detects_boilerplate_lines_and_filters_by_content_share(spark, model):
    rng = random.Random(4)
    nav_lines = [corpus.generate_nav_text(rng, 8) for _ in range(4)]
    articles = [
        corpus.generate_prose(rng, n_words).replace("\n", " ") for n_words in (200, 12)
    ]
    docs_df = make_df(
        spark,
        corpus.TEXT_SCHEMA,
        [
            (len(article), "\n".join([*nav_lines[:2], "", article, *nav_lines[2:]]))
            for article in articles
        ],
    )
    quality_df = quality.assess_quality(
        quality.mark_boilerplate(corpus.with_conflicting_columns(docs_df), model), model
    )
    assert collect_tuples(
        quality_df.orderBy("doc_id").select("boilerplate_lines", "base_failed", "kept")
    ) == [
        ([0, 1, 4, 5], False, False),
        ([0, 1, 4, 5], False, True),
    ]


def test_quality_thresholds_are_inclusive(spark):
    def make_words(count):
        return [f"w{i}" for i in range(count)]

    word_lists = [
        make_words(9),
        make_words(10),
        [*make_words(45), *make_words(5)],
        [*make_words(44), *make_words(5)],
    ]
    docs_df = make_df(
        spark,
        corpus.TEXT_SCHEMA,
        [(None, " ".join(word_list)) for word_list in word_lists],
    )
    quality_df = quality.assess_quality(
        docs_df,
        quality.fit(docs_df, make_df(spark, corpus.TABLE_SCHEMAS["labels"], [])),
    )
    assert collect_tuples(quality_df.select("n_repeat_words", "kept")) == [
        (0, False),
        (0, True),
        (10, True),
        (10, False),
    ]
    plan = executed_plan(quality_df.filter("kept"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
