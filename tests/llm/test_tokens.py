from __future__ import annotations

import json
import os
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlake.llm import packing, queries, tokens
from ledgerlake.llm.vocabulary import DEFAULT_FILE, read_definition
from ledgerlake.llm.workers import BoundedCache
from tests.llm import corpus
from tests.support import assert_same_rows, executed_plan, make_df, collect_tuples

_text_fragments = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "'s",
        "'",
        "<|endoftext|>",
        "<|",
        "aaaa",
        "Σ",
        "\x1c",
        "\x85",
        "\xa0",
        "7",
    ]
)
_texts = st.lists(
    _text_fragments
    | st.text(max_size=6)
    | st.text(st.characters(max_codepoint=0x17F), max_size=9)
).map("".join)


@cache
def loaded(filename):
    definition = read_definition(f"{os.environ['TOKENIZER_DIR']}/{filename}")
    return (
        Tokenizer.from_str(definition),
        tokens.counter(definition),
        packing.encoder(definition),
    )


def reference_token_ids(text, filename=DEFAULT_FILE):
    return loaded(filename)[0].encode(text or "", add_special_tokens=False).ids


def test_token_counts_match_tokenizers_library(spark, folder):
    texts = corpus.column(folder, "documents", "text")
    expected_counts = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(text)))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        queries.token_counts(spark, folder),
        [(*row, row[2] > 2048) for row in expected_counts],
    )


@pytest.mark.parametrize("name", [DEFAULT_FILE, "byte_bpe_50k.json"])
@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(_texts)
def test_count_and_encode_match_tokenizers_library_on_arbitrary_text(name, text):
    _, count, encode = loaded(name)
    assert np.frombuffer(encode(text.encode()), "<u4").tolist() == reference_token_ids(
        text, name
    )
    assert count(text.encode()) == len(reference_token_ids(text, name))


def test_encoding_matches_tokenizers_library_for_all_latin1_pairs():
    text = " ".join(
        chr(first) + chr(second) for first in range(256) for second in range(256)
    )
    assert np.frombuffer(
        loaded(DEFAULT_FILE)[2](text.encode()), "<u4"
    ).tolist() == reference_token_ids(text)


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        tokens.count_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2})
        == 1
    )
    assert (
        tokens.count_merges(
            list("aaab"), {("a", "a"): 0, ("a", "b"): 1, ("aa", "ab"): 2}
        )
        == 3
    )
    assert tokens.count_merges([], {}) == 0


def test_count_tokens_preserves_duplicates_and_runs_in_one_pass(spark):
    docs_df = corpus.with_conflicting_columns(
        make_df(spark, corpus.TEXT_SCHEMA, [(None, "a b")] * 2)
    )
    counts_df = tokens.count_tokens(docs_df).filter("n_tokens > 1")
    assert (
        counts_df.columns == docs_df.columns
        and collect_tuples(counts_df.select("n_tokens")) == [(2,)] * 2
    )
    plan = executed_plan(counts_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_rejects_unsupported_tokenizer(tmp_path):
    definition = json.loads(read_definition())
    definition["model"]["byte_fallback"] = True
    (tmp_path / "other.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="byte-level"):
        read_definition(f"{tmp_path}/other.json")


def test_bounded_cache_respects_capacity_and_retains_earliest_keys():
    bounded_cache = BoundedCache(str, capacity=10)
    assert [bounded_cache[key] for key in range(1, 100)] == list(
        map(str, range(1, 100))
    )
    assert len(bounded_cache) <= 10 and {1, 5, 99} <= bounded_cache.keys()
