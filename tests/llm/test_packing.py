from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm import packing, queries
from tests.llm import corpus
from tests.llm.test_tokens import reference_token_ids
from tests.support import make_df, largest_partition_share, collect_tuples


def assert_contiguous(spans):
    """Assert that the ``(start, length)`` spans are contiguous from 0 and return their total length."""
    starts, lengths = zip(*sorted(spans))
    assert list(starts) == list(accumulate(lengths[:-1], initial=0))
    return sum(lengths)


def test_packs_every_token_exactly_once_into_nearly_full_sequences(spark, folder):
    token_ids = {
        doc_id: [*reference_token_ids(text), 2]
        for doc_id, text in corpus.column(folder, "documents", "text").items()
    }
    spans_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for doc_id, start, length, crc, doc_tokens, sequence_id, offset in collect_tuples(
        queries.packed_pieces(spark, folder)
    ):
        assert crc == zlib.crc32(
            np.array(token_ids[doc_id][start : start + length], "<u4").tobytes()
        )
        assert doc_tokens == len(token_ids[doc_id])
        spans_by_doc[doc_id].append((start, length))
        spans_by_sequence[sequence_id].append((offset, length))
    assert {key: assert_contiguous(spans) for key, spans in spans_by_doc.items()} == {
        key: len(token_ids[key]) for key in token_ids
    }
    sequence_lengths = [
        assert_contiguous(spans) for spans in spans_by_sequence.values()
    ]
    assert (
        max(sequence_lengths, default=0) <= 4096
        and len(sequence_lengths) <= 1 + 1.01 * sum(sequence_lengths) / 4096
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_decreasing_matches_linear_scan(sizes):
    bin_loads, expected = [0] * len(sizes), {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        first_bin = next(
            bin_index
            for bin_index, load in enumerate(bin_loads)
            if load + sizes[item] <= 20
        )
        expected[item] = first_bin, bin_loads[first_bin]
        bin_loads[first_bin] += sizes[item]
    assert dict(enumerate(packing.first_fit_decreasing(sizes, 20))) == expected


def test_rejects_chunk_exceeding_sequence_capacity():
    with pytest.raises(ValueError, match="fits no sequence"):
        packing.first_fit_decreasing([21], 20)


def test_assembled_sequences_preserve_all_documents_including_duplicates(spark):
    rows = [
        (1, "a b c d e"),
        (2, None),
        (None, "x " * 11),
        (4, "y " * 30),
        (5, "z " * 7),
    ] * 3
    docs_df = corpus.with_conflicting_columns(make_df(spark, corpus.TEXT_SCHEMA, rows))
    packed_df = packing.pack(
        packing.tokenize_and_chunk(docs_df, capacity=12), capacity=12, group_size=4
    )
    chunk_counts = Counter()
    for _, n_tokens, doc_ids, offsets, token_bytes in collect_tuples(
        packing.assemble_sequences(packed_df, capacity=12, padding_id=9)
    ):
        token_ids = np.frombuffer(token_bytes, "<u4").tolist()
        assert token_ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [9] * (12 - n_tokens)
        )
        chunk_counts.update(
            (doc_id, *token_ids[start:end])
            for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], n_tokens])
        )
    encoded = [(doc_id, [*reference_token_ids(text), 2]) for doc_id, text in rows]
    assert chunk_counts == Counter(
        (doc_id, *token_ids[i : i + 12])
        for doc_id, token_ids in encoded
        for i in range(0, len(token_ids), 12)
    )


def test_packing_duplicate_rows_is_distributed_across_tasks(spark):
    chunks_df = packing.tokenize_and_chunk(
        make_df(spark, corpus.TEXT_SCHEMA, [(1, "the same")] * 3_000)
    )
    assert largest_partition_share(packing.pack(chunks_df, group_size=30)) < 0.25
