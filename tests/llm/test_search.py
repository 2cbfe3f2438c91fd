from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm import queries, search
from ledgerlake.llm.frames import read_corpus
from ledgerlake.sqltext import load_statement
from tests.llm import corpus
from tests.support import assert_matches_sql, assert_same_rows, executed_plan, make_df


def make_block(vectors):
    table = pa.table(
        {
            "vec_id": range(len(vectors)),
            "vector": pa.array(vectors, pa.list_(pa.int64())),
        }
    )
    return search.VectorBlock.from_bytes(search.VectorBlock.of(table).to_bytes())


def brute_force_top_k(query_vectors, candidate_vectors, k):
    def get_top_matches(query_id):
        scores = [
            (-sum(x * y for x, y in zip(query_vectors[query_id], vector)), vec_id)
            for vec_id, vector in enumerate(candidate_vectors)
        ]
        return [
            (query_id, vec_id, -neg_score)
            for neg_score, vec_id in sorted(scores)
            if vec_id != query_id
        ][:k]

    return [
        row
        for query_id in range(len(query_vectors))
        for row in get_top_matches(query_id)
    ]


def batch_to_rows(batch):
    return list(zip(*batch.to_pydict().values()))


def test_nearest_neighbours_match_sql(spark, folder):
    assert_matches_sql(
        queries.nearest_neighbours(spark, folder),
        load_statement("nearest_neighbours"),
        folder,
    )


def test_small_blocks_and_duplicate_rows_do_not_affect_results(spark, odd_corpus):
    embeddings_df = corpus.with_conflicting_columns(
        read_corpus(spark, odd_corpus, "embeddings")
    )
    vectors_df = search.quantize(embeddings_df.union(embeddings_df))
    matches_df = search.find_top_matches(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, 20, 5, 40
    )
    assert_matches_sql(matches_df, load_statement("nearest_neighbours"), odd_corpus)
    assert "Broadcast" not in executed_plan(matches_df)


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    st.integers(0),
    st.sampled_from([1, 128, 2**28]),
    st.integers(1, 40),
    st.integers(1, 400),
    st.integers(1, 30),
)
def test_pruned_search_matches_brute_force_at_any_magnitude_or_dimension(
    seed, max_magnitude, n_dims, n_vectors, k
):
    vectors = (
        np.random.default_rng(seed)
        .integers(-max_magnitude, max_magnitude + 1, (n_vectors, n_dims))
        .tolist()
    )
    assert batch_to_rows(
        search.SearchTile(make_block(vectors[:5]), make_block(vectors)).best(k)
    ) == brute_force_top_k(vectors[:5], vectors, k)


def test_pruning_reduces_multiplications_on_clustered_vectors():
    rng = np.random.default_rng(7)
    centroids = rng.integers(-50, 50, (30, 128))
    vectors = (
        centroids[rng.integers(30, size=6_000)] + rng.integers(-9, 9, (6_000, 128))
    ).tolist()
    tile = search.SearchTile(make_block(vectors[:4]), make_block(vectors))
    assert batch_to_rows(tile.best(3)) == brute_force_top_k(vectors[:4], vectors, 3)
    assert tile.products < 0.6 * 4 * 6_000 * 128


def test_pads_short_vectors_and_handles_fewer_than_k_candidates(spark):
    vectors_df = search.quantize(
        make_df(
            spark,
            corpus.TABLE_SCHEMAS["embeddings"],
            [(1, [1, -0.001]), (2, []), (3, [0, 1, 9])],
        )
    )
    expected = [
        (1, 1, 2, 0),
        (1, 2, 3, -64),
        (2, 1, 1, 0),
        (2, 2, 3, 0),
        (3, 1, 2, 0),
        (3, 2, 1, -64),
    ]
    assert_same_rows(search.find_top_matches(vectors_df, vectors_df, 20), expected)


def test_raises_when_scores_would_overflow_int64():
    with pytest.raises(OverflowError):
        search.SearchTile(make_block([[2**40]]), make_block([[2**40]]))
