from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ledgerlake import scratch
from ledgerlake.llm import queries, simhash
from tests.llm import corpus
from tests.support import assert_same_rows, make_df, collect_tuples


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = Counter(
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    )
    hash_counts = {
        xxh64_intdigest(shingle.encode(), 42): count
        for shingle, count in shingles.items()
    }
    bit_counts = [
        sum(count for value, count in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > shingles.total())


def find_near_duplicate_pairs(fingerprints, max_distance=4):
    bits = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(bits[:, None] ^ bits) <= max_distance, 1)
    ).tolist()


def reference_components(fingerprints, max_distance=4):
    """Return the smallest index in each fingerprint's connected component."""
    components = np.arange(len(fingerprints))
    for pair in find_near_duplicate_pairs(fingerprints, max_distance):
        components[components == components[pair].max()] = components[pair].min()
    return components.tolist()


def to_signed_int64(fingerprints):
    return np.array(fingerprints, np.uint64).view(np.int64).tolist()


def test_near_duplicate_groups_match_brute_force(spark, folder):
    texts = sorted(corpus.column(folder, "documents", "text").items())
    fingerprints = [reference_fingerprint(text) for _, text in texts]
    components = reference_components(fingerprints)
    expected = [
        (doc_id, f"{fingerprint:016x}", texts[root][0])
        for (doc_id, _), fingerprint, root in zip(texts, fingerprints, components)
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, folder), expected)


def test_splits_oversized_buckets_without_losing_pairs(spark):
    rng = random.Random(5)
    base_fingerprint = rng.getrandbits(64)
    fingerprints = list(
        {
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
            for _ in range(1_500)
        }
    )
    fingerprints_df = scratch.materialize(
        make_df(
            spark,
            "node long, fingerprint long",
            enumerate(to_signed_int64(fingerprints)),
        )
    )
    buckets = [
        [member["node"] for member in row[0]]
        for row in collect_tuples(
            simhash.build_candidate_buckets(fingerprints_df, bucket_size=200)
        )
    ]
    shares_bucket = np.zeros((len(fingerprints), len(fingerprints)), bool)
    for nodes in buckets:
        shares_bucket[np.ix_(nodes, nodes)] = True
    pairs = find_near_duplicate_pairs(fingerprints)
    assert max(map(len, buckets)) <= 200 and len(pairs) > 10_000
    assert all(shares_bucket[first, second] for first, second in pairs)


def test_bucket_emits_spanning_forest_instead_of_all_pairs():
    chain = [(1 << 4 * step) - 1 for step in range(17)]
    assert simhash.spanning_links(4, list(range(17)), to_signed_int64(chain)) == [
        (node, 0) for node in range(1, 17)
    ]
    assert simhash.spanning_links(3, list(range(17)), to_signed_int64(chain)) == []
    assert (
        len(
            simhash.spanning_links(
                4, list(range(64)), to_signed_int64([1 << bit for bit in range(64)])
            )
        )
        == 63
    )


@pytest.mark.parametrize("distance", [0, 4])
def test_groups_sliding_window_texts_correctly_with_small_buckets(spark, distance):
    words = corpus.generate_prose(random.Random(6), 700).split()
    texts = [" ".join(words[start : start + 500]) for start in range(200)]
    groups_df = simhash.find_near_duplicate_groups(
        make_df(spark, corpus.TEXT_SCHEMA, enumerate(texts)),
        max_distance=distance,
        bucket_size=12,
    )
    expected = reference_components(
        [reference_fingerprint(text) for text in texts], distance
    )
    assert_same_rows(groups_df.select("doc_id", "component_id"), enumerate(expected))


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (3, "Same  TEXT", "b"),
        (2, "same text", "z"),
        (2, "same text", "a"),
        (5, None, ""),
        (6, " ", ""),
    ]
    rows += [(7, "other", ""), (7, "other", ""), (None, "same text", "")]
    docs_df = corpus.with_conflicting_columns(
        make_df(spark, f"{corpus.TEXT_SCHEMA}, lang string", rows)
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "lang"),
        [(2, "same text", "a"), (5, None, ""), (7, "other", "")],
    )
