"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and pigeonhole blocking.

If 64 bits are split into d + 1 blocks, two fingerprints within Hamming distance d match on at least one block.
Fingerprints are therefore bucketed by block value, and distances are only verified within a bucket.

Three measures keep this exact and near-linear regardless of skew. Identical fingerprints are deduplicated first.
Oversized buckets are split recursively in the same way, on the bits that still vary among their members. Each
bucket emits a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType
from xxhash import xxh64_intdigest

from ledgerlake import scratch
from ledgerlake.llm import workers
from ledgerlake.llm.frames import attach, unique_column_name
from ledgerlake.operators.frames import union_all
from ledgerlake.operators.graphs import connected_components
from ledgerlake.operators.ranking import top_k
from ledgerlake.operators.skew import HotKeys, salted_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BUCKET_SIZE = 1024

_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's signed 64-bit SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than ``shingle_words``
    is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def spanning_links(
    max_distance: int, nodes: list[int], fingerprints: list[int]
) -> list[tuple[int, int]]:
    """Verify Hamming distances within a bucket and link each node to the first node of its connected component."""
    bits = np.array(fingerprints, np.int64).view(np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    unvisited = adjacency.sum(axis=1) > 1
    edges = []
    while unvisited.any():
        frontier = unvisited.argmax(keepdims=True)
        root = nodes[frontier[0]]
        while len(frontier):
            unvisited[frontier] = False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
            edges += [(nodes[idx], root) for idx in frontier]
    return edges


def _block_masks(varying_bits: Column, num_blocks: int) -> Column:
    """Distribute the set bits of ``varying_bits`` round-robin across ``num_blocks`` disjoint masks."""
    single_bits = F.array(
        *[F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(_BITS)]
    )
    set_bits = F.filter(single_bits, lambda bit: bit.bitwiseAND(varying_bits) != 0)

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(set_bits, lambda _, idx: idx % num_blocks == block)
        return F.aggregate(
            block_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_blocks - 1)), build_mask)


def build_candidate_buckets(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return buckets of ``members (node, fingerprint)`` such that every pair within ``max_distance`` shares one.

    A bucket has at most ``bucket_size`` members, unless so few bits vary that all its pairs are near-duplicates.
    """
    return union_all(_iter_bucket_levels(nodes, max_distance, bucket_size))


def _iter_bucket_levels(
    nodes: DataFrame, max_distance: int, bucket_size: int
) -> Iterator[DataFrame]:
    num_blocks = max_distance + 1
    masks = np.array(
        [
            sum(1 << bit for bit in range(i, _BITS, num_blocks))
            for i in range(num_blocks)
        ],
        np.uint64,
    )
    initial_masks = F.array(
        *[F.lit(mask).cast("long") for mask in masks.view(np.int64).tolist()]
    )
    pending = nodes.select(
        "node",
        "fingerprint",
        F.lit(0).cast("long").alias("bucket"),
        initial_masks.alias("masks"),
    )
    # A hash collision between buckets is harmless: it only adds pairs to verify.
    subbucket = F.xxhash64(
        "bucket", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    members = F.sort_array(F.collect_list(F.struct("node", "fingerprint")))
    while True:
        entries = pending.withColumn("mask", F.explode("masks")).select(
            "node", "fingerprint", subbucket.alias("bucket")
        )
        oversized_buckets = scratch.materialize(
            entries.groupBy("bucket")
            .agg(F.count("*").alias("size"), varying_bits.alias("varying"))
            .filter(
                (F.col("size") > bucket_size) & (F.bit_count("varying") > max_distance)
            )
            .select("bucket", _block_masks(F.col("varying"), num_blocks).alias("masks"))
        )
        done = oversized_buckets.isEmpty()
        if not done:
            joined_df = scratch.materialize(
                attach(entries, oversized_buckets, "bucket")
            )
            entries = joined_df.filter(F.isnull("masks"))
            pending = joined_df.filter(F.isnotnull("masks"))
        yield entries.groupBy("bucket").agg(members.alias("members")).filter(
            F.size("members") > 1
        ).select("members")
        if done:
            return


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each row of ``docs (doc_id, text)``.

    ``component_id`` is the smallest id in the connected component, where edges link fingerprints within Hamming
    distance ``max_distance``. ``bucket_size`` only affects performance, never the result. Null, empty and blank
    texts have fingerprint 0 and so form one group. Duplicate rows are preserved; an id that is the minimum for two
    different fingerprints merges their groups. Texts are read once and never shuffled.
    """
    spark = docs.sparkSession
    simhash = workers.apply_udf(
        spark,
        partial(fingerprint, shingle_words=shingle_words),
        "long",
        workers.to_utf8("text"),
    )
    hashed_df = scratch.materialize(
        docs.select(F.col("doc_id").cast("long"), simhash.alias("fingerprint"))
    )
    deduped_df = hashed_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies")
    )
    nodes = scratch.materialize(deduped_df.filter(F.isnotnull("node")))
    find_edges = partial(spanning_links, max_distance)
    edge_schema = "array<struct<node:long,other:long>>"
    forest = workers.apply_udf(
        spark, find_edges, edge_schema, "members.node", "members.fingerprint"
    )
    edges = (
        build_candidate_buckets(nodes, max_distance, bucket_size)
        .select(forest.alias("links"))
        .select(F.inline("links"))
    )
    # Most documents are singletons, so the lookup table only needs those with duplicates.
    root_lookup = (
        nodes.join(connected_components(edges), "node", "left")
        .filter(F.isnotnull("root") | (F.col("copies") > 1))
        .select("fingerprint", F.coalesce("root", "node").alias("root"))
    )
    joined_df = salted_join(
        hashed_df,
        root_lookup,
        HotKeys.find(hashed_df, "fingerprint"),
        spread_by="doc_id",
        how="left",
    )
    return joined_df.select(
        "doc_id", "fingerprint", F.coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with its columns unchanged.

    Ties on id are broken by ascending text, then by the other atomic columns. Rows with a null id cannot
    represent a group and are dropped.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_ids = (
        groups.filter(F.col("doc_id") == F.col("component_id"))
        .select("doc_id")
        .distinct()
    )
    tiebreakers = [
        F.asc_nulls_last(f"`{field.name.replace('`', '``')}`")
        for field in docs.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    rank_col = unique_column_name(docs, "rank")
    deduped_df = top_k(
        docs, ["doc_id"], [F.asc_nulls_last("text"), *tiebreakers], 1, rank_col
    ).drop(rank_col)
    return deduped_df.join(
        canonical_ids, deduped_df["doc_id"] == canonical_ids["doc_id"], "left_semi"
    )


def to_hex(column: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(column), _BITS // 4, "0"))
