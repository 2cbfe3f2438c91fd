"""Pack documents into training sequences using first-fit decreasing bin packing.

``tokenize_and_chunk`` tokenizes documents and splits only those longer than a sequence. ``pack`` assigns the
chunks to random groups of a fixed target size and packs each group independently, so task size stays constant
at any scale and each group reflects the corpus's length distribution. ``assemble_sequences`` concatenates the
packed chunks into padded sequences.

Token ids are stored in binary columns as little-endian uint32 values, the format that trainers memory-map.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake import scratch
from ledgerlake.llm import workers
from ledgerlake.llm.frames import unique_column_name
from ledgerlake.llm.vocabulary import (
    BYTE_SYMBOLS,
    Vocabulary,
    read_definition,
    remembered,
)

SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 2
CHUNKS_PER_GROUP = 4096

_TOKEN_ID_BYTES = 4
_pack_uint32 = struct.Struct("<I").pack


class BinCapacityTree:
    """A tournament tree of remaining bin capacity. Each internal node stores the maximum of its subtree."""

    def __init__(self, count: int, capacity: int) -> None:
        self._capacity = capacity
        self._first_leaf = 1 << max(count - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin it fits, in O(log bins), and return the bin index and item offset."""
        remaining, node = self._room, 1
        if not 0 <= size <= remaining[node]:
            raise ValueError(
                f"A piece of {size} tokens fits no sequence of {self._capacity}"
            )
        while node < self._first_leaf:
            node = 2 * node if remaining[2 * node] >= size else 2 * node + 1
        placement = node - self._first_leaf, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Return each item's bin index and offset. Items are placed largest first, with ties in input order."""
    bins = BinCapacityTree(len(sizes), capacity)
    placements = {
        i: bins.place(sizes[i])
        for i in sorted(range(len(sizes)), key=lambda i: -sizes[i])
    }
    return [placements[i] for i in range(len(sizes))]


@lru_cache(maxsize=1)
def encoder(definition: str) -> Callable[[bytes], bytes]:
    """Build a function that encodes text as token ids for a tokenizer definition. Cached per worker."""
    vocabulary = Vocabulary(definition)
    tokenize = vocabulary.model.tokenize

    def encode_piece(piece: str) -> bytes:
        return b"".join([_pack_uint32(token.id) for token in tokenize(piece)])

    precomputed = {symbol: encode_piece(symbol) for symbol in BYTE_SYMBOLS}
    precomputed |= {
        special: _pack_uint32(token_id)
        for special, token_id in vocabulary.special_ids.items()
    }

    @remembered
    def encode_word(word: bytes) -> bytes:
        return b"".join(
            [
                precomputed.get(piece) or encode_piece(piece)
                for piece in vocabulary.pieces(word)
            ]
        )

    return lambda text: b"".join(map(encode_word, vocabulary.words(text)))


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and split into the fewest chunks of at most ``capacity`` tokens.

    Returns ``(doc_id, row_id, doc_tokens, start, length, token_ids)``; other columns are dropped. Null or empty
    text yields one chunk containing only ``eos_id``. Duplicate rows are kept and get distinct ``row_id`` values.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_definition(tokenizer_file))
    eos_suffix = _pack_uint32(eos_id)
    chunk_bytes = capacity * _TOKEN_ID_BYTES

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value)
        for batch in batches:
            for doc_ids, texts in workers.iter_batches(batch.columns):
                encoded = (encode(text) + eos_suffix for text in texts)
                chunks = [
                    [
                        ids[start : start + chunk_bytes]
                        for start in range(0, len(ids), chunk_bytes)
                    ]
                    for ids in encoded
                ]
                yield pa.record_batch(
                    {"doc_id": pa.array(doc_ids, pa.int64()), "pieces": chunks}
                )

    workers.ship_library(spark)
    texts = docs.select(
        F.col("doc_id").cast("long"), workers.to_utf8("text").alias("text")
    )
    last_chunk_length = (
        F.octet_length(F.element_at("pieces", -1)) / _TOKEN_ID_BYTES
    ).cast("long")
    return (
        texts.mapInArrow(tokenize, "doc_id long, pieces array<binary>")
        .withColumn("row_id", F.monotonically_increasing_id())
        .withColumn(
            "doc_tokens",
            (F.size("pieces") - 1).cast("long") * capacity + last_chunk_length,
        )
        .select(
            "doc_id",
            "row_id",
            "doc_tokens",
            F.posexplode("pieces").alias("number", "token_ids"),
        )
        .withColumn("start", F.col("number").cast("long") * capacity)
        .withColumn(
            "length", (F.octet_length("token_ids") / _TOKEN_ID_BYTES).cast("long")
        )
        .select("doc_id", "row_id", "doc_tokens", "start", "length", "token_ids")
    )


def pack(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_size: int = CHUNKS_PER_GROUP,
    seed: int = 0,
) -> DataFrame:
    """Pack ``chunks (row_id, start, length, ...)`` contiguously, adding or replacing ``sequence_id`` and ``offset``.

    Other columns pass through, so drop ``token_ids`` first if only the layout is needed. Chunks are materialized
    before grouping, so a retried task sees the same groups. Groups are assigned by row rather than by document
    or source, so duplicates are distributed too. Sequence ids are assigned in random order and may have gaps.
    """
    placeholder = F.lit(0).cast("long")
    chunks = scratch.materialize(chunks).withColumns(
        {"sequence_id": placeholder, "offset": placeholder}
    )
    num_groups = max(1, math.ceil(chunks.count() / group_size))
    group_col = unique_column_name(chunks, "group")
    hash_col = unique_column_name(chunks, "lot")

    def pack_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        group_id = key[0].as_py()
        table = table.sort_by(hash_col).drop_columns([group_col, hash_col])
        bins, offsets = np.array(
            first_fit_decreasing(table["length"].to_pylist(), capacity), np.int64
        ).T
        # Shuffle the bin ids: the first bins hold the longest chunks, so reading them in order would bias training.
        shuffled_bins = np.random.default_rng([seed, group_id]).permutation(
            bins.max() + 1
        )[bins]
        for name, values in ("sequence_id", shuffled_bins * num_groups + group_id), (
            "offset",
            offsets,
        ):
            table = table.set_column(
                table.schema.get_field_index(name), name, pa.array(values)
            )
        return table

    workers.ship_library(chunks.sparkSession)
    hashed_chunks = chunks.withColumn(
        hash_col, F.xxhash64(F.lit(seed), "row_id", "start")
    )
    return (
        hashed_chunks.withColumn(group_col, F.pmod(hash_col, F.lit(num_groups)))
        .groupBy(group_col)
        .applyInArrow(pack_group, chunks.schema)
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, padding_id: int = 0
) -> DataFrame:
    """Concatenate chunks into one row per sequence: ``(sequence_id, n_tokens, doc_ids, offsets, token_ids)``.

    Token ids are padded to ``capacity`` unless the sequence length is already a power of two.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    ids = F.aggregate(
        F.col("pieces.token_ids"), F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.rpad(
            ids,
            (padded_length * _TOKEN_ID_BYTES).cast("int"),
            F.lit(_pack_uint32(padding_id)),
        ).alias("token_ids"),
    )
