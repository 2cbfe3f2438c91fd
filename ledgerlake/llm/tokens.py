"""Token counting for byte-pair encoding (BPE), using a heap and a linked list.

A pre-token starts with one symbol per byte and each merge joins two symbols, so its token count is its byte length
minus the number of merges. Token ids are never looked up, and a pre-token of n bytes takes O(n log n) time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame

from ledgerlake.llm import workers
from ledgerlake.llm.vocabulary import Vocabulary, read_definition, remembered

MergeRanks = Mapping[tuple[str, str], int]


def count_merges(symbols: list[str], ranks: MergeRanks) -> int:
    """Count the BPE merges for ``symbols``, merging the lowest-ranked adjacent pair first (leftmost on ties)."""
    get_rank = ranks.get
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, zip(symbols, symbols[1:])))
        if rank is not None
    ]
    heapify(heap)
    # Append an empty sentinel that never merges; at index -1 it also serves as the first symbol's predecessor.
    symbols = [*symbols, ""]
    next_idx = list(range(1, len(symbols) + 1))
    prev_idx = list(range(-1, len(symbols)))
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_idx[left]
        # A heap entry is stale once either of its symbols has been merged into another.
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        before, after = prev_idx[left], next_idx[right]
        next_idx[left], prev_idx[after] = after, left
        num_merges += 1
        if (rank := get_rank((symbols[before], merged))) is not None:
            heappush(heap, (rank, before))
        if (rank := get_rank((merged, symbols[after]))) is not None:
            heappush(heap, (rank, left))
    return num_merges


@lru_cache(maxsize=1)
def counter(definition: str) -> Callable[[bytes], int]:
    """Build a token-counting function for a tokenizer definition, cached per worker."""
    vocabulary = Vocabulary(definition)
    model = json.loads(definition)["model"]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
    word_suffix = model.get("end_of_word_suffix") or ""

    def count_subwords(pretoken: str) -> int:
        if len(pretoken) == 1 or pretoken in vocabulary.special_ids:
            return 1
        return len(pretoken) - count_merges(
            [*pretoken[:-1], pretoken[-1] + word_suffix], ranks
        )

    count_word_tokens = remembered(
        lambda word: sum(map(count_subwords, vocabulary.pieces(word)))
    )
    return lambda text: sum(map(count_word_tokens, vocabulary.words(text)))


def count_tokens(
    docs: DataFrame, tokenizer_file: str | None = None, output_col: str = "n_tokens"
) -> DataFrame:
    """Add or replace ``output_col`` with the token count of each row's full ``text``.

    Counts match the ``tokenizers`` library with no special tokens added. A special token in the text counts as
    one, and null or empty text counts as zero. Duplicate rows are preserved. Runs in one pass with no shuffle.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_definition(tokenizer_file))
    token_count = workers.apply_udf_factory(
        spark, lambda: counter(definition.value), "long", workers.to_utf8("text")
    )
    return docs.withColumn(output_col, token_count)
