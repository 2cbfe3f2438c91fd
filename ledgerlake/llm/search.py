"""Exact top-k inner product search using branch-and-bound over vectors in a columnar layout.

Based on de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data" (2002). Scores are accumulated
one slice of dimensions at a time. The contribution of the remaining dimensions is bounded by the product of the
two residual norms, so a candidate whose upper bound is below a query's k-th best score is pruned, and the
remaining candidates are compacted before the next slice is read.

Queries and candidates are both hash-partitioned into blocks of bounded size, and each pair of blocks (a tile) is
searched within a task. Neither side is broadcast or collected.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake import scratch
from ledgerlake.llm import workers
from ledgerlake.operators.ranking import keep_first, top_k
from ledgerlake.session import shuffle_partitions

QUERIES_PER_BLOCK = 1024
CANDIDATES_PER_BLOCK = 16_384

# Blocks of high-dimensional vectors get fewer rows to stay within this many components.
_COMPONENTS_PER_BLOCK = 2**22
# Candidates are scanned in batches (strips). The first is small because it only seeds each query's pruning threshold.
_FIRST_STRIP, _WIDEST_STRIP = 64, 512
_MIN_DIMENSIONS = 4
# Below this fraction of unpruned (query, candidate) pairs, a sparse gather is cheaper than a matrix product.
_SPARSE_SHARE = 0.08
_NO_SCORE = -(2**62)


def quantize(
    embeddings: DataFrame, scale: float = 64.0, column: str = "embedding"
) -> DataFrame:
    """Return ``(vec_id, vector)`` with each component x quantized to the integer ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null, NaN or infinite component are dropped.
    """

    def is_finite(component: Column) -> Column:
        return F.coalesce(F.abs(component) < math.inf, F.lit(False))

    vectors = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col(column).cast("array<double>").alias("vector"),
    )
    valid_df = vectors.filter(F.isnotnull("vec_id") & F.forall("vector", is_finite))
    return valid_df.withColumn(
        "vector", F.transform("vector", lambda component: F.floor(scale * component))
    )


@dataclass(frozen=True)
class VectorBlock:
    """Vectors in columnar layout: ``components[dimension]`` holds that dimension of every vector, sorted by id."""

    ids: np.ndarray
    components: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> VectorBlock:
        table = table.sort_by("vec_id")
        vectors = table["vector"].combine_chunks()
        lengths = vectors.value_lengths().to_numpy()
        values = vectors.flatten().to_numpy()
        min_dtype = np.min_scalar_type(
            min(int(values.min(initial=-1)), -1 - int(values.max(initial=0)))
        )
        padded = np.zeros((len(table), max(lengths.max(), 1)), min_dtype)
        padded[np.arange(padded.shape[1]) < lengths[:, None]] = values
        return cls(table["vec_id"].to_numpy(), np.ascontiguousarray(padded.T))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, ids=self.ids, components=self.components)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> VectorBlock:
        return cls(**np.load(io.BytesIO(data)))


class SearchTile:
    """Top-k search of one query block against one candidate block."""

    def __init__(self, queries: VectorBlock, candidates: VectorBlock) -> None:
        self._query_ids = queries.ids
        self._candidate_ids = candidates.ids
        num_dims = min(len(queries.components), len(candidates.components))
        matrices = queries.components[:num_dims], candidates.components[:num_dims]
        query_squares, candidate_squares = (
            np.square(matrix, dtype=np.float64) for matrix in matrices
        )
        # High-magnitude dimensions go first. Each slice takes half of the rest, as early bounds are too loose to prune.
        dim_order = np.argsort(
            -query_squares.sum(axis=1) * candidate_squares.sum(axis=1), kind="stable"
        )
        ends = [
            num_dims - (num_dims >> shift)
            for shift in range(1, (num_dims // _MIN_DIMENSIONS).bit_length())
        ]
        self._steps = [
            slice(start, end) for start, end in zip([0, *ends], [*ends, num_dims])
        ]
        self._query_rest, self._candidate_rest = (
            np.sqrt(
                [squares[dim_order[step.stop :]].sum(axis=0) for step in self._steps]
            )
            for squares in (query_squares, candidate_squares)
        )
        score_bound = math.sqrt(
            query_squares.sum(axis=0).max() * candidate_squares.sum(axis=0).max()
        )
        if score_bound >= -_NO_SCORE:
            raise OverflowError(
                "These inner products may not fit 64 bits; quantize with a smaller scale"
            )
        # float64 multiplication is faster and is exact for integers in this range.
        dtype = np.float64 if score_bound < 2**52 else np.int64
        self._queries, self._candidates = (
            matrix[dim_order].astype(dtype) for matrix in matrices
        )
        self._rounding = score_bound * 1e-9
        self.products = 0

    def _survivors(
        self, active: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, candidate indices and scores for a strip's pairs that meet the query's threshold."""
        steps = enumerate(self._steps)
        sums = np.zeros((len(thresholds), len(active)), self._queries.dtype)
        for step, dims in steps:
            sums += self._queries[dims].T @ self._candidates[dims, active]
            self.products += sums.size * (dims.stop - dims.start)
            viable = (
                sums
                + np.outer(self._query_rest[step], self._candidate_rest[step, active])
                >= thresholds[:, None]
            )
            if np.count_nonzero(viable) <= _SPARSE_SHARE * viable.size:
                break
            if not (candidate_mask := viable.any(axis=0)).all():
                active = active[candidate_mask]
                sums = sums[:, candidate_mask]
                viable = viable[:, candidate_mask]
        q_idx, positions = np.nonzero(viable)
        c_idx = active[positions]
        scores = sums[q_idx, positions]
        for step, dims in steps:
            left = self._queries[dims].take(q_idx, 1)
            right = self._candidates[dims].take(c_idx, 1)
            scores += np.einsum("dp,dp->p", left, right)
            self.products += left.size
            pair_mask = (
                scores
                + self._query_rest[step, q_idx] * self._candidate_rest[step, c_idx]
                >= thresholds[q_idx]
            )
            q_idx = q_idx[pair_mask]
            c_idx = c_idx[pair_mask]
            scores = scores[pair_mask]
        not_self_match = self._query_ids[q_idx] != self._candidate_ids[c_idx]
        return (
            q_idx[not_self_match],
            c_idx[not_self_match],
            scores[not_self_match].astype(np.int64),
        )

    def best(self, k: int) -> pa.RecordBatch:
        """Return the top ``k`` ``(query_id, vec_id, score)`` per query, counting multiplications in ``products``."""
        num_queries = len(self._query_ids)
        num_candidates = len(self._candidate_ids)
        top = (
            np.repeat(np.arange(num_queries), k),
            np.zeros(num_queries * k, np.int64),
            np.full(num_queries * k, _NO_SCORE),
        )
        start = 0
        while start < num_candidates:
            stop = min(
                num_candidates, start + min(max(start, _FIRST_STRIP), _WIDEST_STRIP)
            )
            # Ids are sorted, so a later candidate loses ties and must exceed the k-th best score by at least 1.
            thresholds = top[2][k - 1 :: k] + 1 - self._rounding
            new_matches = self._survivors(np.arange(start, stop), thresholds)
            q_idx, c_idx, scores = map(np.concatenate, zip(top, new_matches))
            sort_order = np.lexsort((c_idx, -scores, q_idx))
            query_offsets = np.searchsorted(q_idx[sort_order], np.arange(num_queries))
            top_idx = sort_order[(query_offsets[:, None] + np.arange(k)).ravel()]
            top, start = (q_idx[top_idx], c_idx[top_idx], scores[top_idx]), stop
        q_idx, c_idx, scores = (column[top[2] != _NO_SCORE] for column in top)
        ids = {"query_id": self._query_ids[q_idx], "vec_id": self._candidate_ids[c_idx]}
        return pa.record_batch({**ids, "score": scores})


def _partition_into_blocks(
    vectors: DataFrame, rows_per_block: int, side: str
) -> tuple[DataFrame, int]:
    """Hash-partition ``vectors`` by id; return the serialized blocks ``({side}_block, {side})`` and the block count."""
    deduped_df = scratch.materialize(
        keep_first(vectors.select("vec_id", "vector"), ["vec_id"], ["vector"])
    )
    num_rows, num_dims = deduped_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    num_blocks = max(
        1,
        math.ceil(num_rows / rows_per_block),
        math.ceil(num_rows * (num_dims or 0) / _COMPONENTS_PER_BLOCK),
    )

    def serialize_block(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        return pa.table(
            {
                f"{side}_block": [key[0].as_py()],
                side: [VectorBlock.of(group).to_bytes()],
            }
        )

    keyed_df = deduped_df.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))
    )
    return (
        keyed_df.groupBy("block").applyInArrow(
            serialize_block, f"{side}_block long, {side} binary"
        ),
        num_blocks,
    )


def find_top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    queries_per_block: int = QUERIES_PER_BLOCK,
    candidates_per_block: int = CANDIDATES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product as ``(query_id, rank, vec_id, score)``.

    Both inputs must be in the format returned by ``quantize``. Ranks start at 1, ties go to the smaller ``vec_id``,
    and self-matches (same id) are excluded. A query gets fewer than ``k`` rows if there are too few candidates.
    Shorter vectors are zero-padded, and duplicate ids keep the vector that sorts first. Block sizes do not affect
    the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    workers.ship_library(spark)
    query_blocks, num_query_blocks = _partition_into_blocks(
        queries, queries_per_block, "query"
    )
    candidate_blocks, num_candidate_blocks = _partition_into_blocks(
        candidates, candidates_per_block, "candidate"
    )

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(batch["query"], batch["candidate"]):
                yield SearchTile(
                    *(VectorBlock.from_bytes(serialized.as_py()) for serialized in pair)
                ).best(k)

    # Tiles are compute-heavy for their size in bytes, so set the partition count instead of relying on AQE coalescing.
    join_keys = ["query_block", "candidate_block"]
    num_partitions = min(
        num_query_blocks * num_candidate_blocks, shuffle_partitions(spark)
    )

    def replicate_blocks(
        blocks: DataFrame, other_key: str, num_replicas: int
    ) -> DataFrame:
        block_ids = F.sequence(F.lit(0).cast("long"), F.lit(num_replicas - 1))
        return blocks.withColumn(other_key, F.explode(block_ids)).repartition(
            num_partitions, *join_keys
        )

    tiles = replicate_blocks(
        query_blocks, "candidate_block", num_candidate_blocks
    ).join(
        replicate_blocks(candidate_blocks, "query_block", num_query_blocks).hint(
            "merge"
        ),
        join_keys,
    )
    matches = tiles.select("query", "candidate").mapInArrow(
        search_tiles, "query_id long, vec_id long, score long"
    )
    ranked_df = top_k(matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return ranked_df.select("query_id", "rank", "vec_id", "score")
