"""Graph algorithms built on joins and aggregations. No step collects a node's adjacency list into one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake import scratch
from ledgerlake.operators.skew import HotKeys, salted_join

# Propagation steps that run in one query, reusing the shuffled edges, before lineage is truncated.
_STEPS_PER_QUERY = 5


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Find the connected components of the edges ``(node, other)`` and return ``(node, root)`` rows.

    The root is the smallest node in its component and has no row of its own.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), so the number of iterations is logarithmic in the length of the longest path.
    """
    oriented_df = input_edges_df.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    edges_df = scratch.materialize(
        oriented_df.filter(F.col("node") != F.col("other")).distinct()
    )
    while not _is_star_forest(edges_df):
        hot_keys = HotKeys.find(_symmetrise_edges(edges_df), "node")
        edges_df = scratch.materialize(
            _small_star(_large_star(edges_df, hot_keys), hot_keys)
        )
    return edges_df.withColumnRenamed("other", "root")


def _symmetrise_edges(edges_df: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges_df.select(F.inline(F.array(F.struct("node", "other"), reversed_edge)))


def _with_min_neighbour(edges_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    min_neighbour_df = edges_df.groupBy("node").agg(
        F.least(F.min("other"), F.col("node")).alias("least")
    )
    return salted_join(edges_df, min_neighbour_df, hot_keys, spread_by="other")


def _large_star(edges_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    larger_neighbours_df = _with_min_neighbour(
        _symmetrise_edges(edges_df), hot_keys
    ).filter(F.col("other") > F.col("node"))
    return larger_neighbours_df.select(
        F.col("other").alias("node"), F.col("least").alias("other")
    ).distinct()


def _small_star(edges_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        _with_min_neighbour(edges_df, hot_keys)
        .select(source_node.alias("node"), F.col("least").alias("other"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    nodes_df = (
        _symmetrise_edges(edges_df)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.count("*").alias("degree"))
    )
    return nodes_df.filter(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def propagate_scores(
    edges_df: DataFrame, num_steps: int, restart_prob: float
) -> DataFrame:
    """Propagate initial scores (``start``) over a bipartite graph of distinct edges ``(node, start, hub)``.

    Each step sets every hub to the mean score of its nodes, then sets every node to
    ``restart_prob * start + (1 - restart_prob) * mean(its hubs)``. Returns ``(node, start, score)``.
    """
    edges_df = scratch.materialize(edges_df)
    hot_nodes = HotKeys.find(edges_df, "node")
    hot_hubs = HotKeys.find(edges_df, "hub")
    initial_score = F.max("start").alias("start")
    hub_score = F.avg("score").alias("value")
    node_score = (
        restart_prob * F.max("start") + (1 - restart_prob) * F.avg("value")
    ).alias("score")

    scored_edges_df = edges_df.withColumn("score", F.col("start"))
    node_scores_df = scored_edges_df.groupBy("node").agg(
        initial_score, F.max("score").alias("score")
    )
    for step in range(1, num_steps + 1):
        hub_scores_df = scored_edges_df.groupBy("hub").agg(hub_score)
        node_scores_df = (
            salted_join(edges_df, hub_scores_df, hot_hubs, spread_by="node")
            .groupBy("node")
            .agg(initial_score, node_score)
        )
        if step % _STEPS_PER_QUERY == 0 and step < num_steps:
            node_scores_df = scratch.materialize(node_scores_df)
        scored_edges_df = salted_join(
            edges_df.drop("start"), node_scores_df, hot_nodes, spread_by="hub"
        )
    return node_scores_df
