"""PageRank on an undirected bipartite graph.

Each iteration propagates scores from one side to the other and back, so it does the work of two standard power
iterations. The iteration matrix has real eigenvalues between 0 and the damping factor squared, which allows
Chebyshev acceleration (Golub and Varga, 1961): the error falls by two thirds per iteration on any such graph.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.operators.joins import HotKeys
from stallbook.session import shuffle_partitions, run_concurrently
from stallbook.storage.scratch import discard, stage, stage_and_measure


@dataclass(frozen=True)
class _EdgesByEnd:
    """Edges salted, partitioned and sorted once by one endpoint, to avoid reshuffling them on every iteration."""

    hot: HotKeys
    edges: DataFrame

    @classmethod
    def prepare(cls, edges_df: DataFrame, src_col: str, dst_col: str) -> "_EdgesByEnd":
        hot_keys = HotKeys.find(edges_df, [src_col])
        salted_df = hot_keys.scatter(edges_df, [dst_col]).repartition(
            shuffle_partitions(edges_df.sparkSession), *hot_keys.salted_key
        )
        return cls(
            hot_keys, salted_df.sortWithinPartitions(*hot_keys.salted_key).persist()
        )

    def send(self, node_values_df: DataFrame) -> DataFrame:
        """Join each edge to the values of its source node."""
        return self.edges.join(self.hot.replicate(node_values_df), self.hot.salted_key)


def bipartite_pagerank(
    pairs_df: DataFrame,
    node_col: str,
    neighbor_col: str,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Compute the ``degree`` and ``score`` of every node in ``node_col``. Duplicate pairs count as one edge.

    The scores of both sides sum to 1. Each has a guaranteed relative error of at most ``tolerance``: iteration
    stops only when no node's residual exceeds that fraction of the score it gets from teleportation alone.
    """
    spark = pairs_df.sparkSession
    edges_df = stage(pairs_df.select(node_col, neighbor_col).distinct())
    forward, backward, (checkpoint_df, graph_metrics), num_neighbors = run_concurrently(
        spark,
        lambda: _EdgesByEnd.prepare(edges_df, node_col, neighbor_col),
        lambda: _EdgesByEnd.prepare(edges_df, neighbor_col, node_col),
        lambda: stage_and_measure(
            edges_df.groupBy(node_col).agg(F.count("*").alias("degree")),
            nodes=F.count("*"),
            edges=F.sum("degree"),
        ),
        lambda: edges_df.select(neighbor_col).distinct().count(),
    )
    teleport = (1 - damping) / max(graph_metrics["nodes"] + num_neighbors, 1)
    initial_score = F.col("degree") / (2 * (graph_metrics["edges"] or 1))
    state_df = checkpoint_df.withColumns(
        {"score": initial_score, "previous": initial_score}
    )
    relaxation_factor = 2 / (2 - damping**2)
    try:
        for momentum in _chebyshev_weights(damping**2 / (2 - damping**2)):
            updated_df = state_df.join(
                _run_iteration(state_df, forward, backward, damping, teleport), node_col
            )
            residual = F.col("swept") - F.col("score")
            previous_checkpoint_df = checkpoint_df
            checkpoint_df, metrics = stage_and_measure(
                updated_df, error=F.max(F.abs(residual) / F.col("floor"))
            )
            discard(previous_checkpoint_df)
            if (metrics["error"] or 0) <= tolerance:
                break
            relaxed_score = F.col("score") + relaxation_factor * residual
            accelerated_score = F.col("previous") + momentum * (
                relaxed_score - F.col("previous")
            )
            state_df = checkpoint_df.select(
                node_col,
                "degree",
                accelerated_score.alias("score"),
                F.col("score").alias("previous"),
            )
    finally:
        forward.edges.unpersist()
        backward.edges.unpersist()
    return checkpoint_df.select(node_col, "degree", F.col("swept").alias("score"))


def _run_iteration(
    state_df: DataFrame,
    forward: _EdgesByEnd,
    backward: _EdgesByEnd,
    damping: float,
    teleport: float,
) -> DataFrame:
    """Return each node's score after one iteration as ``swept``, and its teleportation-only part as ``floor``."""
    (node_col,), (neighbor_col,) = forward.hot.key, backward.hot.key
    forward_contribs_df = forward.send(
        state_df.select(node_col, (F.col("score") / F.col("degree")).alias("share"))
    )
    backward_contribs_df = forward_contribs_df.groupBy(neighbor_col).agg(
        ((teleport + damping * F.sum("share")) / F.count("*")).alias("share"),
        (teleport / F.count("*")).alias("least_share"),
    )
    contribs_by_node = backward.send(backward_contribs_df).groupBy(node_col)
    return contribs_by_node.agg(
        (teleport + damping * F.sum("share")).alias("swept"),
        (teleport + damping * F.sum("least_share")).alias("floor"),
    )


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight
