"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Paths shrink by a constant factor per
step instead of by one edge. No step collects a node's neighbours in a single task: each aggregates a minimum
and joins it back.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.operators.joins import skew_join
from stallbook.storage.scratch import discard, stage


def find_component_roots(
    input_edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Map every non-root ``node`` in the edge list to its ``root``, the smallest node in its component."""
    edges = stage(_orient_edges(input_edges, src_column, dst_column))
    while not _is_forest_of_stars(edges):
        large_star_edges = stage(_large_star(edges))
        discard(edges)
        edges = stage(_small_star(large_star_edges))
        discard(large_star_edges)
    return edges


def _orient_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Direct each edge from its larger node to its smaller one, dropping self-loops and duplicates."""
    oriented = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    return oriented.where("node != root").distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) as (centre, other)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _symmetrize_edges(edges).groupBy(F.col("centre").alias("root"))
    min_neighbours = neighbours.agg(F.min(F.least("centre", "other")).alias("smallest"))
    return _orient_edges(
        skew_join(edges, min_neighbours, ["root"], by=["node"]), "node", "smallest"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    node_to_relink = F.when(
        F.col("root") == F.col("smallest"), F.col("node")
    ).otherwise(F.col("root"))
    joined = skew_join(edges, min_neighbours, ["node"], by=["root"])
    return _orient_edges(
        joined.withColumn("handed", node_to_relink), "handed", "smallest"
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(F.count("*").alias("edges"), F.min("other").alias("smallest"))
    )
    return node_stats.where("smallest < centre and edges > 1").isEmpty()
