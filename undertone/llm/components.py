"""Distributed connected components for graphs of any size.

Implements the alternating large-star/small-star algorithm of Kiveris et al.,
"Connected Components in MapReduce and Beyond".
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.llm.frames import with_group_aggregates
from undertone.sources.scratch import materialize


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node ID in its component.

    ``raw_edges`` has two columns of non-null node IDs; direction and duplicates are ignored. No task
    holds a whole component or all neighbours of a node, and each iteration ends in a reliable checkpoint.
    """
    edges = materialize(_canonicalize_edges(raw_edges))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    oriented_edges = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("other")
    )
    return oriented_edges.filter("node != other").distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, ["node"], "other", lowest=(F.min, "other"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "other > node"
    )
    return larger_neighbours.selectExpr(
        "other AS node", "least(node, lowest) AS other"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return _canonicalize_edges(
        _with_min_neighbour(edges).selectExpr(
            "if(other = lowest, node, other) AS a", "lowest"
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.expr("count(*) AS degree"), F.expr("min(other) AS lowest"))
    )
    return node_stats.filter("lowest < node AND degree > 1").count() == 0


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's component, for the in-memory graph of one tile.

    This lets a tile emit one edge per node, regardless of how many pairs it finds.
    """
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed_roots := roots[roots], roots):
            roots = compressed_roots
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots
