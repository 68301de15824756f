"""Connected components and hop distances, computed with iterative joins that run until convergence.

State is materialized to shared storage between steps, so query plans stay short and losing an executor
only requires recomputing the current step.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from tollbook.operators.joins import SaltedJoinSide, with_group_totals
from tollbook.sources.workspace import LoopState, cached, materialize

_LAYERS_PER_UNION = 32
_EDGES_PER_SALT_BUCKET = 2048


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in a graph of undirected ``(source, target)`` edges.

    A component's root is its smallest node. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), so the number of steps
    is logarithmic in a chain's length. Edges of high-degree nodes are salted across many tasks.
    """
    node = col("node")
    root = col("root")
    min_node = col("low")
    oriented_edges = edges.select(
        greatest("source", "target").alias("node"),
        least("source", "target").alias("root"),
    )
    state = LoopState()
    links = state.store(oriented_edges.filter(node != root).distinct())
    while not _is_star_forest(links):
        # Large star: link each node's larger neighbours to the minimum of the node and its neighbours.
        with_min = with_group_totals(
            _symmetrize_edges(links), ["node"], "root", low=(F.min, least(node, root))
        )
        links = state.store(
            with_min.filter(root > node)
            .select(root.alias("node"), min_node.alias("root"))
            .distinct()
        )
        # Small star: link each node and its smaller neighbours to the smallest of them.
        with_min = with_group_totals(links, ["node"], "root", low=(F.min, root))
        relinked_node = when(root == min_node, node).otherwise(root)
        links = state.store(
            with_min.select(
                relinked_node.alias("node"), min_node.alias("root")
            ).distinct()
        )
    return links


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    reverse_edge = struct(col("root").alias("node"), col("node").alias("root"))
    return links.select(inline(array(struct("node", "root"), reverse_edge)))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that links to a smaller node has no other edges."""
    has_parent = bool_or(col("root") < col("node"))
    nodes = (
        _symmetrize_edges(links)
        .groupBy("node")
        .agg((has_parent & (F.count("*") > 1)).alias("unsettled"))
    )
    return nodes.filter("unsettled").isEmpty()


def compute_hop_distances(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return ``(node, hops)`` for each node reachable from a seed ``node`` via undirected ``(source, target)`` edges.

    Uses breadth-first search. In an undirected graph, a layer's neighbours lie in the previous, same or next
    layer, so each step checks only two layers rather than all visited nodes. Edges are shuffled once and cached,
    with high-degree nodes salted across buckets; each step shuffles only the frontier and its neighbours.
    """
    reverse_edge = struct(col("target").alias("source"), col("source").alias("target"))
    symmetric_edges = edges.select(
        inline(array(struct("source", "target"), reverse_edge))
    )
    salted_edges = SaltedJoinSide(symmetric_edges, ["source"], _EDGES_PER_SALT_BUCKET)
    layers = [materialize(seeds.select("node", lit(0).alias("hops")).distinct())]
    with cached(salted_edges.rows):
        for hops in count(1):
            if layers[-1].isEmpty():
                return _union(layers)
            out_edges = salted_edges.join(
                layers[-1].select(col("node").alias("source"))
            )
            candidates = _union(
                [
                    out_edges.select(
                        col("target").alias("node"), lit(hops).alias("hops")
                    ),
                    *layers[-2:],
                ]
            )
            min_hops = candidates.groupBy("node").agg(F.min("hops").alias("hops"))
            layers.append(materialize(min_hops.filter(col("hops") == hops)))
            if len(layers) > _LAYERS_PER_UNION:
                layers[:-2] = [materialize(_union(layers[:-2]))]


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
