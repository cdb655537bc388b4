"""Connected components of an undirected graph, computed from its edge list."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.skew import join_lookup
from cardsift.sources.scratch import materialize

# Edges often point to the smallest node in a component. These star graphs contract in a single
# iteration when nodes are compared by raw ID, so hashing only starts after this many iterations.
_UNHASHED_ITERATIONS = 3


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with a ``root`` that uniquely identifies its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node is merged into the
    neighbour with the lowest hash. On average the graph shrinks by a constant factor per iteration
    regardless of its shape, so even a long chain takes a logarithmic number of iterations.
    """
    edges = edge_list.toDF("node", "other")
    mappings = []
    for iteration in count():
        edges = materialize(edges.where(F.col("node") != F.col("other")).distinct())
        if edges.isEmpty():
            break
        node_to_root = materialize(_lowest_neighbours(edges, iteration))
        mappings.append(node_to_root)
        with_node_root = join_lookup(edges, node_to_root, "node")
        with_both_roots = join_lookup(
            with_node_root,
            node_to_root.toDF("other", "other_root"),
            "other",
            measured_on=edges,
        )
        edges = with_both_roots.selectExpr("root AS node", "other_root AS other")

    roots = mappings.pop() if mappings else edges.toDF("node", "root")
    for node_to_root in reversed(mappings):
        resolved = join_lookup(
            node_to_root, roots.toDF("root", "final_root"), "root", "left"
        )
        roots = resolved.select("node", F.coalesce("final_root", "root").alias("root"))
    return roots


def _lowest_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each ``node`` to a ``root``: the lowest-ordered of the node and its neighbours."""
    endpoints = [
        F.struct(
            (
                F.lit(0)
                if iteration < _UNHASHED_ITERATIONS
                else F.xxhash64(F.lit(iteration), column)
            ).alias("order"),
            F.col(column).alias("root"),
        )
        for column in edges.columns
    ]
    node = F.explode(F.array(*edges.columns)).alias("node")
    candidates = edges.select(node, F.least(*endpoints).alias("lower_end"))
    return candidates.groupBy("node").agg(F.min("lower_end")["root"].alias("root"))
