"""Connected components, either distributed over an edge DataFrame or computed locally within a task."""

from collections.abc import Iterable
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from funnelwright.operators.skew import HotKeys, lookup
from funnelwright.storage.scratch import ScratchDir

_EDGES_PER_MERGE = 1 << 20


def connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return ``(id, parent)`` for each non-root node, where ``parent`` is the minimum id in its component.

    ``edges`` has the same two columns. The large-star and small-star steps of Kiveris et al. (2014) alternate until
    every component is a star. Neither step increases the edge count or collects a node's neighbours in one task, and
    the number of steps is logarithmic in the component size. Each step is materialized to ``scratch``.
    """
    oriented_edges = edges.select(
        greatest("id", "parent").alias("id"), least("id", "parent").alias("parent")
    )
    edges = oriented_edges.filter("id <> parent")
    for step in count():
        edges = scratch.materialize(edges.distinct(), f"links-{step}")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(edges) if step % 2 else _large_star(edges)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, id, true, parent, false) AS (node, has_parent)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("any(has_parent) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    min_parents = (
        edges.groupBy("id")
        .agg(F.min("parent").alias("lowest"))
        .withColumnRenamed("id", "parent")
    )
    return lookup(edges, min_parents, HotKeys.find(edges, "parent")).selectExpr(
        "id", "coalesce(lowest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum parent, and attach its other parents to that minimum."""
    min_parents = edges.groupBy("id").agg(F.min("parent").alias("lowest"))
    joined_df = lookup(edges, min_parents, HotKeys.find(edges, "id"))
    return joined_df.selectExpr(
        "if(parent = lowest, id, parent) AS id", "lowest AS parent"
    )


def local_connected_components(
    num_nodes: int, edges: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the minimum node index in each node's component. Edges are streamed in blocks and not retained."""
    roots = np.arange(num_nodes)
    pending_blocks = []
    num_pending_edges = 0
    for block in edges:
        pending_blocks.append(np.stack(block))
        num_pending_edges += len(block[0])
        if num_pending_edges >= _EDGES_PER_MERGE:
            roots = _merge_components(roots, np.hstack(pending_blocks))
            pending_blocks = []
            num_pending_edges = 0
    return (
        _merge_components(roots, np.hstack(pending_blocks)) if pending_blocks else roots
    )


def _merge_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    while (edges := roots[edges[:, roots[edges[0]] != roots[edges[1]]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
