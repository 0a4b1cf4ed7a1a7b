"""Graph traversals of arbitrary depth, with an iteration count logarithmic in path length."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.runtime import materialize

# Each iteration incurs a write, so amortize it over several jumps through the same lookup table.
_JUMPS_PER_PASS = 3


def find_roots(edges: DataFrame) -> DataFrame:
    """Traverse ``node, parent, payload`` rows from each node until the parent is null or missing.

    Returns ``node``, ``root`` (the payload of the last node on the path), that node's ``parent``,
    the number of ``hops``, and ``ended``, which is false if the path leads into a cycle.
    """
    paths = edges.selectExpr(
        "node", "payload AS root", "parent", "0L AS hops", "parent IS NULL AS ended"
    )
    resolved = [paths.filter("ended")]
    pending = paths.filter("NOT ended")
    pending_count = None
    while True:
        all_paths = functools.reduce(DataFrame.unionByName, resolved, pending)
        lookup = all_paths.selectExpr(
            "node AS parent", "struct(root, parent, hops, ended) AS onward"
        )
        for _ in range(_JUMPS_PER_PASS):
            pending = _jump_pointers(pending, lookup)
        paths = materialize(pending)
        resolved.append(paths.filter("ended"))
        pending = paths.filter("NOT ended")
        # The pending path nearest a root always resolves, so no progress means only cycles remain.
        previous_count = pending_count
        pending_count = pending.count()
        if pending_count in (0, previous_count):
            return functools.reduce(DataFrame.unionByName, resolved, pending)


def _jump_pointers(paths: DataFrame, lookup: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path that starts at its current parent."""
    is_terminal = "ended OR onward IS NULL"
    # Join resolved paths on their own node, as null parent keys would skew them into a single task.
    join_condition = F.expr("if(ended, node, walk.parent) = lookup.parent")
    return (
        paths.alias("walk")
        .join(lookup.alias("lookup"), join_condition, "left")
        .selectExpr(
            "node",
            f"if({is_terminal}, root, onward.root) AS root",
            f"if({is_terminal}, walk.parent, onward.parent) AS parent",
            f"if({is_terminal}, hops, hops + 1 + onward.hops) AS hops",
            f"{is_terminal} OR onward.ended AS ended",
        )
    )


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Return ``node, component`` for every connected node except each component's minimum.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which never increase the number of edges.
    """
    endpoints = f"{left}, {right}"
    oriented = edges.selectExpr(
        f"greatest({endpoints}) AS node", f"least({endpoints}) AS to"
    )
    current_edges = oriented.filter("node != to")
    while True:
        symmetric_edges = current_edges.selectExpr(
            "stack(2, node, to, to, node) AS (node, to)"
        )
        node_stats = _compute_neighbourhood_stats(symmetric_edges)
        if node_stats.filter("degree > 1 AND least < node").isEmpty():
            return current_edges.withColumnRenamed("to", "component")
        rewired = _large_star(symmetric_edges, node_stats)
        current_edges = materialize(
            _small_star(rewired, _compute_neighbourhood_stats(rewired))
        )


def _compute_neighbourhood_stats(edges: DataFrame) -> DataFrame:
    """Materialize each node's degree and minimum neighbour, so joins can split skewed keys."""
    aggregates = [F.count("*").alias("degree"), F.min("to").alias("least")]
    return materialize(edges.groupBy("node").agg(*aggregates))


def _large_star(symmetric_edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node of its neighbourhood."""
    larger_neighbours = symmetric_edges.filter("to > node").join(node_stats, "node")
    return larger_neighbours.selectExpr("to AS node", "least(node, least) AS to")


def _small_star(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    joined = edges.join(node_stats, "node")
    return joined.selectExpr(
        "if(to = least, node, to) AS node", "least AS to"
    ).distinct()
