"""Connected components of linked rows, merged from tasks that each see a subset of the edges.

Tasks never emit edges, which grow quadratically within a near-duplicate cluster. Instead they emit
each row's edge count and local root, the smallest id reachable within the task. Rows with multiple
roots connect those local components.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.operators.graph import connected_components
from tenorlake.runtime import materialize


def connected_component_labels(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each of ``0 .. num_nodes - 1`` with the smallest node reachable via edges ``left, right``."""
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        left, right = root[left], root[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return root


def with_components(nodes: DataFrame) -> DataFrame:
    """Replace a materialized table's ``roots`` array with ``component``, the smallest reachable id."""
    nodes_with_root = nodes.withColumn("root", F.array_min("roots"))
    root_edges = nodes_with_root.select(
        "root", F.explode(F.array_remove("roots", F.col("root"))).alias("other")
    )
    components = connected_components(
        materialize(root_edges.distinct()), "root", "other"
    )
    labelled = nodes_with_root.join(
        components.withColumnRenamed("node", "root"), "root", "left"
    )
    return labelled.withColumn("component", F.coalesce("component", "root")).drop(
        "root", "roots"
    )


def propagate_to_duplicates(
    members: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Return ``id, n_links, component`` for each ``id, fingerprint`` row in ``members``.

    ``representatives`` has ``id, fingerprint, copies, links, component``; the last two are null
    for rows without links. Exact duplicates link to each other, and null fingerprints never match.
    """
    linked_fingerprints = representatives.selectExpr(
        "fingerprint",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "coalesce(component, id) AS component",
    ).filter("n_links > 0")
    return members.join(linked_fingerprints, "fingerprint", "left").selectExpr(
        "id", "coalesce(n_links, 0) AS n_links", "coalesce(component, id) AS component"
    )
