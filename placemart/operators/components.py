"""Distributed connected components for graphs of any size and topology.

Each iteration applies the large-star and small-star steps from Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), so a chain of length n converges in about log(n) iterations. Leaves are pruned
before each iteration, so the many small components finish early and only the few long chains are shuffled
again. No step collects a node's adjacency list, so high-degree nodes are safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from placemart.operators.relational import skew_safe_join
from placemart.session import materialize_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list to its ``root``, the minimum node in its component.

    ``edges`` must hold distinct (``node``, ``parent``) pairs with ``parent < node``. It is read multiple times.
    """
    representative_maps = []
    while not edges.isEmpty():
        representative_maps.append(_get_representatives(edges))
        edges = materialize_as_table(
            _small_star(_large_star(_prune_leaves(edges, representative_maps[-1])))
        )
    roots = edges.withColumnRenamed("parent", "root")
    for representatives in reversed(representative_maps):
        resolved = skew_safe_join(
            representatives, roots.withColumnRenamed("node", "deputy"), ["deputy"]
        )
        roots = resolved.selectExpr("node", "coalesce(root, deputy) AS root")
    return roots


def _get_representatives(edges: DataFrame) -> DataFrame:
    """Map each node to its representative in later iterations: its only parent if it is a leaf, otherwise itself."""
    endpoints = edges.selectExpr(
        "stack(2, node, parent, parent, parent) AS (node, target)"
    )
    return endpoints.groupBy("node").agg(
        expr("if(count(*) = 1, min(target), node) AS deputy")
    )


def _prune_leaves(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    return skew_safe_join(
        edges, representatives.filter("node = deputy"), ["node"], "left_semi"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's minimum parent, if any."""
    grandparents = (
        edges.groupBy("node")
        .agg(F.min("parent").alias("grandparent"))
        .withColumnRenamed("node", "parent")
    )
    return (
        skew_safe_join(edges, grandparents, ["parent"])
        .selectExpr("node", "coalesce(grandparent, parent) AS parent")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent and connect its other parents to that minimum."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    joined = skew_safe_join(edges, min_parents, ["node"], "inner")
    return joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    ).distinct()
