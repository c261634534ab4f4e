"""Multi-source shortest paths over graphs of arbitrary depth that may contain cycles."""

from pyspark.sql import DataFrame

from forecourt.operators.keyed import first_per_key, union_all
from forecourt.session import materialize

# Advance several hops per pass to amortize the fixed cost of materializing each pass.
_HOPS_PER_PASS = 4


def propagate_one_hop(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate `labels` (node, label, hops, origin) one hop along `edges` (parent, child)."""
    joined = edges.join(labels.withColumnRenamed("node", "parent"), "parent")
    return joined.selectExpr("child AS node", "label", "hops + 1 AS hops", "origin")


def nearest(labels: DataFrame) -> DataFrame:
    """Return the row with the fewest hops per node and label, breaking ties by smallest origin."""
    return first_per_key(labels, ["node", "label"], ["hops", "origin"])


def inherit_labels(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate the labels in `seeds` (node, label) to the seed nodes and all their descendants along `edges`.

    Returns (node, label, hops, origin) for the nearest seed with each label, breaking ties by smallest
    seed. State is one row per node and label rather than per node pair. Only nodes with children
    are traversed; leaves, which make up most of the graph, are joined once at the end.
    """
    edges = edges.distinct()
    parents = edges.selectExpr("parent AS node").distinct()
    internal_edges = materialize(
        edges.join(parents.withColumnRenamed("node", "child"), "child", "left_semi")
    )
    seed_labels = seeds.distinct().selectExpr(
        "node", "label", "0 AS hops", "node AS origin"
    )

    visited = frontier = materialize(seed_labels.join(parents, "node", "left_semi"))
    depth = 0
    while not frontier.isEmpty():
        discovered = [visited]
        for _ in range(_HOPS_PER_PASS):
            frontier = nearest(propagate_one_hop(frontier, internal_edges))
            discovered.append(frontier)
        depth += _HOPS_PER_PASS
        visited = materialize(nearest(union_all(discovered)))
        frontier = visited.filter(f"hops = {depth}")
    return nearest(seed_labels.unionByName(propagate_one_hop(visited, edges)))
