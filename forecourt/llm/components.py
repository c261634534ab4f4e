"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step computes a per-node minimum, partially aggregated before the shuffle, and a join whose skewed keys
are split by AQE. No component is ever collected into a single task, and path lengths shrink geometrically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.session import materialize


def _with_min_neighbour(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Left-join each node's minimum neighbour onto `edges`.

    The aggregate is materialized because Spark only splits a skewed join if it shuffles both sides for that join.
    """
    return edges.join(
        materialize(neighbours.groupBy("node").agg(F.min("root").alias("least"))),
        "node",
        "left",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    reversed_edges = edges.select(
        F.col("root").alias("node"), F.col("node").alias("larger")
    )
    joined = _with_min_neighbour(reversed_edges, edges)
    return joined.select(
        F.col("larger").alias("node"), F.coalesce("least", "node").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined = _with_min_neighbour(edges, edges)
    relinked_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(relinked_node.alias("node"), F.col("least").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "id"))
    return (
        endpoints.groupBy("id")
        .agg(((F.min("end") == 0) & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` in the edge list (`a`, `b`) to its `root`, the minimum node in its component.

    Returns one row per non-root node. Self-loops, duplicate edges and edges with a null endpoint are ignored.
    """
    oriented_edges = input_edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = materialize(
        oriented_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_large_star(materialize(_small_star(edges))).distinct())
    return edges
