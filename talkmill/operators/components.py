"""Compute connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The number of iterations grows logarithmically, not linearly, with the length of a chain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least

from talkmill.runtime import materialize


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each ``node`` of an undirected graph to its ``component``, the smallest reachable node.

    The smallest node of each component is omitted from the output, as are isolated nodes.
    """
    ordered = input_edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges = materialize(ordered.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min(edges.low).alias("least")
    )
    # Materializing gives this side its own shuffle, so Spark can split a skewed join partition.
    joined = edges.join(materialize(min_neighbours), "low", "left")
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_edges = edges.join(min_neighbours, "high").selectExpr(
        "if(low = least, high, low)", "least"
    )
    return new_edges.toDF("high", "low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbours."""
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(expr("bool_or(neighbour < node) AND count(*) > 1").alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
