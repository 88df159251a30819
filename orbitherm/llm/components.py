"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Both steps reconnect nodes to smaller ones without increasing the edge count, until each component
is a star centred on its minimum node. Adjacency lists are never collected: each neighbourhood's
minimum is aggregated and joined back, with salting for high-degree nodes.
"""

from pyspark.sql import DataFrame

from orbitherm.functions.sql import aliased_columns
from orbitherm.llm.joins import lookup
from orbitherm.sources.storage import materialize


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, identified by the smallest reachable node.

    The smallest node of each component is omitted from the result. `raw_edges` has two node
    columns. Edge direction, duplicates, self-loops and nulls are ignored.
    """
    pairs = raw_edges.toDF("a", "b").filter("a != b")
    edges = materialize(
        pairs.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )
    while not (non_star_nodes := materialize(_non_star_nodes(edges))).isEmpty():
        edges = materialize(_small_star(_large_star(edges, non_star_nodes)))
    return edges.selectExpr("high AS node", "low AS component")


def _non_star_nodes(edges: DataFrame) -> DataFrame:
    """Find nodes with a smaller neighbour and a degree above 1. A star forest has none."""
    endpoints = (
        "inline(array((high AS node, low AS lesser), (low AS node, NULL AS lesser)))"
    )
    return (
        edges.selectExpr(endpoints)
        .groupBy("node")
        .agg(*aliased_columns(lowest="min(lesser)", n_rows="count(*)"))
        .filter("lowest IS NOT NULL AND n_rows > 1")
        .withColumnRenamed("node", "low")
    )


def _large_star(edges: DataFrame, non_star_nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node of its neighbourhood."""
    joined = lookup(edges, non_star_nodes, "low", "high", "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low", "low AS former")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    node_stats = edges.groupBy("high").agg(
        *aliased_columns(lowest="min(low)", n_rows="count(*)")
    )
    joined = lookup(
        edges, materialize(node_stats.filter("n_rows > 1")), "high", "former", "left"
    )
    new_edges = joined.selectExpr(
        "if(low > lowest, low, high) AS high", "coalesce(lowest, low) AS low"
    )
    return new_edges.distinct()
