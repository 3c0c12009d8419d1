"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Both steps need only each node's minimum neighbour. This takes an aggregation with map-side combine followed by
a join, so a node's neighbours are never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.llm.frames import join_lookup
from ledgerscore.sources.workspace import materialize


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to its ``component_id``, the minimum reachable ID, given edges as two ID columns.

    The minimum ID of each component has no output row. Edges are undirected and may be duplicated; self-loops and
    edges with a null endpoint are ignored. Each iteration is materialized to the shared directory.
    """
    valid_edges = raw_edges.toDF("a", "b").filter("a <> b")
    edges = materialize(
        valid_edges.selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges), bound=edges))
    return edges.selectExpr("high AS doc_id", "low AS component_id")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_lookup(edges, min_neighbours, ["low"], "left", bound=edges)
    return joined.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(edges: DataFrame, bound: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_lookup(edges, _min_neighbours(edges), ["high"], bound=bound)
    return joined.selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_leaf) AND count(*) > 1").alias("unsettled")
    )
    return nodes.filter("unsettled").count() == 0
