"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation followed by a lookup join, so it tolerates skew even when one node has a third of all edges.
Edges are materialized to shared storage between iterations and are never collected on a single machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.operators.joins import lookup
from formline.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component. Roots get no row of their own.

    ``edges`` has two columns of node ids. Edge direction, duplicates, self-loops and nulls are ignored.
    """
    edges = materialize(_canonicalize_edges(edges))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.toDF("one", "other").where("one != other")
    return pairs.select(
        F.greatest("one", "other").alias("node"), F.least("one", "other").alias("root")
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = lookup(
        edges, _min_neighbours(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup(edges, _min_neighbours(edges), ["node"], "inner")
    return _canonicalize_edges(
        joined.selectExpr("if(root = lowest, node, root)", "lowest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (id, leads_down)"
    )
    nodes = endpoints.groupBy("id").agg(
        F.max("leads_down").alias("leads_down"), F.count("*").alias("degree")
    )
    return nodes.where("leads_down AND degree > 1").count() == 0
