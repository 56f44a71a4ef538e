"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from tillwise.operators.joins import skew_safe_join
from tillwise.sources.scratch import materialise


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for an undirected edge list with two columns of the same orderable type.

    A component's id is its smallest node, which is omitted from the ``node`` column. Self-loops and edges with a null
    endpoint are ignored. Adjacency lists are never collected, so a high-degree node costs no more than its edges.
    The number of iterations is logarithmic in the length of the longest chain.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("parent")
    )
    edges = materialise(edges.filter(col("node") != col("parent")).distinct())
    while _has_chains(edges):
        edges = materialise(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component")


def _min_parent(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    grandparents = _min_parent(edges).withColumnRenamed("node", "parent")
    joined = skew_safe_join(edges, grandparents, ["parent"], "left")
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest node in its neighbourhood."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined = skew_safe_join(edges, _min_parent(edges), ["node"])
    return joined.select(child.alias("node"), col("least").alias("parent")).distinct()


def _has_chains(edges: DataFrame) -> bool:
    """Check whether any child node has more than one edge, meaning the graph has not yet converged to stars."""
    endpoints = edges.select("node", lit(True).alias("is_child")).union(
        edges.select("parent", lit(False))
    )
    node_flags = endpoints.groupBy("node").agg(
        (bool_or("is_child") & (count("*") > 1)).alias("chained")
    )
    return node_flags.filter("chained").count() > 0
