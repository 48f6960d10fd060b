"""Connected components of an undirected graph."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import alias_columns
from tickloom.operators.joins import join_materialized_lookup
from tickloom.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, parent) for each non-root node, where parent is its component's minimum node.

    Each iteration points every node at its minimum grandparent and moves its other edges to its
    parents (Liu and Tarjan, "Simple Concurrent Connected Components Algorithms", 2019). The edge
    count never grows, and a chain converges in O(log n) iterations. ``edges`` is read several
    times, so it should be materialized.
    """
    edges = _orient_edges(edges, *map(F.col, edges.columns))
    while not (unresolved := materialize(_find_unresolved_nodes(edges))).isEmpty():
        edges = materialize(_compress_paths(edges, unresolved))
    return edges


def local_components(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the minimum index in each node's component, for a graph that fits in one task."""
    roots = np.arange(num_nodes)
    while not np.array_equal(roots[sources], roots[targets]):
        endpoint_roots = roots[sources], roots[targets]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _orient_edges(edges: DataFrame, source: Column, target: Column) -> DataFrame:
    return edges.filter(source != target).select(
        *alias_columns(node=F.greatest(source, target), parent=F.least(source, target))
    )


def _find_unresolved_nodes(edges: DataFrame) -> DataFrame:
    """Return the minimum parent of each node with multiple parents, or a parent and a child."""
    endpoints = edges.select(
        "parent", F.explode(F.array("node", "parent")).alias("end")
    )
    min_parent = F.min(F.when(F.col("end") != F.col("parent"), F.col("parent")))
    return (
        endpoints.groupBy("end")
        .agg(*alias_columns(least=min_parent, edges=F.count("*")))
        .filter(F.col("least").isNotNull() & (F.col("edges") > 1))
        .select("end", "least")
    )


def _compress_paths(edges: DataFrame, unresolved: DataFrame) -> DataFrame:
    edges = join_materialized_lookup(
        edges, unresolved.toDF("node", "least"), ["node"], "parent", "left"
    )
    edges = join_materialized_lookup(
        edges, unresolved.toDF("parent", "grandparent"), ["parent"], "node", "left"
    )
    source = F.when(F.col("parent") != F.col("least"), F.col("least")).otherwise(
        F.col("node")
    )
    return _orient_edges(edges, source, F.coalesce("grandparent", "parent")).distinct()
