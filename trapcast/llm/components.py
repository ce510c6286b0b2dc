"""Distributed connected components that scale to components of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapcast.operators.joins import lookup_join
from trapcast.runtime import materialize_and_clean_up, materialize


def component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Input edges have bigint endpoints ``a`` and ``b``. Roots do not get a row of their own.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which converge in few iterations even on long chains. Edges of
    high-degree nodes are pre-aggregated or salted to limit skew. Each step is materialized in the
    shared directory and cleaned up once the final result has been written.
    """

    def contract() -> DataFrame:
        edges = edges_df.filter("a <> b").selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        )
        edges = materialize(edges.distinct())
        while not _is_star_forest(edges):
            edges = materialize(_small_star(materialize(_large_star(edges))))
        return edges.selectExpr("high AS node", "low AS root")

    return materialize_and_clean_up(edges_df.sparkSession, contract)


def union_components_locally(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> None:
    """Run union-find within a task, updating ``roots`` in place to each component's min index."""
    while (disconnected := roots[left] != roots[right]).any():
        left = roots[left[disconnected]]
        right = roots[right[disconnected]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    parents = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup_join(edges, parents, ["low"], salt_by="high")
    return joined.selectExpr("high", "coalesce(parent, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges), ["high"], salt_by="low")
    return joined.selectExpr(
        "if(low = parent, high, low) AS high", "parent AS low"
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS is_inner")
    )
    return nodes.filter("is_inner").count() == 0
