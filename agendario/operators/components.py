"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agendario.operators.keyed import lookup
from agendario.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with a representative of its ``component``.

    Each iteration merges every node into its lowest-hash neighbour and rewrites the edges between
    the merged nodes. The graph shrinks by an expected constant factor per iteration, so even a
    long chain converges in O(log n) iterations. Self-loops are ignored.
    """
    contractions = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        contraction = materialize(_find_merge_targets(edges, seed=len(contractions)))
        contractions.append(contraction)
        edges = _normalize_edges(
            _relabel(_relabel(edges, "a", contraction), "b", contraction)
        )

    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for contraction in reversed(contractions):
        labels = _relabel(contraction, "component", labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    ordered = non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(ordered.distinct())


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(F.xxhash64(F.lit(seed), col_name), F.col(col_name).alias("node"))
        for col_name in "ab"
    ]
    min_hash_neighbours = (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*endpoints).alias("lowest"),
        )
        .groupBy("node")
        .agg(F.min("lowest")["node"].alias("component"))
    )
    return _relabel(min_hash_neighbours, "component", min_hash_neighbours)


def _relabel(df: DataFrame, col_name: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``col_name`` with their labels, leaving unlabelled nodes unchanged."""
    mapping = labels.select(
        F.col("node").alias(col_name), F.col("component").alias("_label")
    )
    return (
        lookup(df, mapping, [col_name])
        .withColumn(col_name, F.coalesce("_label", col_name))
        .drop("_label")
    )
