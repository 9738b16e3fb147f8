"""Overlapping clusters of bounded size, built by hierarchical k-means entirely on the executors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agendario.llm.batches import map_slices
from agendario.llm.vectors import (
    replicate_across_buckets,
    assign_buckets,
    normalize_rows,
    to_matrix,
)
from agendario.operators.keyed import top_per_key
from agendario.session import materialize

# Rows sampled per cell to fit centroids; small enough for Spark to apply the limit before the shuffle.
SAMPLE_SIZE = 1000

_ASSIGN_BATCH_SIZE = 8192
_KMEANS_ITERATIONS = 5

# Tolerance well above the rounding error of a double-precision cosine similarity.
_EPSILON = 1e-9


def split_cells(
    members: DataFrame,
    dim: int,
    cell_size: int,
    fan_out: int,
    margin: float,
    radius: float,
) -> DataFrame:
    """Split each ``cell`` of materialized rows (``id``, ``vector``) to about ``cell_size`` rows.

    Each row has one primary cell, flagged by ``home``, and is replicated to every other cell whose
    boundary is within ``margin``. Centroids are more than twice ``radius`` apart, so a tight
    cluster stays in one cell instead of being replicated across many.
    """
    max_size = members.groupBy("cell").count().agg(F.max("count")).first()[0] or 0
    members = members.withColumn("home", F.lit(True))
    while max_size > cell_size:
        centroids = materialize(
            _fit_centroids(members, dim, cell_size, fan_out, radius)
        )
        members = materialize(_assign_to_cells(members, centroids, dim, margin))
        max_size /= fan_out
    return members


def flag_dense_cores(
    members: DataFrame, dim: int, threshold: float, crowd_size: int
) -> DataFrame:
    """Flag rows in the dense ``core`` of each cell with more than ``crowd_size`` primary rows.

    Core rows lie within an angle of ``acos(threshold) / 2`` of the cell's density peak, so any two
    have a cosine similarity of at least ``threshold``. The peak is estimated from a sample, but
    every primary row is tested against it.
    """
    cell_sizes = members.filter("home").groupBy("cell").count()
    large_cells = materialize(
        cell_sizes.filter(F.col("count") > crowd_size).withColumn("home", F.lit(True))
    )
    if large_cells.isEmpty():
        return members.withColumn("core", F.lit(False))

    def find_density_peak(sample: pa.Table) -> pa.Table:
        points = normalize_rows(to_matrix(sample.sort_by("draw")["vector"], dim))
        adjacency = (points @ points.T >= threshold) | np.eye(len(points), dtype=bool)
        peak = points[adjacency[adjacency.sum(axis=1).argmax()]].sum(axis=0)
        return pa.table({"cell": sample["cell"][:1], "spot": pa.array([peak])})

    def is_near_peak(pairs: pa.StructArray) -> pa.Array:
        points, peaks = (
            normalize_rows(to_matrix(field, dim)) for field in pairs.flatten()
        )
        return pa.array(
            (points * peaks).sum(axis=1) >= math.sqrt((1 + threshold) / 2) + _EPSILON
        )

    candidates, remaining = (
        members.join(large_cells, ["cell", "home"], how) for how in ("semi", "anti")
    )
    sample = top_per_key(candidates, ["cell"], [F.xxhash64("id")], SAMPLE_SIZE, "draw")
    peaks = sample.groupBy("cell").applyInArrow(
        find_density_peak, "cell long, spot array<double>"
    )
    is_core = map_slices(F.struct("vector", "spot"), is_near_peak, "boolean")
    flagged = (
        candidates.join(materialize(peaks), "cell")
        .withColumn("core", is_core)
        .drop("spot")
    )
    return materialize(flagged.unionByName(remaining.withColumn("core", F.lit(False))))


def _fit_centroids(
    members: DataFrame, dim: int, cell_size: int, fan_out: int, radius: float
) -> DataFrame:
    def fit_cell(sample: pa.Table) -> pa.Table:
        points = normalize_rows(to_matrix(sample.sort_by("draw")["vector"], dim))
        num_clusters = min(math.ceil(sample["count"][0].as_py() / cell_size), fan_out)
        centroids = _select_separated_centroids(
            _k_means(points, num_clusters), 2 * radius
        )
        return pa.table(
            {"cell": sample["cell"][:1], "centres": pa.array([centroids.ravel()])}
        )

    primary_rows = members.filter("home").select("cell", "id", "vector")
    sample = top_per_key(
        primary_rows, ["cell"], [F.xxhash64("id")], SAMPLE_SIZE, "draw"
    )
    sample_with_counts = sample.join(primary_rows.groupBy("cell").count(), "cell")
    return sample_with_counts.groupBy("cell").applyInArrow(
        fit_cell, "cell long, centres array<double>"
    )


def _k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = points[:num_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.eye(len(centroids))[(points @ centroids.T).argmax(axis=1)].T @ points
        centroids = normalize_rows(
            np.where(sums.any(axis=1, keepdims=True), sums, centroids)
        )
    return centroids


def _select_separated_centroids(
    centroids: np.ndarray, min_distance: float
) -> np.ndarray:
    selected: list[int] = []
    for i, centroid in enumerate(centroids):
        if (
            np.linalg.norm(centroids[selected] - centroid, axis=1) > min_distance
        ).all():
            selected.append(i)
    return centroids[selected]


def _assign_to_cells(
    members: DataFrame, centroids: DataFrame, dim: int, margin: float
) -> DataFrame:
    def assign_block(block: pa.Table, centroid_table: pa.Table) -> pa.Table:
        row_indices = child_ids = np.empty(0, np.int64)
        nearest = np.zeros(len(block), np.int64)
        if len(centroid_table):
            cell_centroids = (
                centroid_table["centres"][0].values.to_numpy().reshape(-1, dim)
            )
            scores = normalize_rows(to_matrix(block["vector"], dim)) @ cell_centroids.T
            nearest = scores.argmax(axis=1)
            centroid_distances = np.sqrt(
                np.maximum(2 - 2 * cell_centroids @ cell_centroids.T, 0)
            )[nearest]
            row_indices, child_ids = (
                scores.max(axis=1)[:, None] - scores <= margin * centroid_distances
            ).nonzero()
        assigned = block.take(row_indices).append_column("child", pa.array(child_ids))
        return assigned.append_column(
            "nearest", pa.array(nearest[row_indices] == child_ids)
        )

    blocks = assign_buckets(members, "block", _ASSIGN_BATCH_SIZE)
    block_centroids = replicate_across_buckets(centroids, blocks, "block")
    schema = f"{blocks.schema.toNullable().toDDL()}, child long, nearest boolean"
    cogrouped = blocks.groupBy("cell", "block").cogroup(
        block_centroids.groupBy("cell", "block")
    )
    updates = {
        "cell": F.xxhash64("cell", "child"),
        "home": F.col("home") & F.col("nearest"),
    }
    return (
        cogrouped.applyInArrow(assign_block, schema)
        .withColumns(updates)
        .select(*members.columns)
    )
