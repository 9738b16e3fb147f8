"""Connected components, each labelled with its minimum node id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agendario.llm.batches import columns_to_numpy
from agendario.operators.components import connected_components
from agendario.session import materialize

# Approximate maximum number of edges that a task buffers, at 16 bytes each.
MAX_LOCAL_EDGES = 1 << 20


def smallest_reachable(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Label each ``node`` with the minimum id in its ``component``.

    Expects materialized edges (``a``, ``b``). Each task first contracts its buffered edges into
    star graphs. Unless all edges fit in one buffer, the stars are then merged by distributed
    contraction.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_local_edges:
                yield _contract_to_stars(buffer)
                buffer = []
        if buffer:
            yield _contract_to_stars(buffer)

    edges = edges.select("a", "b")
    schema = "node long, component long"
    if edges.count() <= max_local_edges:
        return materialize(edges.coalesce(1).mapInArrow(contract_partition, schema))
    labels = materialize(
        connected_components(
            edges.mapInArrow(contract_partition, schema).toDF("a", "b")
        )
    )
    min_ids = materialize(
        labels.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    joined = labels.join(min_ids, "component")
    return materialize(joined.select("node", F.col("smallest").alias("component")))


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct node ids in the edges and the minimum id reachable from each."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    (src, dst), parent = endpoints.reshape(2, -1), np.arange(len(nodes))
    while (unmerged := parent[src] != parent[dst]).any():
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return nodes, nodes[parent]


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    nodes, roots = local_connected_components(
        *columns_to_numpy(pa.Table.from_batches(batches), "a", "b")
    )
    return pa.record_batch({"node": nodes, "component": roots})
