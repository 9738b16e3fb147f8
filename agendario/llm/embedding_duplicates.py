"""Group near-duplicate embeddings by range search on a robustly pruned proximity graph.

Identical vectors are deduplicated into one node. The nodes of each label are partitioned into
overlapping clusters, a graph is built for every shard of a cluster, and each node's adjacency lists
are merged across shards. Each node then runs a greedy search from the medoids of its home cluster's
shards and expands the search until it finds no more neighbors.

Links are undirected and counted once, whichever endpoint finds them. They are shuffled as bit
matrices rather than one row per link, and aggregated per pair of home shards into link counts and
spanning stars. In a cluster's dense core, the triangle inequality guarantees that all pairs are
linked. Core nodes only need to be searched by the remaining nodes, so the cost is linear in the
core's size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from agendario.llm import pruned_graph
from agendario.llm.batches import lengths_to_offsets, columns_to_numpy
from agendario.llm.cells import flag_dense_cores, split_cells
from agendario.llm.components import local_connected_components, smallest_reachable
from agendario.llm.tables import materialize_result, deduplicate_by_id
from agendario.llm.vectors import (
    assign_buckets,
    normalize_rows,
    is_valid_vector,
    to_matrix,
    map_block_shard_pairs,
)
from agendario.session import materialize

_LINK_STATS_SCHEMA = pa.schema(
    {"id": pa.int64(), "n_links": pa.int64(), "root": pa.int64()}
)

# Links between the home shards ``low`` and ``high`` as a packed bit matrix. The first ``n_asking``
# ids label its rows (queries) and the remaining ids label its columns (neighbors).
_ADJACENCY_BLOCK_SCHEMA = pa.schema(
    {
        "low": pa.int64(),
        "high": pa.int64(),
        "ids": pa.list_(pa.int64()),
        "copies": pa.list_(pa.int64()),
        "n_asking": pa.int64(),
        "bits": pa.binary(),
    }
)

# Per-task audit limits: sampled vector elements sent to a task, and cosines held in memory.
_AUDIT_BATCH_SIZE = 1 << 21
_COSINE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class GraphSearchConfig:
    """Parameters for graph construction, search and the recall audit.

    Each cluster is the home cluster of about ``cell_size`` nodes, and each split produces up to
    ``fan_out`` clusters. Clusters overlap by ``overlap`` times the typical per-axis distance of a
    pair at the threshold. Clusters with more than ``shard_size`` nodes are sharded.

    The audit compares ``audit_size`` nodes with all other nodes of the same label. It keeps
    sampling until it has ``audit_linked`` linked nodes in sparse regions (at most ``degree``
    neighbors) or runs out of nodes. A table with fewer such nodes therefore gets an all-pairs
    comparison, unless ``audit_linked`` is 0. If recall is below ``min_recall`` in either dense or
    sparse regions, the search is retried up to ``retries`` times, doubling ``overlap`` and ``beam``
    each time.
    """

    cell_size: int = 512
    fan_out: int = 64
    overlap: float = 2.5
    shard_size: int = 2048
    degree: int = 16
    beam: int = 16
    alpha: float = 1.2
    audit_size: int = 1000
    min_recall: float = 0.98
    retries: int = 3
    audit_linked: int = 200


def embedding_duplicate_groups(
    embeddings: DataFrame,
    threshold: float = 0.98,
    search: GraphSearchConfig = GraphSearchConfig(),
) -> DataFrame:
    """Link embeddings with the same ``label`` and a cosine similarity of at least ``threshold``.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the connected component),
    ``kept`` (whether the row has that id) and ``audited_recall``. Recall is the mean fraction of
    true links found per audited node, computed separately for dense and sparse regions. The lower
    value is reported, or null if no audited node has a link. Every link is verified in double
    precision and counted for both endpoints. Raises ``RuntimeError`` if recall is still too low
    after the last retry.

    Rows with a null label, or whose ``embedding`` is null, all zeros or has a non-finite value, get
    no links. Shorter vectors are zero-padded. Rows with a null id are dropped, and rows that share
    an id are deduplicated by keeping the smallest vector.
    """

    def build() -> DataFrame:
        selected = embeddings.select(F.col("vec_id").cast("long"), "label", "embedding")
        rows = deduplicate_by_id(
            selected.toDF("vec_id", "label", "vector"), "vec_id", "vector"
        )
        rows = rows.dropna(subset="vec_id")
        dedup_keys = ["label", "vector"]
        distinct = materialize(
            rows.where(is_valid_vector("vector") & F.col("label").isNotNull())
            .groupBy(dedup_keys)
            .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        )
        nodes = distinct.select(
            "id", "copies", F.xxhash64("label").alias("cell"), "vector"
        )
        link_stats, recall = _search_with_recall_audit(nodes, threshold, search)
        components = smallest_reachable(link_stats.select("id", "root").toDF("a", "b"))
        linked = _sum_link_counts(link_stats).join(
            components.toDF("id", "component"), "id", "left"
        )
        with_copies = rows.join(
            materialize(distinct.where("copies > 1")), dedup_keys, "left"
        )
        row_to_node = with_copies.select(
            "vec_id", "copies", F.coalesce("id", "vec_id").alias("id")
        )
        component = F.coalesce("component", "id")
        return row_to_node.join(materialize(linked), "id", "left").select(
            "vec_id",
            (F.zeroifnull("n_links") + F.zeroifnull(F.col("copies") - 1)).alias(
                "n_links"
            ),
            component.alias("component_id"),
            (component == F.col("vec_id")).alias("kept"),
            F.lit(recall).cast("double").alias("audited_recall"),
        )

    return materialize_result(embeddings.sparkSession, build)


def _search_with_recall_audit(
    nodes: DataFrame, threshold: float, search: GraphSearchConfig
) -> tuple[DataFrame, float | None]:
    dim = nodes.agg(F.max(F.size("vector"))).first()[0] or 1
    radius = math.sqrt(2 - 2 * threshold)
    ground_truth = _build_audit_sample(nodes, dim, threshold, search)
    for _ in range(search.retries + 1):
        margin = radius * min(1, search.overlap / math.sqrt(dim))
        members = split_cells(
            nodes, dim, search.cell_size, search.fan_out, margin, radius
        )
        link_stats = materialize(_search_cells(members, dim, threshold, search))
        audited = ground_truth.join(_sum_link_counts(link_stats), "id", "left")
        node_recall, is_dense = F.zeroifnull("n_links") / F.col("expected"), F.col(
            "in_crowd"
        )
        means = [
            F.avg(F.when(stratum, node_recall)) for stratum in (is_dense, ~is_dense)
        ]
        recall = audited.agg(F.least(*means)).first()[0]
        if recall is None or recall >= search.min_recall:
            return link_stats, recall
        search = replace(search, overlap=2 * search.overlap, beam=2 * search.beam)
    raise RuntimeError(
        f"The audit found a recall of {recall:.3f}; raise the degree or the beam."
    )


def _sum_link_counts(link_stats: DataFrame) -> DataFrame:
    return link_stats.groupBy("id").agg(F.sum("n_links").alias("n_links"))


def _build_audit_sample(
    nodes: DataFrame, dim: int, threshold: float, search: GraphSearchConfig
) -> DataFrame:
    """Return the ``expected`` link count and ``in_crowd`` flag of each sampled node with links."""
    # Hashing a single long is collision-free, so each sample resumes exactly where the last ended.
    remaining = hashed = nodes.withColumn("draw", F.xxhash64(F.lit("audit"), "id"))
    is_dense = (F.col("partners") > search.degree).alias("in_crowd")
    sample_size = search.audit_size
    n_needed = search.audit_linked
    parts = []
    while True:
        sample = remaining.orderBy("draw").limit(sample_size).toArrow()
        counts = _exact_link_counts(nodes, sample, dim, threshold)
        parts.append(materialize(counts.select("id", "expected", is_dense)))
        n_needed -= parts[-1].where("not in_crowd").count()
        if n_needed <= 0 or len(sample) < max(sample_size, 1):
            return reduce(DataFrame.unionByName, parts)
        remaining = hashed.where(F.col("draw") > pc.max(sample["draw"]).as_py())
        sample_size = max(sample_size, min(4 * sample_size, _AUDIT_BATCH_SIZE // dim))


def _exact_link_counts(
    nodes: DataFrame, sample: pa.Table, dim: int, threshold: float
) -> DataFrame:
    """Count each sampled node's distinct ``partners`` and ``expected`` links by brute force."""
    sample_ids, sample_cells = columns_to_numpy(sample, "id", "cell")
    queries = normalize_rows(to_matrix(sample["vector"], dim))

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_neighbors, n_links = np.zeros((2, len(queries)), np.int64)
        for batch in batches:
            ids, cells, copies = columns_to_numpy(batch, "id", "cell", "copies")
            points = normalize_rows(to_matrix(batch["vector"], dim))
            for cell in np.intersect1d(cells, sample_cells):
                sampled = np.flatnonzero(sample_cells == cell)
                candidates = np.flatnonzero(cells == cell)
                targets = points[candidates].T
                chunk_size = max(1, _COSINE_BATCH_SIZE // len(candidates))
                for chunk in np.split(
                    sampled, range(chunk_size, len(sampled), chunk_size)
                ):
                    hits = np.flatnonzero(queries[chunk] @ targets >= threshold)
                    query_idx = chunk[hits // len(candidates)]
                    match_idx = candidates[hits % len(candidates)]
                    not_self = sample_ids[query_idx] != ids[match_idx]
                    np.add.at(n_neighbors, query_idx[not_self], 1)
                    np.add.at(n_links, query_idx[not_self], copies[match_idx[not_self]])
        counts = pa.record_batch(
            {"id": sample_ids, "partners": n_neighbors, "links": n_links}
        )
        yield counts.filter(pa.array(n_neighbors > 0))

    partial_counts = nodes.mapInArrow(count_links, "id long, partners long, links long")
    aggregations = F.sum("partners").alias("partners"), F.sum("links").alias("expected")
    return partial_counts.groupBy("id").agg(*aggregations)


def _search_cells(
    members: DataFrame, dim: int, threshold: float, search: GraphSearchConfig
) -> DataFrame:
    def build_adjacency_lists(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        ids = shard["id"].to_numpy()
        points = normalize_rows(to_matrix(shard["vector"], dim))
        graph = pruned_graph.build_graph(
            points, search.degree, search.beam, search.alpha
        )
        is_edge = graph != pruned_graph.NO_NEIGHBOR
        offsets = lengths_to_offsets(is_edge.sum(axis=1)).astype(np.int32)
        neighbors = pa.ListArray.from_arrays(offsets, ids[graph[is_edge]])
        return shard.select(["cell", "shard", "id", "home"]).append_column(
            "near", neighbors
        )

    def search_block(block: pa.Table, shard_rows: pa.Table) -> pa.Table:
        is_adjacency_row = shard_rows["near"].is_valid()
        shard = shard_rows.drop_columns(["near", "home_shard"]).filter(
            pc.invert(is_adjacency_row)
        )
        for name in ("near", "home_shard"):
            shard = shard.append_column(name, shard_rows[name].filter(is_adjacency_row))
        return _search_shard(block, shard, dim, threshold, search.beam)

    members = flag_dense_cores(members, dim, threshold, search.shard_size)
    core_nodes = members.where("core")
    outer_nodes = members.where(~F.col("core"))
    aggregations = F.sum("copies").alias("total"), F.min("id").alias("root")
    core_stats = materialize(core_nodes.groupBy("cell").agg(*aggregations))
    # Shard each dense core separately; every non-core member of its cluster queries those shards.
    core_cell = F.xxhash64("cell", F.lit("core"))
    assigned = outer_nodes.unionByName(core_nodes.withColumn("cell", core_cell))
    core_queries = outer_nodes.join(core_stats, "cell", "left_semi").withColumn(
        "cell", core_cell
    )

    shards = assign_buckets(assigned, "shard", search.shard_size)
    schema = "cell long, shard long, id long, home boolean, near array<long>"
    merged = _merge_neighbor_lists(
        shards.groupBy("cell", "shard").applyInArrow(build_adjacency_lists, schema)
    )
    adjacency_rows = merged.select("id", "near", "home_shard", F.inline("places"))
    # Union each node's vector and adjacency list as two rows; a join would shuffle the vectors.
    shard_rows = shards.unionByName(adjacency_rows, allowMissingColumns=True)
    home_queries = shards.where("home and not core").withColumn(
        "home_shard", _primary_shard_key()
    )
    queries = home_queries.drop("shard").unionByName(
        core_queries.join(merged.select("id", "home_shard"), "id")
    )
    patches = map_block_shard_pairs(
        queries,
        shard_rows,
        search_block,
        _ADJACENCY_BLOCK_SCHEMA,
        search.shard_size // 2,
    )
    link_stats = patches.groupBy("low", "high").applyInArrow(
        _merge_adjacency_blocks, from_arrow_schema(_LINK_STATS_SCHEMA)
    )
    n_links = (F.col("total") - F.col("copies")).alias("n_links")
    return link_stats.unionByName(
        core_nodes.join(core_stats, "cell").select("id", n_links, "root")
    )


def _primary_shard_key() -> Column:
    """Return the shard key for rows in their home shard, and null for all other rows."""
    return F.when(F.col("home"), F.xxhash64("cell", "shard"))


def _merge_neighbor_lists(adjacency_lists: DataFrame) -> DataFrame:
    """Return each node's merged ``near`` list, ``home_shard`` and shard locations (``places``)."""
    neighbors = F.sort_array(F.array_distinct(F.flatten(F.collect_list("near")))).alias(
        "near"
    )
    locations = F.collect_list(F.struct("cell", "shard")).alias("places")
    home_shard = F.max(_primary_shard_key()).alias("home_shard")
    return materialize(
        adjacency_lists.groupBy("id").agg(neighbors, locations, home_shard)
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, dim: int, threshold: float, beam: int
) -> pa.Table:
    """Search a shard with a block of queries and return the links as adjacency blocks."""
    query_ids, ids = (x["id"].to_numpy() for x in (block, shard))
    queries, points = (
        normalize_rows(to_matrix(x["vector"], dim)) for x in (block, shard)
    )

    def to_shard_indices(node_ids: pa.ChunkedArray) -> np.ndarray:
        return (
            pc.index_in(node_ids, pa.array(ids))
            .fill_null(pruned_graph.NO_NEIGHBOR)
            .to_numpy()
        )

    targets = to_shard_indices(pc.list_flatten(shard["near"]))
    sources = pc.list_parent_indices(shard["near"]).to_numpy()
    in_shard = targets >= 0
    graph = pruned_graph.graph_from_edges(
        sources[in_shard], targets[in_shard], len(ids)
    )
    points_f32 = points.astype(np.float32)
    queries_f32 = queries.astype(np.float32)
    entry_point = pruned_graph.find_medoid(points)
    nearest = pruned_graph.greedy_search(
        points_f32, graph, entry_point, queries_f32, beam
    )
    # Greedy search can stop at a local optimum, so a query in this shard is also its own seed.
    seeds = np.column_stack([nearest, to_shard_indices(block["id"])])
    in_range = pruned_graph.range_search(points, graph, queries, seeds, threshold)
    return _to_adjacency_blocks(
        block, shard, in_range & np.not_equal.outer(query_ids, ids)
    )


def _to_adjacency_blocks(
    block: pa.Table, shard: pa.Table, adjacency: np.ndarray
) -> pa.Table:
    """Partition an adjacency matrix by the endpoints' home shards, dropping unlinked nodes."""
    query_ids, query_copies, query_homes = columns_to_numpy(
        block, "id", "copies", "home_shard"
    )
    ids, copies, homes = columns_to_numpy(shard, "id", "copies", "home_shard")
    patches = []
    for query_home in np.unique(query_homes):
        rows = np.flatnonzero(query_homes == query_home)
        is_matched = adjacency[rows].any(axis=0)
        for home in np.unique(homes[is_matched]):
            match_idx = np.flatnonzero(is_matched & (homes == home))
            bits = adjacency[np.ix_(rows, match_idx)]
            has_link = bits.any(axis=1)
            query_idx = rows[has_link]
            patches.append(
                {
                    "low": min(query_home, home),
                    "high": max(query_home, home),
                    "ids": np.concatenate([query_ids[query_idx], ids[match_idx]]),
                    "copies": np.concatenate(
                        [query_copies[query_idx], copies[match_idx]]
                    ),
                    "n_asking": len(query_idx),
                    "bits": np.packbits(bits[has_link]).tobytes(),
                }
            )
    return pa.Table.from_pylist(patches, _ADJACENCY_BLOCK_SCHEMA)


def _merge_adjacency_blocks(patches: pa.Table) -> pa.Table:
    """Deduplicate links between two home shards and return link counts and component roots."""
    ids, copies = (
        pc.list_flatten(patches[name]).to_numpy() for name in ("ids", "copies")
    )
    nodes, first_idx = np.unique(ids, return_index=True)
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    for block_ids, n_queries, packed in zip(
        *columns_to_numpy(patches, "ids", "n_asking", "bits")
    ):
        query_idx, match_idx = np.split(np.searchsorted(nodes, block_ids), [n_queries])
        bits = np.unpackbits(
            np.frombuffer(packed, np.uint8), count=len(query_idx) * len(match_idx)
        )
        adjacency[np.ix_(query_idx, match_idx)] |= bits.view(bool).reshape(
            len(query_idx), len(match_idx)
        )
    adjacency |= adjacency.T
    n_links = np.einsum("ij,j->i", adjacency, copies[first_idx])
    _, roots = local_connected_components(*np.triu(adjacency).nonzero())
    return pa.table([nodes, n_links, nodes[roots]], schema=_LINK_STATS_SCHEMA)
