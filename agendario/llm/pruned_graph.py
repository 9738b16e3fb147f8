"""A Vamana proximity graph over one shard of unit vectors (Subramanya et al., NeurIPS 2019).

A graph is a matrix with one row of neighbors per point, padded with ``NO_NEIGHBOR``. Search and
pruning are vectorized over batches of points.
"""

from __future__ import annotations

import numpy as np

from agendario.llm.batches import lengths_to_offsets

NO_NEIGHBOR = -1

# Single-precision distances that differ by less than this are treated as equal.
_ROUNDING_TOLERANCE = 1e-6

_INSERT_BATCH_SIZE = 512

# Keeps each batch small enough to fit in the CPU cache.
_MAX_BATCH_VALUES = 1 << 19

# Each candidate is packed into one integer so that a plain sort ranks it: distance bits, then node
# id, then the expanded flag. The largest integer decodes to an already expanded ``NO_NEIGHBOR``.
_EXPANDED_FLAG = 1
_EMPTY_SLOT = np.iinfo(np.int64).max


def find_medoid(points: np.ndarray) -> int:
    """Return the index of the point nearest to the centroid."""
    return int((points @ points.mean(axis=0)).argmax())


def build_graph(points: np.ndarray, degree: int, beam: int, alpha: float) -> np.ndarray:
    """Refine a random graph in two passes of greedy search, pruning and reverse edge insertion."""
    points, rng, n_nodes = (
        points.astype(np.float32),
        np.random.default_rng(0),
        len(points),
    )
    if n_nodes <= degree + 1:
        return robust_prune(
            points, np.arange(n_nodes), np.indices((n_nodes, n_nodes))[1], degree, alpha
        )
    order = rng.permutation(n_nodes)
    entry_node = find_medoid(points)
    graph = np.empty((n_nodes, degree), int)
    strides = 1 + rng.permutation(n_nodes - 1)[:degree]
    graph[order] = order[np.add.outer(np.arange(n_nodes), strides) % n_nodes]
    for _ in range(2):
        for nodes in np.array_split(order, -(-n_nodes // _INSERT_BATCH_SIZE)):
            nearest = greedy_search(points, graph, entry_node, points[nodes], beam)
            candidates = np.hstack([nearest, graph[nodes]])
            graph[nodes] = robust_prune(points, nodes, candidates, degree, alpha)

        ranks, sources = (graph.T != NO_NEIGHBOR).nonzero()
        incoming = graph_from_edges(graph[sources, ranks], sources, n_nodes)[:, :degree]
        graph = robust_prune(
            points, np.arange(n_nodes), np.hstack([graph, incoming]), degree, alpha
        )
    return graph


def graph_from_edges(
    sources: np.ndarray, targets: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Build a neighbor matrix from an edge list, preserving the edge order of each source."""
    order = np.argsort(sources, kind="stable")
    degrees = np.bincount(sources, minlength=n_nodes)
    graph = np.full((n_nodes, degrees.max(initial=1)), NO_NEIGHBOR)
    columns = np.arange(len(order)) - lengths_to_offsets(degrees)[sources[order]]
    graph[sources[order], columns] = targets[order]
    return graph


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select each node's nearest candidates, pruning any ``alpha`` times closer to a selected one.

    Candidates that also pass with ``alpha = 1`` and do not duplicate a selected point take
    priority. Otherwise nodes in a dense cluster would link only to each other, and a search could
    never leave the cluster.
    """
    if len(nodes) > 1 and candidates.size * points.shape[1] > _MAX_BATCH_VALUES:
        halves = zip(np.array_split(nodes, 2), np.array_split(candidates, 2))
        return np.vstack(
            [robust_prune(points, *half, degree, alpha) for half in halves]
        )
    candidates = np.sort(candidates, axis=1)
    is_valid = (np.diff(candidates, axis=1, prepend=NO_NEIGHBOR) != 0) & (
        candidates != nodes[:, None]
    )
    ranked = np.sort(
        np.where(
            is_valid, _pack_candidates(points, candidates, points[nodes]), _EMPTY_SLOT
        )
    )
    candidates = _unpack_node_ids(ranked)
    distances = _unpack_distances(ranked)[:, None, :] - _ROUNDING_TOLERANCE

    vectors = points.take(candidates, axis=0)
    pairwise = 1 - vectors @ np.ascontiguousarray(vectors.transpose(0, 2, 1))
    unoccluded = np.stack(
        [
            pairwise > np.maximum(distances, _ROUNDING_TOLERANCE),
            pairwise > distances / alpha**2,
        ]
    )
    # Move the nodes to the last axis so that each loop iteration runs over contiguous memory.
    unoccluded = np.ascontiguousarray(unoccluded.transpose(2, 3, 0, 1))
    keep_mask = np.stack([candidates.T != NO_NEIGHBOR] * 2, axis=1).copy()
    for i in range(len(keep_mask) - 1):
        keep_mask[i + 1 :] &= unoccluded[i, i + 1 :] | ~keep_mask[i]
    strict_mask, relaxed_mask = keep_mask.transpose(1, 2, 0)
    selected = np.lexsort([~relaxed_mask, ~strict_mask])[:, :degree]
    return np.take_along_axis(
        np.where(strict_mask | relaxed_mask, candidates, NO_NEIGHBOR), selected, 1
    )


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    entry_node: int,
    queries: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Run a beam search from ``entry_node`` until each query's top ``beam`` nodes are expanded."""
    best = np.full((len(queries), beam), _EMPTY_SLOT)
    active = np.arange(len(queries))
    best[:, :1] = _pack_candidates(
        points, np.full((len(queries), 1), entry_node), queries
    )
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, [entry_node, NO_NEIGHBOR]] = True
    while len(active):
        to_expand = active, (best[active] & _EXPANDED_FLAG).argmin(axis=1)
        best[to_expand] |= _EXPANDED_FLAG
        neighbors = graph[_unpack_node_ids(best[to_expand])]
        candidates = _pack_candidates(points, neighbors, queries[active])
        candidates[visited[active[:, None], neighbors]] = _EMPTY_SLOT
        visited[active[:, None], neighbors] = True
        best[active] = beams = np.sort(np.hstack([best[active], candidates]))[:, :beam]
        active = active[~(beams & _EXPANDED_FLAG).all(axis=1)]
    return _unpack_node_ids(best)


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    seeds: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return a per-query mask of points with a cosine similarity of at least ``threshold``.

    Similarities use the precision of the inputs. Starting from the seeds, the search follows edges
    in both directions from every point within twice the threshold distance, since the path around
    a pruned edge can extend that far. It continues until no new point lies within that radius, so
    the number of results is unbounded.
    """
    adjacency = np.zeros((len(points) + 1, len(points) + 1), bool)
    adjacency[np.arange(len(points))[:, None], graph] = True
    neighbor_bitsets = np.packbits((adjacency | adjacency.T)[:-1, :-1], axis=1)

    visited, in_range = np.zeros((2, len(queries), len(points)), bool)
    query_ids = (seeds != NO_NEIGHBOR).nonzero()[0]
    node_ids = seeds[seeds != NO_NEIGHBOR]
    while len(query_ids):
        cosines = _pair_cosines(queries, query_ids, points, node_ids)
        visited[query_ids, node_ids], in_range[query_ids, node_ids] = (
            True,
            cosines >= threshold,
        )
        should_expand = cosines >= 1 - 4 * (1 - threshold)
        frontier = np.zeros((len(queries), neighbor_bitsets.shape[1]), np.uint8)
        active, group_starts = np.unique(query_ids[should_expand], return_index=True)
        for query_id, nodes in zip(
            active, np.split(node_ids[should_expand], group_starts[1:])
        ):
            frontier[query_id] = np.bitwise_or.reduce(neighbor_bitsets[nodes])
        query_ids, node_ids = (
            np.unpackbits(frontier, axis=1, count=len(points)) > visited
        ).nonzero()
    return in_range


def _pack_candidates(
    points: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Pack each query's node ids with their cosine distances (half the squared L2 distance)."""
    cosines = (points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
    distances = np.maximum(1 - cosines, 0).astype(np.float32, copy=False)
    return distances.view(np.int32).astype(np.int64) << 32 | nodes << 1


def _unpack_node_ids(candidates: np.ndarray) -> np.ndarray:
    return candidates << 32 >> 33


def _unpack_distances(candidates: np.ndarray) -> np.ndarray:
    return (candidates >> 32).astype(np.int32).view(np.float32)


def _pair_cosines(
    queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, node_ids: np.ndarray
) -> np.ndarray:
    batch_size = _MAX_BATCH_VALUES // points.shape[1]
    batches = [
        slice(start, start + batch_size)
        for start in range(0, len(query_ids), batch_size)
    ]
    return np.concatenate(
        [
            np.einsum("ij,ij->i", queries[query_ids[batch]], points[node_ids[batch]])
            for batch in batches
        ]
    )
