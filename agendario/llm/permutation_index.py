"""Inner-product nearest neighbour search with a permutation index (Amato and Savino, 2008).

Each vector is represented by a ranked list of its nearest pivots, and is added to each pivot's
posting list with that pivot's rank. A query reads the posting lists of its own nearest pivots to
compute Spearman footrule distances, and only the top-ranked candidates are scored exactly.

The index is partitioned into cells by nearest routing pivot. The number of cells to probe and the
fraction of each to score are calibrated by measuring recall against brute force. Clustered data
needs low values for both; unclustered data needs most cells. Duplicate vectors are indexed and
queried once, so cost is linear rather than quadratic in the number of duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agendario.functions.columns import or_empty
from agendario.llm.batches import (
    WorkerSingleton,
    lengths_to_offsets,
    columns_to_numpy,
    map_slices,
)
from agendario.llm.tables import deduplicate_by_id, repartition_if_small, working_tables
from agendario.llm.vectors import (
    assign_buckets,
    normalize_rows,
    is_valid_vector,
    sample_rows,
    to_matrix,
    map_block_shard_pairs,
)
from agendario.operators.keyed import lookup, top_per_key
from agendario.session import materialize

MIN_CELLS, MAX_CELLS = 8, 1 << 14
QUERY_BLOCK_SIZE = 4096

# Maximum number of vector-pivot similarities computed at once.
_SIMILARITY_BATCH_SIZE = 1 << 22

_HITS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "probe": pa.int32(),
        "depth": pa.float64(),
    }
)


@dataclass(frozen=True)
class Pivots:
    """Unit vectors: the first ``n_ranked`` define permutations, the first ``n_cells`` define cells."""

    vectors: np.ndarray
    n_ranked: int
    n_cells: int
    prefix: int


@dataclass(frozen=True)
class PermutationIndex:
    """The pivots and two materialized tables that make up the index.

    ``entries`` has the ``cell``, ``shard`` and ``permutation`` of each distinct ``vector``, keyed by
    its smallest ``id``. ``members`` maps every indexed ``id`` to that canonical id (``first``).
    """

    pivots: Pivots
    entries: DataFrame
    members: DataFrame


@dataclass(frozen=True)
class SearchParams:
    """The number of cells to probe, the fraction of each to score, and the measured recall."""

    probes: int
    share: float
    recall: float | None = None


def build_index(
    embeddings: DataFrame,
    *,
    n_pivots: int = 512,
    prefix: int = 64,
    cell_size: int = 8192,
) -> PermutationIndex:
    """Index each valid ``embedding``, keyed by ``vec_id``, using its ``prefix`` nearest pivots.

    Pivots are a hash-based sample of the distinct vectors. The sample size is the larger of
    ``n_pivots`` and the cell count (one per ``cell_size`` vectors, up to ``MAX_CELLS``). Cells
    larger than twice ``cell_size`` are split into multiple shards.

    Rows with a null id or a null, zero or non-finite vector are skipped. Duplicate ids resolve to
    the smallest vector. Shorter vectors are zero-padded.
    """
    with working_tables(embeddings.sparkSession) as retain:
        distinct_vectors, members = _deduplicate_vectors(_get_valid_vectors(embeddings))
        pivots = _sample_pivots(distinct_vectors, n_pivots, prefix, cell_size)
        entries = materialize(
            _add_permutations(distinct_vectors, pivots, probes=1).drop("probe")
        )
        return PermutationIndex(
            pivots,
            retain(assign_buckets(entries, "shard", 2 * cell_size)),
            retain(members),
        )


def calibrate(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.97,
    sample_size: int = 256,
) -> SearchParams:
    """Find the cheapest search parameters that reach ``recall`` on ``sample_size`` queries.

    A single brute-force pass finds the true neighbours and records the probe count and footrule
    ranking depth needed to retrieve each one.
    """

    def search_exhaustively(
        shard: IndexShard, query: np.ndarray, permutation: np.ndarray
    ) -> Hits:
        top_indices, scores = shard.best(query, np.arange(len(shard.ids)), k)
        approx_scores = shard.promise(permutation)
        return (
            top_indices,
            scores,
            (approx_scores > approx_scores[top_indices, None]).mean(axis=1),
        )

    sample = _get_valid_vectors(queries).orderBy(F.xxhash64("id")).limit(sample_size)
    ground_truth = _search_top_k(
        index, sample, index.pivots.n_cells, k, search_exhaustively
    ).toArrow()
    if not len(ground_truth):
        return SearchParams(index.pivots.n_cells, 1.0, 1.0)
    probe, depth = columns_to_numpy(ground_truth, "probe", "depth")
    # Allocate a third of the miss budget to unprobed cells and the rest to shortlist truncation.
    last_probe = np.quantile(probe, 1 - (1 - recall) / 3, method="higher")
    probed_depths = np.sort(depth[probe <= last_probe])
    fraction = probed_depths[: math.ceil(recall * len(ground_truth))][-1]
    return SearchParams(
        int(last_probe) + 1,
        float(fraction),
        float((probed_depths <= fraction).sum() / len(ground_truth)),
    )


def search(
    index: PermutationIndex, queries: DataFrame, k: int, params: SearchParams
) -> DataFrame:
    """Find the approximate top ``k`` neighbours by inner product for each row of ``queries``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact double-precision ``score``.
    Ties go to the smaller id, and the query's own id is excluded. Queries are validated like
    indexed rows. Those with fewer than ``k`` hits are retried against all cells.
    """

    def search_shortlist(
        shard: IndexShard, query: np.ndarray, permutation: np.ndarray
    ) -> Hits:
        approx_scores = shard.promise(permutation)
        n_candidates = min(
            max(round(params.share * len(approx_scores)), k) + 1, len(approx_scores)
        )
        shortlist = np.flatnonzero(
            approx_scores >= np.partition(approx_scores, -n_candidates)[-n_candidates]
        )
        top_indices, scores = shard.best(query, shortlist, k)
        return top_indices, scores, np.zeros(len(top_indices))

    valid_queries = _get_valid_vectors(queries)
    n_cells = index.pivots.n_cells
    hits = _search_top_k(
        index, valid_queries, min(params.probes, n_cells), k, search_shortlist
    )
    if params.probes < n_cells:
        hits = materialize(hits)
        complete_ids = hits.filter(F.col("rank") == k).select("query_id")
        incomplete_queries = valid_queries.join(
            complete_ids.toDF("id"), "id", "left_anti"
        )
        if not incomplete_queries.isEmpty():
            fallback_hits = _search_top_k(
                index, incomplete_queries, n_cells, k, search_shortlist
            )
            hits = hits.join(complete_ids, "query_id", "left_semi").unionByName(
                fallback_hits
            )
    return hits.select("query_id", "rank", "vec_id", "score")


class IndexShard:
    """A shard of indexed vectors, sorted by id, with one posting list per pivot."""

    def __init__(self, entries: pa.Table, n_pivots: int, prefix: int, dim: int) -> None:
        self.ids = entries["id"].to_numpy()
        self._vectors = to_matrix(entries["vector"], dim)
        self._lengths = np.linalg.norm(self._vectors, axis=1)
        self._prefix = prefix

        pivot_ids = to_matrix(entries["permutation"], prefix).astype(np.int32).ravel()
        members, positions = np.divmod(np.argsort(pivot_ids, kind="stable"), prefix)
        self._sizes = np.bincount(pivot_ids, minlength=n_pivots)
        offsets = lengths_to_offsets(self._sizes)[1:-1]
        self._members = np.split(members, offsets)
        self._positions = np.split(positions.astype(np.int16), offsets)
        reductions = prefix - np.maximum.outer(np.arange(prefix), np.arange(prefix))
        self._unrelated = prefix * (prefix + 1) - 2 * reductions.sum() / n_pivots

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return the footrule distance to each vector; missing pivots get position ``prefix``."""
        pivots = permutation.tolist()
        members = np.concatenate([self._members[pivot] for pivot in pivots])
        member_positions = np.concatenate([self._positions[pivot] for pivot in pivots])
        query_positions = np.arange(self._prefix, dtype=np.int16).repeat(
            self._sizes[permutation]
        )
        reductions = np.bincount(
            members,
            self._prefix - np.maximum(query_positions, member_positions),
            len(self.ids),
        )
        return self._prefix * (self._prefix + 1) - 2 * reductions

    def promise(self, permutation: np.ndarray) -> np.ndarray:
        """Score vectors as (random baseline - footrule) * norm, since permutations ignore norms."""
        return (self._unrelated - self.footrule(permutation)) * self._lengths

    def best(
        self, query: np.ndarray, candidates: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k + 1`` indices and exact scores; the extra allows for a self-match."""
        scores = np.einsum("ij,j->i", self._vectors[candidates], query)
        cutoff = np.partition(scores, -k - 1)[-k - 1] if len(scores) > k else -np.inf
        top = np.flatnonzero(scores >= cutoff)
        top = top[np.argsort(-scores[top], kind="stable")[: k + 1]]
        return candidates[top], scores[top]


# Row indices in a shard, their scores, and the fraction of the shard ranked above each by footrule.
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


def _get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    df = embeddings.select(F.col("vec_id").cast("long"), "embedding").toDF(
        "id", "vector"
    )
    return deduplicate_by_id(df.dropna(subset="id"), "id", "vector").filter(
        is_valid_vector("vector")
    )


def _deduplicate_vectors(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return distinct vectors keyed by smallest id, and a map from ``id`` to that key (``first``)."""
    canonical_id = F.min("id").alias("first")
    group_size = F.count("*").alias("n")
    groups = materialize(df.groupBy("vector").agg(canonical_id, group_size))
    with_canonical_id = df.join(groups.filter("n > 1"), "vector", "left")
    members = with_canonical_id.select("id", F.coalesce("first", "id").alias("first"))
    return groups.select(F.col("first").alias("id"), "vector"), members


def _sample_pivots(df: DataFrame, n_pivots: int, prefix: int, cell_size: int) -> Pivots:
    n_rows, dim = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_cells = min(max(math.ceil(n_rows / cell_size), MIN_CELLS), MAX_CELLS)
    sample = sample_rows(df.select("vector"), max(n_pivots, n_cells), "vector")
    vectors = (
        normalize_rows(to_matrix(sample["vector"], dim)) if n_rows else np.ones((1, 1))
    )
    n_ranked = min(n_pivots, len(vectors))
    return Pivots(vectors, n_ranked, min(n_cells, len(vectors)), min(prefix, n_ranked))


def _add_permutations(df: DataFrame, pivots: Pivots, probes: int) -> DataFrame:
    """Add each vector's ``permutation`` and emit one row per ``probe`` of its nearest cells."""
    shared_pivots = WorkerSingleton(df.sparkSession, np.asarray, pivots.vectors)
    dim = pivots.vectors.shape[1]

    def find_nearest_pivots(n_pivots: int, top_n: int) -> Column:
        def rank_pivots(batch: pa.Array) -> pa.Array:
            matrix = normalize_rows(to_matrix(batch, dim))
            step = _SIMILARITY_BATCH_SIZE // n_pivots
            rankings = [
                np.argsort(
                    -matrix[start : start + step] @ shared_pivots.get()[:n_pivots].T
                )[:, :top_n].ravel()
                for start in range(0, len(matrix), step)
            ]
            offsets = np.arange(len(matrix) + 1, dtype=np.int32) * top_n
            return pa.ListArray.from_arrays(
                offsets, np.concatenate(rankings).astype(np.int32)
            )

        return map_slices(F.col("vector"), rank_pivots, "array<int>")

    truncated = repartition_if_small(df).select(
        "id", F.slice("vector", 1, dim).alias("vector")
    )
    ranked = truncated.withColumn(
        "permutation", find_nearest_pivots(pivots.n_ranked, pivots.prefix)
    )
    return ranked.select(
        "*",
        F.posexplode(find_nearest_pivots(pivots.n_cells, probes)).alias(
            "probe", "cell"
        ),
    )


def _search_top_k(
    index: PermutationIndex,
    queries: DataFrame,
    probes: int,
    k: int,
    search_fn: Callable[[IndexShard, np.ndarray, np.ndarray], Hits],
) -> DataFrame:
    n_ranked = index.pivots.n_ranked
    prefix = index.pivots.prefix
    dim = index.pivots.vectors.shape[1]

    def search_shard(query_block: pa.Table, entries: pa.Table) -> pa.Table:
        shard = IndexShard(entries, n_ranked, prefix, dim)
        permutations = to_matrix(query_block["permutation"], prefix).astype(int)
        vectors = to_matrix(query_block["vector"], dim)
        hits = [search_fn(shard, *query) for query in zip(vectors, permutations)]
        counts = [len(top_indices) for top_indices, _, _ in hits]
        query_ids, probe = (
            values.repeat(counts)
            for values in columns_to_numpy(query_block, "id", "probe")
        )
        top_indices, scores, depths = map(np.concatenate, zip(*hits))
        return pa.table(
            [query_ids, shard.ids[top_indices], scores, probe, depths],
            schema=_HITS_SCHEMA,
        )

    distinct_queries, query_members = _deduplicate_vectors(queries)
    query_probes = materialize(
        _add_permutations(distinct_queries, index.pivots, probes)
    )
    # Safe to broadcast: there are at most MAX_CELLS cells.
    probed_entries = index.entries.join(
        F.broadcast(query_probes.select("cell").distinct()), "cell", "semi"
    )
    vector_hits = _top_hits_per_query(
        map_block_shard_pairs(
            query_probes, probed_entries, search_shard, _HITS_SCHEMA, QUERY_BLOCK_SIZE
        ),
        k + 1,
    )
    return _map_hits_to_queries(
        _top_hits_per_query(
            _expand_duplicate_hits(vector_hits, index.members, k), k + 1
        ),
        query_members,
        k,
    )


def _top_hits_per_query(hits: DataFrame, top_n: int) -> DataFrame:
    return top_per_key(hits, ["query_id"], [F.desc("score"), "vec_id"], top_n, "rank")


def _expand_duplicate_hits(hits: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Repeat each hit for its vector's next ``k`` duplicate ids; larger ids always lose the tie."""
    next_ids = top_per_key(members.filter("id != first"), ["first"], ["id"], k, "rank")
    duplicates = (
        next_ids.groupBy("first").agg(F.collect_list("id")).toDF("vec_id", "copies")
    )
    ids = F.array_prepend(or_empty("copies"), F.col("vec_id"))
    return (
        lookup(hits, duplicates, ["vec_id"])
        .withColumn("vec_id", F.explode(ids))
        .drop("copies")
    )


def _map_hits_to_queries(
    hits: DataFrame, query_members: DataFrame, k: int
) -> DataFrame:
    """Join each original query to the top ``k`` hits for its vector, excluding self-matches."""
    ranking = F.sort_array(
        F.collect_list(F.struct("rank", "vec_id", "score", "probe", "depth"))
    )
    rankings = hits.groupBy("query_id").agg(ranking).toDF("first", "ranking")
    non_self_hits = F.slice(
        F.filter("ranking", lambda hit: hit.vec_id != F.col("id")), 1, k
    )
    renumbered = F.transform(non_self_hits, lambda hit, i: hit.withField("rank", i + 1))
    query_rankings = lookup(query_members, rankings, ["first"], "inner")
    return query_rankings.select(F.col("id").alias("query_id"), F.inline(renumbered))
