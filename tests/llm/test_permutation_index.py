"""Tests that compare the permutation index with brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from agendario.llm import queries
from agendario.llm.permutation_index import (
    SearchParams,
    IndexShard,
    build_index,
    calibrate,
    search,
)
from tests.llm.support import (
    make_embeddings,
    read_parquet_rows,
    random_unit_vectors,
    add_conflicting_columns,
)
from tests.support import collect_dicts, collect_tuples


def recall(hits: list[dict], vectors: np.ndarray, query_ids: range, k: int) -> float:
    """Return recall@k against brute-force search, after validating ranks and scores."""
    true_positives = 0
    for query_id in query_ids:
        query_hits = sorted(
            (hit for hit in hits if hit["query_id"] == query_id),
            key=lambda hit: hit["rank"],
        )
        ids = [hit["vec_id"] for hit in query_hits]
        scores = vectors @ vectors[query_id]
        assert [hit["rank"] for hit in query_hits] == list(
            range(1, k + 1)
        ) and query_id not in ids
        assert [hit["score"] for hit in query_hits] == pytest.approx(
            sorted(scores[ids])[::-1], rel=1e-12
        )
        scores[query_id] = -np.inf
        true_positives += len(set(ids) & set(np.argsort(-scores)[:k]))
    assert len(hits) == k * len(query_ids)
    return true_positives / len(hits)


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(0)
    query, *permutations = (rng.permutation(12)[:5].tolist() for _ in range(40))
    entries = pa.table(
        {"id": range(39), "vector": [[1.0]] * 39, "permutation": permutations}
    )

    def get_pivot_ranks(permutation: list[int]) -> np.ndarray:
        return np.array(
            [
                permutation.index(pivot) if pivot in permutation else 5
                for pivot in range(12)
            ]
        )

    expected = [
        np.abs(get_pivot_ranks(permutation) - get_pivot_ranks(query)).sum()
        for permutation in permutations
    ]
    assert IndexShard(entries, 12, 5, 1).footrule(np.array(query)).tolist() == expected


def test_clustered_vectors_with_mixed_norms_need_few_probes(spark):
    vectors = random_unit_vectors(1, 30).repeat(
        100, axis=0
    ) + 0.4 * random_unit_vectors(2, 3000)
    vectors *= np.random.default_rng(3).uniform(0.7, 1.3, (3000, 1))
    embeddings_df = add_conflicting_columns(make_embeddings(spark, vectors))
    index = build_index(embeddings_df, cell_size=100)
    query_df = embeddings_df.filter("vec_id % 10 = 0")
    assert index.entries.count() == 3000
    params = calibrate(index, query_df, 10, sample_size=100)
    assert params.probes <= index.pivots.n_cells // 3
    measured_recall = recall(
        collect_dicts(search(index, query_df, 10, params)),
        vectors,
        range(0, 3000, 10),
        10,
    )
    assert measured_recall >= 0.93 and measured_recall == pytest.approx(
        params.recall, abs=0.04
    )


def test_breaks_ties_by_smallest_id_across_hot_vector_shards(spark):
    vectors = np.vstack(
        [random_unit_vectors(4, 1).repeat(300, axis=0), random_unit_vectors(5, 300)]
    )
    embeddings_df = make_embeddings(spark, vectors)
    index = build_index(embeddings_df, cell_size=25)
    assert index.entries.groupBy("cell", "shard").count().filter("count > 80").isEmpty()
    hits_df = search(
        index, embeddings_df.filter("vec_id = 2"), 4, SearchParams(probes=1, share=0.0)
    )
    assert collect_tuples(hits_df.orderBy("rank"), "vec_id") == [(0,), (1,), (3,), (4,)]


def test_index_deduplicates_vectors_and_matches_brute_force(spark):
    rng = np.random.default_rng(6)
    # Small integer components also produce score ties between distinct vectors.
    distinct_vectors = np.unique(rng.choice([-2.0, -1.0, 1.0, 2.0], (150, 4)), axis=0)
    vectors = rng.permutation(
        distinct_vectors.repeat(
            [200, *rng.integers(1, 9, len(distinct_vectors) - 1)], 0
        )
    )
    embeddings_df = make_embeddings(spark, vectors)
    index = build_index(embeddings_df, cell_size=4)
    assert (index.entries.count(), index.members.count()) == (
        len(distinct_vectors),
        len(vectors),
    )

    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected = [
        (query_id, rank, neighbour_id, query_scores[neighbour_id])
        for query_id, query_scores in enumerate(scores)
        for rank, neighbour_id in enumerate(
            np.argsort(-query_scores, kind="stable")[:5], start=1
        )
    ]
    assert (
        sorted(
            collect_tuples(
                search(index, embeddings_df, 5, SearchParams(index.pivots.n_cells, 1.0))
            )
        )
        == expected
    )


def test_skips_invalid_rows_and_returns_all_neighbours_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    vectors = [
        [1.0, 2.0],
        [3.0],
        [3.0],
        [-1.0, -1.0],
        [0.0, 1.0],
        [9.0, 9.0],
        *invalid_vectors,
    ]
    embeddings_df = make_embeddings(
        spark, vectors, ids=[0, 1, 1, 2, 3, None, *range(10, 16)]
    )
    hits_df = search(
        build_index(embeddings_df),
        embeddings_df.filter("vec_id % 10 = 0"),
        20,
        SearchParams(1, 0.0),
    )
    assert collect_tuples(hits_df.orderBy("rank")) == [
        (0, 1, 1, 3.0),
        (0, 2, 3, 2.0),
        (0, 3, 2, -3.0),
    ]


def test_empty_index_returns_no_hits(spark):
    index = build_index(make_embeddings(spark, []))
    query_df = make_embeddings(spark, [[0.0, 1.0]])
    assert (
        collect_dicts(search(index, query_df, 5, calibrate(index, query_df, 5))) == []
    )


def test_recall_on_sample_embeddings(spark, large_dir):
    rows = sorted(
        read_parquet_rows(large_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    hits = collect_dicts(queries.nearest_neighbours(spark, large_dir))
    assert recall(hits, vectors, range(0, len(vectors), 20), 20) >= 0.95
