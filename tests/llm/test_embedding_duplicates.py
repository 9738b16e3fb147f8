"""Test graph search for near-duplicate embeddings against brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from agendario.llm import embedding_duplicates, pruned_graph, queries
from agendario.llm.cells import flag_dense_cores
from agendario.llm.embedding_duplicates import (
    GraphSearchConfig,
    embedding_duplicate_groups,
)
from agendario.session import materialize
from tests.llm.support import (
    find_connected_components,
    make_embeddings,
    read_parquet_rows,
    random_unit_vectors,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_dicts, collect_tuples


def brute_force_embedding_groups(vectors: np.ndarray, labels: list[int]) -> list[dict]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & np.equal.outer(labels, labels)
    np.fill_diagonal(adjacency, False)
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        {
            "vec_id": vec_id,
            "n_links": adjacency[vec_id].sum(),
            "component_id": root,
            "kept": vec_id == root,
        }
        for vec_id, root in roots.items()
    ]


def make_near_duplicate_vectors(count: int, distance: float) -> np.ndarray:
    originals = random_unit_vectors(1, count)
    return np.vstack([originals, originals + distance * random_unit_vectors(2, count)])


def test_robust_prune_drops_occluded_candidates():
    angles = np.radians([0, 10, 20, -30])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    candidates = np.array([[3, 2, 1, 1, 0, pruned_graph.NO_NEIGHBOR]])
    neighbors = pruned_graph.robust_prune(
        points, np.array([0]), candidates, degree=3, alpha=1.2
    )
    assert neighbors.tolist() == [[1, 3, pruned_graph.NO_NEIGHBOR]]


def test_greedy_search_from_medoid_finds_query_points():
    points = random_unit_vectors(0, 1500).astype(np.float32)
    graph = pruned_graph.build_graph(points, degree=16, beam=16, alpha=1.2)
    neighbors = pruned_graph.greedy_search(
        points, graph, pruned_graph.find_medoid(points), points, 16
    )
    assert (
        graph.shape == (1500, 16) and np.mean(neighbors[:, 0] == np.arange(1500)) > 0.95
    )


def test_greedy_search_ranks_visited_nodes_and_pads_unfilled_beam():
    angles = np.radians([0, 40, 170, 90])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    graph = np.array([[1], [2], [pruned_graph.NO_NEIGHBOR], [0]])
    neighbors = pruned_graph.greedy_search(points, graph, 0, points[[1]], beam=4)
    assert neighbors.tolist() == [[1, 0, 2, pruned_graph.NO_NEIGHBOR]]


@pytest.mark.parametrize("noise", [0, 1e-6, 1e-3, 1e-2, 0.12])
def test_search_does_not_get_stuck_in_dense_clusters(noise):
    clusters = random_unit_vectors(1, 10).repeat(
        60, axis=0
    ) + noise * random_unit_vectors(2, 600)
    clusters /= np.linalg.norm(clusters, axis=1, keepdims=True)
    points = np.vstack([clusters[::2], random_unit_vectors(3, 500)])
    query_vectors = clusters[1::2]
    graph = pruned_graph.build_graph(points, degree=16, beam=16, alpha=1.2)
    neighbors = pruned_graph.greedy_search(
        points, graph, pruned_graph.find_medoid(points), query_vectors, 16
    )
    in_range = pruned_graph.range_search(points, graph, query_vectors, neighbors, 0.98)
    assert np.array_equal(in_range, query_vectors @ points.T >= 0.98)


def test_groups_match_brute_force_for_pairs_chains_duplicates_and_large_cluster(spark):
    cluster = random_unit_vectors(3, 1) + np.linspace(0.02, 0.2, 500)[
        :, None
    ] * random_unit_vectors(4, 500)
    chain = np.zeros((15, 32))
    chain[:, :2] = np.column_stack(
        [np.cos(np.arange(15) * 0.15), np.sin(np.arange(15) * 0.15)]
    )
    duplicates = cluster[:1].repeat(60, axis=0)
    vectors = np.vstack(
        [
            make_near_duplicate_vectors(450, 0.1),
            cluster,
            chain,
            duplicates,
            3 * chain[:1],
        ]
    )
    labels = [int(vec_id % 9 == 0) for vec_id in range(len(vectors))]
    config = GraphSearchConfig(cell_size=100, fan_out=4, overlap=4, shard_size=400)
    groups_df = embedding_duplicate_groups(
        make_embeddings(spark, vectors, labels), search=config
    )
    assert_same_rows(groups_df, brute_force_embedding_groups(vectors, labels))


@pytest.mark.parametrize("shard_size", [2048, 20], ids=["no core", "core"])
def test_edge_is_counted_once_from_either_endpoint(spark, monkeypatch, shard_size):
    cluster = random_unit_vectors(3, 1) + 0.01 * random_unit_vectors(4, 30)
    near_duplicates = make_near_duplicate_vectors(3, 0.1)
    vectors = np.vstack(
        [near_duplicates, cluster, near_duplicates[:1], near_duplicates[5:]]
    )
    # Pairs (0, 3), (1, 4) and (2, 5) replicate their smaller, larger and both ids, respectively.
    # The cell boundary also splits 6 and 35 from the cluster; 6 is its only unreplicated node.
    cell = F.col("id").isin(3, 4, 5, 6, 35).cast("long")
    replicated_ids = [0, 4, 2, 5, *range(7, 36)]

    def split_into_two_cells(nodes_df, *_):
        primary_df = nodes_df.withColumns({"cell": cell, "home": F.lit(True)})
        replica_df = nodes_df.withColumns({"cell": 1 - cell, "home": F.lit(False)})
        return materialize(
            primary_df.union(replica_df.filter(F.col("id").isin(replicated_ids)))
        )

    monkeypatch.setattr(embedding_duplicates, "split_cells", split_into_two_cells)
    config = GraphSearchConfig(shard_size=shard_size, retries=0)
    groups_df = embedding_duplicate_groups(
        make_embeddings(spark, vectors), search=config
    )
    assert_same_rows(
        groups_df, brute_force_embedding_groups(vectors, [0] * len(vectors))
    )


def test_dense_core_contains_close_primary_rows_and_no_pair_below_threshold(spark):
    noise = np.linspace(0.0, 0.2, 400)
    cluster = random_unit_vectors(3, 1) + noise[:, None] * random_unit_vectors(4, 400)
    cluster /= np.linalg.norm(cluster, axis=1, keepdims=True)
    embeddings_df = make_embeddings(
        spark, np.vstack([cluster, random_unit_vectors(5, 200)])
    ).toDF("id", "vector", "cell")
    members_df = embeddings_df.withColumns(
        {"cell": F.col("cell").cast("long"), "home": F.col("id") > 0}
    )
    flagged_df = flag_dense_cores(members_df, 32, 0.98, crowd_size=100)
    core_ids = [vec_id for (vec_id,) in collect_tuples(flagged_df.filter("core"), "id")]
    assert flagged_df.count() == 600 and 0 not in core_ids
    assert set(np.flatnonzero(noise < 0.09)[1:]) <= set(core_ids)
    assert (cluster[core_ids] @ cluster[core_ids].T).min() >= 0.98


def test_audit_widens_search_when_recall_is_low(spark):
    vectors = make_near_duplicate_vectors(1500, 0.19)
    embeddings_df = make_embeddings(spark, vectors)
    narrow_params = {"cell_size": 300, "overlap": 0.5}
    with pytest.raises(RuntimeError, match="recall"):
        embedding_duplicate_groups(
            embeddings_df, search=GraphSearchConfig(**narrow_params, retries=0)
        )
    rows = collect_dicts(
        embedding_duplicate_groups(
            embeddings_df, search=GraphSearchConfig(**narrow_params)
        )
    )
    recall = np.mean([row["n_links"] for row in rows])
    assert recall >= 0.98 and rows[0]["audited_recall"] == pytest.approx(
        recall, abs=0.01
    )


@pytest.mark.parametrize(("crowd_size", "audit_size"), [(0, 5), (300, 1000)])
def test_audit_detects_single_missed_pair(spark, monkeypatch, crowd_size, audit_size):
    cluster = random_unit_vectors(3, 1) + 0.01 * random_unit_vectors(4, crowd_size)
    embeddings_df = make_embeddings(
        spark,
        np.vstack(
            [make_near_duplicate_vectors(1, 0.1), random_unit_vectors(5, 100), cluster]
        ),
    )

    def split_pair_across_cells(nodes_df, *_):
        return nodes_df.withColumns(
            {"cell": (F.col("id") == 0).cast("long"), "home": F.lit(True)}
        )

    monkeypatch.setattr(embedding_duplicates, "split_cells", split_pair_across_cells)
    with pytest.raises(RuntimeError, match="recall of 0.000"):
        embedding_duplicate_groups(
            embeddings_df, search=GraphSearchConfig(audit_size=audit_size, retries=0)
        )


def test_recall_is_null_without_edges_to_audit(spark):
    groups_df = embedding_duplicate_groups(
        make_embeddings(spark, random_unit_vectors(1, 5))
    )
    assert collect_tuples(groups_df, "audited_recall") == [(None,)] * 5
    assert dict(groups_df.dtypes)["audited_recall"] == "double"


def test_invalid_rows_have_no_edges(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    vectors = [
        [1.0, 0.0],
        [1e300],
        [1e300],
        [1.0, 0.0],
        [1.0, 0.0],
        [1.0, 0.0],
        [1.0, 0.0],
        *invalid_vectors,
    ]
    ids = [0, 1, 1, None, 2, 3, 4, *range(5, 17)]
    labels = [0, 0, 0, 0, 7, None, None] + [0] * 12
    groups_df = embedding_duplicate_groups(
        add_conflicting_columns(make_embeddings(spark, vectors, labels, ids))
    )
    assert collect_tuples(groups_df.drop("audited_recall").orderBy("vec_id")) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(2, 17)),
    ]


def test_duplicates_are_grouped_per_label_ignoring_sign_of_zero(spark):
    vectors = [[1.0, 0.0], [1.0, -0.0], [1.0, 0.0], [1.0, 0.0], [1.0, 0.0], [1.0, 0.01]]
    groups_df = embedding_duplicate_groups(
        make_embeddings(spark, vectors, [0, 0, 1, 1, None, 0])
    )
    assert collect_tuples(groups_df.orderBy("vec_id"), "n_links", "component_id") == [
        (2, 0),
        (2, 0),
        (1, 2),
        (1, 2),
        (0, 4),
        (2, 0),
    ]


def test_empty_input_returns_no_groups(spark):
    assert collect_dicts(embedding_duplicate_groups(make_embeddings(spark, []))) == []


def test_sample_embedding_groups_match_brute_force(spark, data_dir):
    rows = sorted(
        read_parquet_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = brute_force_embedding_groups(
        np.array([r["embedding"] for r in rows]), [r["label"] for r in rows]
    )
    assert_same_rows(queries.embedding_duplicates(spark, data_dir), expected)
