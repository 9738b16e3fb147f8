"""Test HyperMinHash similarity estimates and compare near-duplicate groups with brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from agendario.llm import hyperminhash, queries
from agendario.llm.components import smallest_reachable
from agendario.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    make_documents,
    generate_text,
    read_parquet_rows,
    brute_force_text_groups,
    add_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    collect_as_map,
    collect_dicts,
    collect_tuples,
)


def make_sketch_pairs(
    union_size: int, intersection_size: int, n_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(union_size)
    set_size = (union_size + intersection_size) // 2
    sides = ([], [])
    for _ in range(n_pairs):
        hashes = rng.integers(0, 2**64, union_size, np.uint64)
        for sketches, subset in zip(
            sides, (hashes[:set_size], hashes[set_size - intersection_size :])
        ):
            sketches.append(hyperminhash.build_sketch(np.sort(subset)))
    return tuple(
        np.frombuffer(b"".join(sketches), hyperminhash.SKETCH_DTYPE)
        for sketches in sides
    )


def apply_random_edits(text: str, rng: random.Random, n_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def test_register_encodes_leading_zeros_and_mantissa():
    min_hash = 3 << 56 | 0b1_1010101010 << 40
    sketch_bytes = hyperminhash.build_sketch(
        np.array([min_hash, min_hash + (1 << 53)], np.uint64)
    )
    (sketch,) = np.frombuffer(sketch_bytes, hyperminhash.SKETCH_DTYPE)
    assert set(sketch["registers"]) == {5 << 10 | 0b1010101010}
    assert np.unpackbits(sketch["filled"]).nonzero()[0].tolist() == [3]


@pytest.mark.parametrize("union", [4, 12, 40, 200, 5000])
def test_pairs_at_threshold_share_lsh_band_and_pass_jaccard_prefilter(union):
    left, right = make_sketch_pairs(union, union * 3 // 4, 500)
    assert hyperminhash.estimate_jaccard(left, right)[0].mean() == pytest.approx(
        0.75, abs=0.01
    )
    assert hyperminhash.may_reach_threshold(
        left, right, 0.75, SimilarityConfig().sigmas
    ).all()
    register_matches = (left["registers"] == right["registers"])[:, :255]
    assert register_matches.reshape(500, 51, 5).all(axis=2).any(axis=1).all()
    assert not hyperminhash.may_reach_threshold(
        *make_sketch_pairs(union * 5, union, 100), 0.75, 5
    ).any()


def test_random_collisions_match_expected_count():
    left, right = make_sketch_pairs(6000, 0, 3000)
    observed = (left["registers"] == right["registers"]).sum()
    expected = hyperminhash.expected_collisions(left["size"], right["size"]).sum()
    assert observed == pytest.approx(expected, rel=0.25)


@pytest.mark.parametrize("links_at_once", [10, 10_000])
def test_connected_components_are_labeled_by_smallest_id(spark, links_at_once):
    chain = random.Random(0).sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 140)),
        (300, 301),
    ]
    components_df = smallest_reachable(
        spark.createDataFrame(edges, "a long, b long"), links_at_once
    )
    assert collect_as_map(
        components_df, "node", "component"
    ) == find_connected_components(np.ravel(edges).tolist(), edges)


def test_groups_match_brute_force_for_duplicates_templates_and_edge_cases(spark):
    rng = random.Random(2)
    variants = [generate_text(1, 120)]
    for _ in range(300):
        variants.append(
            apply_random_edits(rng.choice(variants), rng, rng.randint(1, 4))
        )
    header = generate_text(2, 30)
    words = generate_text(3, 40).split()
    templated_texts = [
        f"{header} {generate_text(seed, seed % 14)}" for seed in range(100, 250)
    ]
    threshold_texts = [" ".join(words[:8]), " ".join(words[:7]), " ".join(words[:6])]
    short_texts = [
        "Two  WORDS",
        "two\twords\n",
        "two words more",
        "É",
        "é",
        "a b",
        "a b",
    ]
    texts = [
        *variants,
        *variants[:1] * 200,
        *templated_texts,
        *threshold_texts,
        *short_texts,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(
        add_conflicting_columns(make_documents(spark, texts)),
        SimilarityConfig(block_size=8),
    )
    assert_same_rows(groups_df, brute_force_text_groups(dict(enumerate(texts))))


def test_finds_pairs_not_involving_first_member_of_any_bucket(spark):
    words = generate_text(5, 100).split()
    distractors = [
        f"{' '.join(words)} {generate_text(seed, 45)}" for seed in range(10, 70)
    ]
    texts = [*distractors, " ".join(words), " ".join([*words, "more"])]
    groups_df = near_duplicate_groups(make_documents(spark, texts))
    assert collect_tuples(groups_df.filter("not kept"), "doc_id", "component_id") == [
        (61, 60)
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (None, "a"),
        (None, "a"),
        (1, "b"),
        (1, "b"),
        (2, "B"),
        (3, "d"),
        (3, "c"),
        (4, None),
    ]
    ids, texts = zip(*rows)
    docs = add_conflicting_columns(make_documents(spark, texts, ids))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_tuples(deduplicated_df.orderBy("doc_id"), "doc_id", "text") == [
        rows[i] for i in (0, 1, 2, 6, 7)
    ]


def test_empty_input_returns_no_groups(spark):
    assert collect_dicts(near_duplicate_groups(make_documents(spark, []))) == []


def test_sample_corpus_groups_match_brute_force(spark, data_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_parquet_rows(data_dir, "documents")
    }
    assert_same_rows(
        queries.text_duplicates(spark, data_dir), brute_force_text_groups(texts)
    )
