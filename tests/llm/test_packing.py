"""Tests that token IDs match the reference tokenizer and packing matches first-fit decreasing."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from agendario.llm import queries
from agendario.llm.packing import TournamentTree, assemble_sequences, pack_documents
from agendario.llm.token_ids import CachingTokenizer, token_ids
from agendario.llm.vocabularies import (
    TRAINING_TOKENIZER,
    read_vocabulary,
    vocabulary_path,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    pack_token_ids,
    reference_tokenize,
    read_parquet_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_dicts


@pytest.fixture(scope="module", params=[TRAINING_TOKENIZER, "word_bpe_49k.json"])
def named_tokenizer(request):
    return request.param, CachingTokenizer(
        read_vocabulary(vocabulary_path(request.param)), 1
    )


def first_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    bin_loads, placements = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + length <= capacity
        )
        placements.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    return placements


def get_sequence_lengths(chunks: list[dict]) -> dict[int, int]:
    """Return the token count of each sequence, asserting that its chunks are contiguous."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    return sequence_lengths


def make_token_ids_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, ids binary")


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.text() | st.text("'sra \n  \x85\x1cé9."), max_size=5))
def test_caching_tokenizer_matches_reference(named_tokenizer, texts):
    name, tokenizer = named_tokenizer
    encoded = tokenizer.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [reference_tokenize(text, 1, name) for text in texts]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50), max_size=200))
def test_tournament_tree_matches_first_fit(lengths):
    tree = TournamentTree(50)
    assert [tree.place(length) for length in lengths] == first_fit(lengths, 50)


def test_packs_each_group_first_fit_decreasing_regardless_of_partitioning(spark):
    rng = random.Random(1)
    docs = make_token_ids_df(
        spark,
        [
            (doc_id, pack_token_ids([doc_id] * rng.randint(1, 150)))
            for doc_id in range(600)
        ],
    )
    chunks = collect_dicts(
        pack_documents(docs, "ids", capacity=64, group_documents=100)
    )
    groups = defaultdict(list)
    for chunk in sorted(chunks, key=lambda c: (-c["length"], c["doc_id"], c["start"])):
        groups[chunk["sequence_id"] >> 32].append(chunk)
    assert len(groups) == 6
    for group in groups.values():
        placements = [
            (chunk["sequence_id"] % 2**32, chunk["offset"]) for chunk in group
        ]
        assert placements == first_fit([chunk["length"] for chunk in group], 64)
    repacked_df = pack_documents(
        docs.repartition(3), "ids", capacity=64, group_documents=100
    )
    assert_same_rows(repacked_df, chunks)


def test_packing_does_not_send_token_ids_to_python(spark, capsys):
    pack_documents(
        make_token_ids_df(spark, [(1, pack_token_ids([6, 7]))]), "ids"
    ).explain()
    (arrow_node,) = [
        line for line in capsys.readouterr().out.splitlines() if "Arrow" in line
    ]
    assert "length#" in arrow_node and "ids#" not in arrow_node


def test_downstream_filter_and_sort_preserve_placements(spark):
    docs = make_token_ids_df(
        spark,
        [
            (doc_id, pack_token_ids([doc_id] * (1 + doc_id * 7 % 40)))
            for doc_id in range(100)
        ],
    )
    chunks_df = pack_documents(docs, "ids", capacity=64)
    chunks = collect_dicts(chunks_df)
    assert_same_rows(
        chunks_df.filter("length < 9"),
        [chunk for chunk in chunks if chunk["length"] < 9],
    )
    assert_same_rows(chunks_df.orderBy("doc_id"), chunks)


def test_packs_each_token_exactly_once_for_edge_case_texts(spark):
    ids = token_ids(spark, vocabulary_path(TRAINING_TOKENIZER), end_id=1)
    chunks = collect_dicts(
        pack_documents(
            add_conflicting_columns(make_documents(spark, EDGE_CASE_TEXTS)), ids
        )
    )
    assert max(get_sequence_lengths(chunks).values()) <= 2048
    reassembled_ids = defaultdict(bytes)
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        reassembled_ids[chunk["doc_id"]] += chunk["ids"]
    assert reassembled_ids == {
        doc_id: reference_tokenize(text, 1)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }


def test_keeps_null_and_duplicate_doc_ids_and_skips_empty_documents(spark):
    docs = make_token_ids_df(
        spark,
        [
            (None, pack_token_ids([5])),
            *[(1, pack_token_ids([6, 7]))] * 2,
            (2, b""),
            (3, None),
        ],
    )
    assert get_sequence_lengths(collect_dicts(pack_documents(docs, "ids"))) == {0: 5}
    assert collect_dicts(pack_documents(docs.limit(0), "ids")) == []


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    docs = make_token_ids_df(
        spark, [(size, pack_token_ids([size] * size)) for size in (6, 4, 1)]
    )
    sequences_df = assemble_sequences(
        pack_documents(docs, "ids", capacity=8), pad_id=9, capacity=8
    )
    assert collect_dicts(sequences_df.orderBy("sequence_id").drop("sequence_id")) == [
        {"ids": pack_token_ids([6] * 6 + [1, 9]), "n_tokens": 7, "offsets": [0, 6]},
        {"ids": pack_token_ids([4] * 4), "n_tokens": 4, "offsets": [0]},
    ]


def test_packs_sample_corpus_with_high_utilization(spark, data_dir):
    ids_by_doc = {
        doc["doc_id"]: reference_tokenize(doc["text"], 1)
        for doc in read_parquet_rows(data_dir, "documents")
    }
    chunks = collect_dicts(queries.packed_sequences(spark, data_dir))
    for chunk in chunks:
        token_bytes = ids_by_doc[chunk["doc_id"]]
        assert chunk["doc_tokens"] * 4 == len(token_bytes)
        assert chunk["ids_crc32"] == zlib.crc32(
            token_bytes[4 * chunk["start"] :][: 4 * chunk["length"]]
        )
    sequence_lengths = get_sequence_lengths(chunks)
    assert sum(sequence_lengths.values()) * 4 == sum(map(len, ids_by_doc.values()))
    assert max(sequence_lengths.values()) == 2048 and sum(
        sequence_lengths.values()
    ) > 0.99 * 2048 * len(sequence_lengths)
