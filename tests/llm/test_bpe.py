"""Test pre-tokenization against the split regex and BPE encoding against tiktoken."""

from __future__ import annotations

import hashlib
import tracemalloc
from itertools import accumulate, product

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from agendario.llm import bpe, queries
from agendario.llm.batches import MemoCache, flatten, split_at_offsets
from agendario.llm.pretokenize import PreTokenizer, all_characters, character_classes
from agendario.llm.vocabularies import MULTILINGUAL_RANKS, read_ranks, vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_parquet_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_dicts, collect_tuples

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks_path():
    return vocabulary_path(MULTILINGUAL_RANKS)


@pytest.fixture(scope="module")
def library(ranks_path):
    ranks = read_ranks(ranks_path)
    return tiktoken.Encoding(
        "own", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoder(ranks_path):
    return bpe.BpeEncoder(read_ranks(ranks_path), character_classes())


def test_pretokenizer_matches_regex_on_batched_short_texts():
    texts = [
        "".join(chars)
        for size in range(6)
        for chars in product("'sle1. \n", repeat=size)
    ]
    data, offsets = flatten(pa.array(texts))
    pretokens = split_at_offsets(
        data, PreTokenizer(character_classes()).cuts(data, offsets)
    )
    expected = [
        pretoken.encode()
        for text in texts
        for pretoken in regex.findall(PRETOKENIZER_PATTERN, text)
    ]
    assert pretokens.to_pylist() == expected


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.text() | st.text("'srelvtmd \n é9!"), max_size=5))
def test_token_ids_match_tiktoken_for_arbitrary_batches(encoder, library, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()))
    assert encoded.field("ids").to_pylist() == [
        library.encode_ordinary(text) for text in texts
    ]


def test_character_classes_match_tiktoken_across_unicode_planes(encoder, library):
    text = "".join(
        f"{character}'s" for character in all_characters()[:0x33000].to_pylist()
    )
    assert encoder.encode(pa.array([text]))[0][
        "ids"
    ].as_py() == library.encode_ordinary(text)


def test_edge_case_texts_round_trip_with_correct_offsets(spark, ranks_path, library):
    encoded_df = bpe.encode(
        add_conflicting_columns(make_documents(spark, EDGE_CASE_TEXTS)), ranks_path
    )
    rows = collect_dicts(bpe.decode(encoded_df, ranks_path))
    assert [row["text"] for row in rows] == EDGE_CASE_TEXTS
    for row in rows:
        ids = library.encode_ordinary(row["text"] or "")
        offsets = accumulate(map(len, library.decode_tokens_bytes(ids)), initial=0)
        assert row["tokens"] == {"ids": ids, "offsets": list(offsets)[:-1]}
        assert row["decoded"] == (row["text"] or "").encode()


def test_decodes_byte_range_using_offsets(spark, ranks_path):
    encoded_df = bpe.encode(make_documents(spark, ["one two three four"]), ranks_path)
    decoded_df = bpe.decode(
        encoded_df, ranks_path, bpe.ids_in_byte_range(F.lit(5), F.lit(10))
    )
    assert collect_tuples(decoded_df, "decoded") == [(b" two three",)]


def test_null_and_unknown_ids_decode_to_null(spark, ranks_path):
    rows = [(None,), ([64, None],), ([-1],), ([10**6],), ([],), ([64],)]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "ids array<int>"), ranks_path, "ids"
    )
    assert [value for (value,) in collect_tuples(decoded_df, "decoded")] == [
        None
    ] * 4 + [b"", b"a"]


def test_empty_input_returns_no_rows(spark, ranks_path):
    assert (
        collect_dicts(
            bpe.decode(bpe.encode(make_documents(spark, []), ranks_path), ranks_path)
        )
        == []
    )


def test_memo_cache_computes_each_key_once_until_full():
    computed_keys = []
    cache = MemoCache(
        lambda keys: computed_keys.extend(keys) or [key.upper() for key in keys],
        max_bytes=300,
    )
    for batch in ([b"a", b"b", b"a"], [b"b", b"c"], [b"a"]):
        values, indices = cache.lookup(pa.array(batch))
        assert values.take(indices).to_pylist() == [key.upper() for key in batch]
    assert computed_keys == [b"a", b"b", b"c", b"a"]


def test_memo_cache_has_low_memory_overhead():
    words = pa.array([b"%08d" % i for i in range(60_000)])
    cache = MemoCache(lambda keys: [key[::-1] for key in keys])
    cache.lookup(words[:1])
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for start in range(0, len(words), 200):
            cache.lookup(words[start : start + 200])
        used_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_bytes
        )
    finally:
        tracemalloc.stop()
    assert used_bytes < 50 * len(words)
    values, indices = cache.lookup(words[::-1])
    assert values.take(indices).to_pylist() == [
        word[::-1] for word in words[::-1].to_pylist()
    ]


def test_sample_corpus_digests_match_tiktoken(spark, data_dir, library):
    expected = [
        {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids := library.encode_ordinary(doc["text"])),
            "ids_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(doc["text"].encode()).hexdigest(),
        }
        for doc in read_parquet_rows(data_dir, "documents")
    ]
    assert_same_rows(queries.byte_pair_digests(spark, data_dir), expected)
