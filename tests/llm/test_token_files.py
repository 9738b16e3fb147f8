"""Tests that token files round-trip losslessly and preserve order."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from agendario.llm import queries
from agendario.llm.plane_format import MAGIC, PlaneReader, PlaneWriter, to_planes
from agendario.llm.token_files import read_token_files, write_token_files
from agendario.llm.token_ids import token_encoder
from agendario.llm.vocabularies import TRAINING_TOKENIZER, vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    pack_token_ids,
    reference_tokenize,
    read_parquet_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_dicts, collect_tuples


def encode_token_file(ids: list[int], ids_per_block: int, plane_bits: int) -> bytes:
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, ids_per_block, plane_bits, level=1)
    writer.add([7], [len(ids)], np.array(ids, np.uint32))
    writer.finish()
    return stream.getvalue().to_pybytes()


def build_expected_layout(ids_by_doc: dict[int, bytes]) -> list[dict]:
    starts = accumulate(
        (len(ids_by_doc[doc_id]) // 4 for doc_id in sorted(ids_by_doc)), initial=0
    )
    return [
        {
            "doc_id": doc_id,
            "start": start,
            "n_tokens": len(ids_by_doc[doc_id]) // 4,
            "ids": ids_by_doc[doc_id],
        }
        for doc_id, start in zip(sorted(ids_by_doc), starts)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**32 - 1)),
    st.integers(1, 20),
    st.sampled_from([1, 8]),
    st.data(),
)
def test_reads_arbitrary_token_ranges(ids, ids_per_block, plane_bits, data):
    reader = PlaneReader(
        pa.BufferReader(encode_token_file(ids, ids_per_block, plane_bits))
    )
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert reader.ids(start, stop).tolist() == ids[start:stop]
    assert reader.ids(*reader.doc_bounds).tolist() == ids


def test_splits_ids_into_byte_or_bit_planes():
    block = np.array([0x0102, 0x0304], np.uint32)
    assert [plane.tolist() for plane in to_planes(block, 8)] == [[2, 4], [1, 3]]
    assert [plane[0] >> 6 for plane in to_planes(block, 1)] == [
        0,
        2,
        1,
        0,
        0,
        0,
        0,
        0,
        3,
        1,
    ]


def test_corruption_is_detected_and_isolated_to_one_block():
    corrupted = bytearray(encode_token_file(list(range(200)), 100, 8))
    corrupted[len(MAGIC) + 30] ^= 1  # Flip one bit to simulate corruption.
    reader = PlaneReader(pa.BufferReader(bytes(corrupted)))
    assert reader.ids(100, 200).tolist() == list(range(100, 200))
    with pytest.raises(zstandard.ZstdError):
        reader.ids(0, 1)


def test_reads_files_from_multiple_tasks_as_one_stream(
    spark, tmp_path, settings_for_test
):
    settings_for_test(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "10",
        }
    )
    ids_by_doc = {
        i * 37 % 301: pack_token_ids(range(i, i + i % 23)) for i in range(301)
    }
    docs = spark.createDataFrame(list(ids_by_doc.items()), "doc_id long, ids binary")
    manifest_df = write_token_files(
        docs, str(tmp_path), plane_bits=1, block_ids=16, file_ids=150
    )
    assert manifest_df.count() > 8
    (tmp_path / "ids-000000-0000-left-by-a-lost-task.planes").write_bytes(MAGIC)
    assert_same_rows(
        read_token_files(spark, str(tmp_path)), build_expected_layout(ids_by_doc)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, str(tmp_path))


def test_edge_case_texts_round_trip(spark, tmp_path):
    encoder = token_encoder(spark, vocabulary_path(TRAINING_TOKENIZER), 0)
    output_dir = str(tmp_path / "a b")
    write_token_files(
        add_conflicting_columns(make_documents(spark, EDGE_CASE_TEXTS)),
        output_dir,
        encoder,
    )
    expected = build_expected_layout(
        {
            doc_id: reference_tokenize(text, 0)
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        }
    )
    assert_same_rows(read_token_files(spark, output_dir), expected)


def test_handles_nulls_duplicates_and_empty_input(spark, tmp_path):
    rows = [
        (2, None),
        (1, pack_token_ids([5])),
        (1, pack_token_ids([5])),
        (None, pack_token_ids([8, 9])),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, ids binary")
    write_token_files(docs, f"{tmp_path}/some")
    result_df = read_token_files(spark, f"{tmp_path}/some").orderBy("start")
    assert collect_tuples(result_df.drop("ids")) == [
        (None, 0, 2),
        (1, 2, 1),
        (1, 3, 1),
        (2, 4, 0),
    ]
    write_token_files(docs.limit(0), f"{tmp_path}/none")
    assert collect_dicts(read_token_files(spark, f"{tmp_path}/none")) == []


def test_checksums_match_reference_on_sample_corpus(spark, data_dir):
    ids_by_doc = {
        doc["doc_id"]: reference_tokenize(doc["text"], 0)
        for doc in read_parquet_rows(data_dir, "documents")
    }
    expected = [
        {"ids_crc32": zlib.crc32(row.pop("ids")), **row}
        for row in build_expected_layout(ids_by_doc)
    ]
    assert_same_rows(queries.stored_token_ids(spark, data_dir), expected)
