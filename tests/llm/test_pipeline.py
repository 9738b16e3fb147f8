"""Tests that each corpus pipeline stage processes the output of the previous stage.

The insults and credentials in this module are synthetic test data.
"""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from agendario.llm.tables import DOCUMENT_COLUMNS
from agendario.session import materialize
from tests.llm.support import (
    make_documents,
    reference_tokenize,
    generate_text,
    read_parquet_rows,
    add_conflicting_columns,
)
from tests.support import collect_as_map, collect_dicts, collect_tuples

CLEAN_TEXTS = {doc_id: generate_text(doc_id, 80) for doc_id in range(20)} | {
    20: generate_text(20, 30_000)
}
TEXTS = CLEAN_TEXTS | {
    30: f"{generate_text(30, 40)} you 1d10t, you moron",
    31: None,
    32: "",
    33: "12 34 ... 56",
    34: CLEAN_TEXTS[1].upper(),
    35: f"{CLEAN_TEXTS[2]} tail",
    36: f"{generate_text(36, 40)} password = madeup1234 ok",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


@pytest.fixture(scope="module")
def docs(spark):
    doc_ids, texts = zip(*TEXTS.items(), (3, CLEAN_TEXTS[3]))
    languages = [None if doc_id % 5 == 4 else "xx" for doc_id in doc_ids]
    df = make_documents(
        spark, texts, doc_ids, lang=languages, source=[None] * len(doc_ids)
    )
    return df.withColumn("n_chars", F.length("text").cast("long"))


def test_stages_filter_mask_and_pack_edge_case_documents(spark, docs, folder):
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    dropped_by_stage, remaining_ids = {}, set(TEXTS)
    for name, stage in filter_stages:
        docs = materialize(stage(spark, add_conflicting_columns(docs), folder))
        assert docs.columns == list(DOCUMENT_COLUMNS)
        dropped_by_stage[name] = remaining_ids - {
            doc_id for (doc_id,) in collect_tuples(docs, "doc_id")
        }
        remaining_ids -= dropped_by_stage[name]
    assert list(dropped_by_stage.values()) == [{30}, {31, 32, 33}, {34, 35}, set()]

    expected_texts = CLEAN_TEXTS | {36: f"{generate_text(36, 40)} [SECRET] ok"}
    assert collect_as_map(docs, "doc_id", "text") == expected_texts
    assert collect_as_map(docs, "doc_id", "n_chars") == {
        doc_id: len(text) for doc_id, text in expected_texts.items()
    }
    reassembled_ids = defaultdict(bytes)
    for chunk in collect_dicts(
        pack_stage(spark, add_conflicting_columns(docs), folder).orderBy("start")
    ):
        reassembled_ids[chunk["doc_id"]] += chunk["ids"]
    assert reassembled_ids == {
        doc_id: reference_tokenize(text, 1) for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, docs, folder, name, stage):
    assert collect_dicts(stage(spark, docs.limit(0), folder)) == []


def test_removes_toxic_and_duplicate_documents_from_sample_corpus(spark, tiny_dir):
    remaining_ids = {
        doc_id
        for (doc_id,) in collect_tuples(corpus_pipeline.run(spark, tiny_dir), "doc_id")
    }
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_parquet_rows(tiny_dir, "documents")
    }
    toxic_ids = {
        label["doc_id"]
        for label in read_parquet_rows(tiny_dir, "labels")
        if label["toxic"]
    }
    assert len(toxic_ids & remaining_ids) <= 0.2 * len(toxic_ids)
    assert (
        len({texts[doc_id] for doc_id in remaining_ids})
        == len(remaining_ids)
        > 0.7 * len(texts)
    )
