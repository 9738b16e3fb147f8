"""Test the segmentation lattice and the language identification model."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from agendario.llm import queries
from agendario.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from agendario.llm.lattice import Lattice, build_trie
from agendario.llm.vocabularies import MULTILINGUAL_RANKS, vocabulary_path
from tests.llm.support import (
    make_documents,
    generate_text,
    read_parquet_rows,
    add_conflicting_columns,
)
from tests.support import collect_dicts, collect_tuples

SYLLABLES = {"soft": "la le lo mi mo na ne ña", "hard": "krz tsch pf ck ür zw"}
PIECES = [b"a", b"b", b"c", b"ab", b"bc", b"abc", b"aa", b"abcab"]
PROBABILITIES = np.array([0.2, 0.1, 0.05, 0.25, 0.1, 0.1, 0.15, 0.05])
WORDS = [b"abcabc", b"a", b"aaaaab", b"cba", b"abca"]


def enumerate_segmentations(word: bytes):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


@pytest.fixture(scope="module")
def lattice():
    return Lattice(
        WORDS, *build_trie({piece: piece_id for piece_id, piece in enumerate(PIECES)})
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(30)
    ]
    texts, languages = zip(
        *rows, *rows[:3], (None, "soft"), ("123", "digits"), ("la le", None)
    )
    docs = add_conflicting_columns(make_documents(spark, texts, lang=languages))
    return fit_language_model(
        docs, vocabulary_path(MULTILINGUAL_RANKS), docs_per_language=20
    )


def test_forward_algorithm_sums_over_all_segmentations(lattice):
    expected = [
        sum(
            PROBABILITIES[segmentation].prod()
            for segmentation in enumerate_segmentations(word)
        )
        for word in WORDS
    ]
    log_likelihoods = lattice.log_likelihoods(np.log(PROBABILITIES)[lattice.pieces])
    assert np.exp(log_likelihoods) == pytest.approx(expected)


def test_posteriors_match_expected_piece_counts(lattice):
    expected = Counter()
    for segmentations in (list(enumerate_segmentations(word)) for word in WORDS):
        total = sum(
            PROBABILITIES[segmentation].prod() for segmentation in segmentations
        )
        for segmentation in segmentations:
            for piece_id in segmentation:
                expected[piece_id] += PROBABILITIES[segmentation].prod() / total
    piece_counts = np.bincount(
        lattice.pieces, lattice.posteriors(np.log(PROBABILITIES)[lattice.pieces])
    )
    assert dict(enumerate(piece_counts)) == pytest.approx(dict(expected))


def test_fits_distribution_for_each_language_with_words(model):
    assert model.languages == ("hard", "soft")
    assert np.exp(model.log_probabilities.astype(float)).sum(axis=0) == pytest.approx(
        1, abs=1e-3
    )


def test_identify_languages_handles_edge_cases(spark, model):
    soft_text, hard_text = (
        generate_text(99, 30, syllables) for syllables in SYLLABLES.values()
    )
    expected = [
        *((text, "und") for text in (None, "", " 12 + 3 ", "🙂", "́")),
        *(
            (text, "soft")
            for text in (soft_text, soft_text, soft_text.upper(), "lamo" * 5000, "ña")
        ),
        (hard_text.replace(" ", "%%% "), "hard"),
        (f"{soft_text} " * 1000 + f"{hard_text} " * 3000, "hard"),
    ]
    docs = add_conflicting_columns(
        make_documents(spark, [text for text, _ in expected])
    )
    rows = collect_dicts(identify_languages(docs, model))
    assert [(row["text"], row["lang_pred"]) for row in rows] == expected
    assert [math.ceil(row["score"]) for row in rows] == [
        lang != "und" for _, lang in expected
    ]
    assert collect_dicts(identify_languages(docs.limit(0), model)) == []


def test_filter_keeps_requested_languages(spark, model):
    docs = make_documents(
        spark,
        [
            *(generate_text(7, 20, syllables) for syllables in SYLLABLES.values()),
            None,
            "42",
        ],
    )
    assert collect_tuples(filter_by_language(docs, model), "doc_id") == [(0,), (1,)]
    assert collect_tuples(filter_by_language(docs, model, ["hard"]), "doc_id") == [(1,)]


def test_filter_drops_gibberish_and_unknown_languages(spark, model):
    # The gibberish and the foreign-language sentences are synthetic test data.
    unknown_texts = [
        "xqjv bgdy qqhx vvjb ydgq",
        "Сегодня мы идём в театр",
        "今天我们去剧院",
    ]
    docs = make_documents(
        spark,
        [
            *(generate_text(7, 20, syllables) for syllables in SYLLABLES.values()),
            *unknown_texts,
        ],
    )
    assert collect_tuples(filter_by_language(docs, model), "doc_id") == [(0,), (1,)]


def test_language_is_undetermined_without_training_labels(spark):
    docs = make_documents(spark, ["some words", "1"], lang=[None, None])
    empty_model = fit_language_model(docs, vocabulary_path(MULTILINGUAL_RANKS))
    assert (
        collect_tuples(identify_languages(docs, empty_model), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert collect_tuples(filter_by_language(docs, empty_model), "doc_id") == [(0,)]


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_parquet_rows(data_dir, "documents")
    }
    rows = collect_dicts(queries.document_languages(spark, data_dir))
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in true_labels
    }
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in rows
        if row["held_out"]
    ]
    assert np.mean(is_correct) >= 0.99
