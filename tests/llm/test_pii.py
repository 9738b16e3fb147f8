"""Tests that base PII spans match reference regexes and weak supervision avoids false positives.

All names, addresses and numbers in this module are synthetic test data.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from agendario.llm import queries
from agendario.llm.pii import (
    estimate_accuracies,
    detect_pii,
    fit_span_models,
    mask_pii,
)
from agendario.llm.spans import mask_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    uses_python_udf,
    read_parquet_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_dicts, collect_tuples


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(digits(value)))
    ]
    return (
        16 <= len(luhn_terms) <= 19
        and sum(sum(divmod(n, 10)) for n in luhn_terms) % 10 == 0
    )


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(digits(value)) <= 15,
    ),
}

EXTENDED_PII_CASES = {
    "Dear Maria Schneider, welcome": ("person", "Maria Schneider"),
    "please call (212) 555-0142 today": ("local_phone", "(212) 555-0142"),
    "her SSN is 219-09-9999.": ("national_id", "219-09-9999"),
    "IBAN: DE89 3704 0044 0532 0130 00 thanks": (
        "bank_account",
        "DE89 3704 0044 0532 0130 00",
    ),
    "he lives at 12 Harbour Street, upstairs": ("address", "12 Harbour Street"),
    "amex card 3782 822463 10005": ("card_like", "3782 822463 10005"),
}
PII_FREE_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "the GNU General Public License",
    "ISBN 9780306406158 and order 123-456-7890",
    "version 10.0.19041.1237 of Northern Lights",
    "Blah Blah Blah",
]


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def get_detected_spans(row: dict, is_base: bool) -> list[tuple[str, int, int]]:
    return [
        (s["kind"], s["start"], s["end"]) for s in row["spans"] if s["base"] == is_base
    ]


@pytest.fixture(scope="module")
def models(spark):
    return fit_span_models(
        add_conflicting_columns(
            make_documents(
                spark, [*EXTENDED_PII_CASES, *PII_FREE_TEXTS * 20, *EDGE_CASE_TEXTS]
            )
        )
    )


def test_base_spans_match_reference_on_random_texts(spark, models):
    fragments = "a@b.c|_d@e.f|@|.|1.2.3.4|256|007|4111 1111 1111 1111|-|+|+1 (555) 010-9999| |é|🙂|\n|5"
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(fragments.split("|"), k=rng.randint(0, 25)))
        for _ in range(1500)
    ]
    result_df = detect_pii(make_documents(spark, texts), models)
    assert not uses_python_udf(result_df)
    assert [get_detected_spans(row, True) for row in collect_dicts(result_df)] == list(
        map(base_spans, texts)
    )


@pytest.mark.parametrize("fitted", [True, False])
def test_classifier_detects_extended_spans_without_false_positives(
    spark, models, fitted
):
    models = models if fitted else fit_span_models(make_documents(spark, []))
    rows = collect_dicts(
        detect_pii(
            make_documents(spark, [*EXTENDED_PII_CASES, *PII_FREE_TEXTS]), models
        )
    )
    extended_spans = [
        [
            (kind, row["text"][start:end])
            for kind, start, end in get_detected_spans(row, False)
        ]
        for row in rows
    ]
    assert extended_spans == [[span] for span in EXTENDED_PII_CASES.values()] + [
        []
    ] * len(PII_FREE_TEXTS)


def test_base_spans_precede_extended_spans(spark, models):
    docs = make_documents(spark, ["amex card 3782 822463 10005 or +1 (555) 010-9999"])
    assert collect_tuples(detect_pii(docs, models), "spans.kind") == [
        (["phone", "card_like"],)
    ]


def test_estimates_labeler_accuracies_from_agreement():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = np.where(rng.random((20_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((20_000, 4)) < accuracies, true_labels, -true_labels)
    vote_patterns = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    assert estimate_accuracies(*vote_patterns) == pytest.approx(accuracies, abs=0.02)


def test_handles_edge_cases_and_long_repetitive_texts(spark, models):
    long_clean_texts = [
        "7" * 200_000,
        "+1" + " " * 200_000,
        "a" * 200_000 + "@",
        "Aa " * 5000,
    ]
    long_email_texts = ["a@b" + ".c" * 100_000, "é x@y.zz " * 20_000]
    docs = add_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, *long_clean_texts, *long_email_texts])
    )
    *clean_rows, single_email_row, multi_email_row = collect_dicts(
        detect_pii(docs, models)
    )
    assert [row["spans"] for row in clean_rows] == [[]] * len(clean_rows)
    assert get_detected_spans(single_email_row, True) == [("email", 0, 200_003)]
    assert get_detected_spans(multi_email_row, True) == [
        ("email", 9 * n + 2, 9 * n + 8) for n in range(20_000)
    ]
    assert collect_dicts(detect_pii(docs.limit(0), models)) == []


def test_masks_detected_pii(spark, models):
    docs = make_documents(spark, ["🙂 x@y.zz or 10.1.2.3", None, "nothing"])
    masked = collect_tuples(mask_pii(docs, models, mask="#"), "text")
    assert masked == [("🙂 # or #",), (None,), ("nothing",)]


def test_merges_overlapping_spans_into_one_mask(spark):
    rng, rows, expected = random.Random(5), [], []
    for size in (5, 40, 1024, 2048, 5000) * 20:
        text = "".join(rng.choices("ab\n🙂", k=size))
        starts = rng.choices(range(size), k=rng.randint(0, 9))
        spans = [
            (start, min(size, start + rng.randint(1, size // 4))) for start in starts
        ]
        masked_positions = {i for start, end in spans for i in range(start, end)}
        rows.append((text, spans))
        masked_text = "".join(
            "#" if i in masked_positions else character
            for i, character in enumerate(text)
        )
        expected.append((re.sub("#+", "#", masked_text),))
    df = spark.createDataFrame(
        rows, "text string, spans array<struct<start: int, end: int>>"
    )
    assert (
        collect_tuples(df.select(mask_spans("text", F.col("spans"), "#"))) == expected
    )


def test_pii_report_matches_reference_on_sample_corpus(spark, data_dir):
    expected = []
    for doc in read_parquet_rows(data_dir, "documents"):
        spans = base_spans(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in spans)
            for kind in BASE_DETECTORS
        }
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append({"doc_id": doc["doc_id"], **counts, "base_sha256": digest})
    rows = collect_dicts(queries.personal_data(spark, data_dir))
    assert_same_rows(rows, expected)
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_parquet_rows(data_dir, "documents")
    }
    assert all(
        re.search(r"\d\d|@", texts[row["doc_id"]]) for row in rows if row["spans"]
    )
