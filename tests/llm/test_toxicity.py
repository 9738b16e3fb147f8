"""Tests for obfuscated term matching, lexicon exceptions and lexicon learning.

The insults in this module are synthetic test data.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from agendario.llm import queries
from agendario.llm.lexicon import (
    DEFAULT_LEXICON,
    Lexicon,
    LexiconMatcher,
    folding_table,
    normalized_variants,
)
from agendario.llm.toxicity import (
    STEM_LENGTHS,
    drop_toxic,
    learn_lexicon,
    score_toxicity,
    count_term_occurrences,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_parquet_rows,
    add_conflicting_columns,
)
from tests.support import collect_dicts, collect_tuples

TOXIC_TERMS = ["idiot*", "loser", "worthless", "shut up", "trash", "дурак"]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("IDIOT, idiots and idiotic", {"idiot*": 3}),
        ("1d10t 1os3r", {"idiot*": 1, "loser": 1}),
        ("іdіоt ｌｏｓｅｒ 𝐭𝐫𝐚𝐬𝐡", {"idiot*": 1, "loser": 1, "trash": 1}),
        ("lo​s­er", {"loser": 1}),
        ("worthle$$ tr@sh !d!ot", {"worthless": 1, "trash": 1, "idiot*": 1}),
        ("loser$$$ LOSER!! @loser", {"loser": 3}),
        ("shut\n   up", {"shut up": 1}),
        ("ДУРАК", {"дурак": 1}),
        ("closer trashy shut upstairs", {}),
        ("the trash can is full of trash", {"trash": 1}),
    ],
)
def test_matches_whole_words_despite_obfuscation(text, expected):
    counts, _ = LexiconMatcher(TOXIC_TERMS, ["trash can"], folding_table()).count(text)
    assert {
        TOXIC_TERMS[term_index]: count for term_index, count in counts.items()
    } == expected


@settings(deadline=None, database=None)
@given(st.text("ab ."))
def test_automaton_counts_match_per_term_regexes(text):
    patterns = {
        "a": r"a\b",
        "ab*": "ab",
        "a b": r"a[ .]+b\b",
        "b a b": r"b[ .]+a[ .]+b\b",
    }
    counts, n_words = LexiconMatcher(list(patterns), [], folding_table()).count(text)
    expected = [
        len(re.findall(rf"\b(?={pattern})", text)) for pattern in patterns.values()
    ]
    assert [counts[term_index] for term_index in range(len(patterns))] == expected
    assert n_words == len(re.findall("[ab]+", text))


def test_score_reflects_term_density_over_full_text(spark):
    texts = [
        "you idiot",
        f"{generate_text(1, 3000)} idiot",
        generate_text(2, 3000) + " idiot" * 100,
    ]
    scores = [
        score
        for (score,) in collect_tuples(
            score_toxicity(make_documents(spark, texts)), "score"
        )
    ]
    assert [score >= 0.5 for score in scores] == [True, False, True]
    assert collect_tuples(
        drop_toxic(add_conflicting_columns(make_documents(spark, texts))),
        "doc_id",
        "score",
    ) == [(1, "clash")]


@pytest.mark.parametrize("lexicon", [DEFAULT_LEXICON, Lexicon({})])
def test_edge_case_texts_get_bias_only_score(spark, lexicon):
    docs = add_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS, ids=[None] * len(EDGE_CASE_TEXTS))
    )
    scored_rows = collect_tuples(score_toxicity(docs, lexicon), "score", "terms")
    assert scored_rows == [(pytest.approx(0.0474, abs=1e-4), [])] * len(EDGE_CASE_TEXTS)
    assert collect_dicts(score_toxicity(docs.limit(0), lexicon)) == []


def test_term_occurrences_match_reference_counts(spark):
    texts = [
        *(generate_text(seed % 20, 40) for seed in range(30)),
        "L0ser losers ñandú",
        None,
        "",
        "?",
    ]
    rows = [(i % 2, text) for i, text in enumerate(texts)]
    toxic_doc_freq = Counter()
    term_counts = (Counter(), Counter())
    for is_toxic, text in rows:
        words = normalized_variants(text or "", folding_table())[0]
        terms = words + [
            f"{word[:n]}*" for word in words for n in STEM_LENGTHS if len(word) >= n
        ]
        term_counts[is_toxic].update(terms)
        toxic_doc_freq.update(set(terms) if is_toxic else ())
    expected = [
        (term, toxic_doc_freq[term], term_counts[1][term], term_counts[0][term])
        for term in term_counts[0] + term_counts[1]
    ]
    labelled_df = spark.createDataFrame(rows, "toxic int, text string")
    assert sorted(collect_tuples(count_term_occurrences(labelled_df))) == sorted(
        expected
    )
    assert (
        collect_tuples(count_term_occurrences(labelled_df.filter("text is null"))) == []
    )


def test_learned_lexicon_flags_new_stems_and_ignores_benign_terms(spark):
    toxic_texts = [
        f"{generate_text(seed, 60)} zorgat{generate_text(seed, 1)} zorgata"
        for seed in range(40)
    ]
    clean_texts = [f"{generate_text(seed, 60)} clown clown" for seed in range(40, 200)]
    docs = add_conflicting_columns(
        make_documents(spark, [*toxic_texts, *clean_texts, None, ""])
    )
    label_rows = [(doc_id, int(doc_id < 40)) for doc_id in range(202)] + [
        (0, 1),
        (5, None),
        (None, 1),
        (999, 1),
    ]
    lexicon = learn_lexicon(docs, labels(spark, label_rows), docs_per_label=100)
    eval_texts = [
        f"{generate_text(500, 50)} {word} {word}"
        for word in ("z0rgatix", "moron", "clown", "")
    ]
    assert collect_tuples(
        drop_toxic(make_documents(spark, eval_texts), lexicon), "doc_id"
    ) == [(2,), (3,)]


def test_returns_default_lexicon_for_empty_or_single_class_labels(spark):
    docs = make_documents(spark, ["some text", None])
    for label_rows in ([], [(0, 0), (1, 0)]):
        assert learn_lexicon(docs, labels(spark, label_rows)) == DEFAULT_LEXICON


def test_held_out_precision_and_recall_on_sample_corpus(spark, large_dir):
    true_labels = {
        label["doc_id"]: label["toxic"]
        for label in read_parquet_rows(large_dir, "labels")
    }
    rows = collect_dicts(queries.toxicity_scores(spark, large_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    eval_rows = [
        row for row in rows if row["held_out"] and row["doc_id"] in true_labels
    ]
    flagged_ids = {row["doc_id"] for row in eval_rows if row["predicted"]}
    toxic_ids = {row["doc_id"] for row in eval_rows if true_labels[row["doc_id"]]}
    assert len(flagged_ids & toxic_ids) >= max(
        0.98 * len(flagged_ids), 0.94 * len(toxic_ids)
    )
    # A few texts are labelled toxic but contain no insults. Only those may be false negatives.
    baseline_score = min(row["score"] for row in rows)
    assert {
        row["score"] for row in eval_rows if row["doc_id"] in toxic_ids - flagged_ids
    } <= {baseline_score}
