"""Language identification using one unigram model per language over a shared, fixed vocabulary.

A text's likelihood is summed over all segmentations into vocabulary pieces, so no language is tied
to a fixed tokenization. Pieces never cross word boundaries, so the likelihood factorizes over words
and the forward algorithm runs once per distinct word.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agendario.llm.batches import (
    MemoCache,
    WorkerSingleton,
    columns_to_numpy,
    flatten,
    map_slices,
    split_at_offsets,
    to_valid_utf8,
)
from agendario.llm.lattice import Lattice, build_trie
from agendario.llm.pretokenize import all_characters, decode_code_points
from agendario.llm.tables import repartition_if_small, with_struct_fields
from agendario.llm.vocabularies import read_ranks
from agendario.session import materialize, temporary_tables

UNDETERMINED_LANGUAGE = "und"

DOCS_PER_LANGUAGE = 5000

# Limit the model size because it is broadcast, at four bytes per (piece, language) entry.
MAX_MODEL_ENTRIES = 1 << 26

# Fraction of each language's probability mass spread uniformly over the vocabulary.
SMOOTHING = 0.01

# Words per lattice batch when scoring a single language.
_LATTICE_BATCH_WORDS = 1 << 14


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities by piece (row) and language (column), with the vocabulary trie."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    trie: tuple[np.ndarray, np.ndarray]


def fit_language_model(
    docs: DataFrame,
    ranks_path: str,
    *,
    docs_per_language: int = DOCS_PER_LANGUAGE,
    iterations: int = 3,
) -> LanguageModel:
    """Fit piece probabilities to ``text`` and ``lang`` by expectation-maximization (EM).

    Languages with more than ``docs_per_language`` texts are downsampled to about that many by text
    hash. Texts are deduplicated within each language. Rows with no language or no words are
    ignored; if no rows remain, the model has no languages.
    """
    ranks = read_ranks(ranks_path)
    n_pieces = max(ranks.values()) + 1
    with temporary_tables(docs.sparkSession):
        word_counts = repartition_if_small(
            materialize(_count_words(_sample_per_language(docs, docs_per_language)))
        )
        max_languages = MAX_MODEL_ENTRIES // n_pieces
        lang_rows = (
            word_counts.select("lang")
            .distinct()
            .orderBy("lang")
            .limit(max_languages + 1)
            .collect()
        )
        if len(lang_rows) > max_languages:
            raise ValueError(
                f"A model over this vocabulary holds at most {max_languages} languages."
            )
        uniform = np.full((n_pieces, len(lang_rows)), -np.log(n_pieces), np.float32)
        model = LanguageModel(
            tuple(row.lang for row in lang_rows), uniform, build_trie(ranks)
        )
        for _ in range(iterations if lang_rows else 0):
            model = _run_em_step(word_counts, model)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each full ``text``, ``lang_pred``, and its posterior ``score``.

    Case and non-word characters are ignored, and ties are broken by language name. Texts that are
    null or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Duplicate rows get the same prediction.
    """
    return with_struct_fields(
        docs, _predict_language(docs, model), "lang_pred", "score"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. A text is dropped if no language beats a
    uniform baseline. This rejects gibberish and unrelated languages, though closely related ones
    can still pass. A model with no languages drops only texts without letters.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = _predict_language(docs, _add_uniform_baseline(model))
    allowed = list(languages or model.languages)
    return docs.filter(
        prediction["lang_pred"].isin(allowed) & (prediction["score"] >= min_score)
    )


class LanguageScorer:
    """Scores batches of texts, caching per-word log likelihoods."""

    def __init__(
        self,
        languages: tuple[str, ...],
        log_probabilities: np.ndarray,
        trie: tuple[np.ndarray, np.ndarray],
        is_word_char: np.ndarray,
    ) -> None:
        self._languages = languages
        self._log_probabilities = log_probabilities
        self._trie, self._in_word = trie, is_word_char
        self._memo = MemoCache(self._score_words)

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the log likelihood of each text (row) in each language (column)."""
        words = _split_words(texts, self._in_word)
        packed, inverse = self._memo.lookup(words.flatten())
        scores = flatten(packed)[0].view(np.float64).reshape(-1, len(self._languages))
        text_idx = words.value_parent_indices().to_numpy()
        text_scores = [
            np.bincount(text_idx, column.take(inverse), len(texts))
            for column in scores.T
        ]
        return np.column_stack(text_scores)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the ``lang_pred`` and ``score`` of each text."""
        log_probs = self.log_likelihoods(texts)
        posterior = 1 / np.exp(log_probs - log_probs.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        best = pa.array(self._languages).take(log_probs.argmax(axis=1))
        has_letter = pc.match_substring_regex(texts, r"\pL")
        predictions = pc.if_else(has_letter, best, UNDETERMINED_LANGUAGE)
        scores = pc.if_else(has_letter, posterior, 0.0)
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])

    def _score_words(self, words: list[bytes]) -> list[bytes]:
        scores = []
        batch_size = max(1, _LATTICE_BATCH_WORDS // len(self._languages))
        for start in range(0, len(words), batch_size):
            lattice = _build_lattice(words[start : start + batch_size], self._trie)
            log_probs = lattice.log_likelihoods(self._log_probabilities[lattice.pieces])
            scores += log_probs.view(f"V{log_probs[0].nbytes}").ravel().tolist()
        return scores


def _add_uniform_baseline(model: LanguageModel) -> LanguageModel:
    """Add a uniquely named baseline language with a uniform distribution over pieces."""
    n_pieces = len(model.log_probabilities)
    name = f"none of {', '.join(model.languages)}"
    uniform = np.full((n_pieces, 1), -np.log(n_pieces), np.float32)
    log_probabilities = np.hstack([model.log_probabilities, uniform])
    return LanguageModel((*model.languages, name), log_probabilities, model.trie)


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    if not model.languages:
        return F.struct(
            F.lit(UNDETERMINED_LANGUAGE).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    scorer_args = (
        model.languages,
        model.log_probabilities,
        model.trie,
        word_characters(),
    )
    scorer = WorkerSingleton(docs.sparkSession, LanguageScorer, *scorer_args)
    schema = "lang_pred string, score double"
    return map_slices(
        to_valid_utf8("text"), lambda texts: scorer.get().predict(texts), schema
    )


@cache
def word_characters() -> np.ndarray:
    """Return a boolean mask of the code points that are letters or combining marks."""
    return np.asarray(pc.match_substring_regex(all_characters(), r"[\pL\pM]"))


def _split_words(texts: pa.Array, is_word_char: np.ndarray) -> pa.ListArray:
    """Split each text into lowercase words, returned as bytes."""
    data, text_offsets = flatten(
        pc.binary_join_element_wise(pc.utf8_lower(texts), "", " ")
    )
    code_points, byte_offsets = decode_code_points(data)
    boundaries = byte_offsets[
        np.flatnonzero(np.diff(is_word_char.take(code_points), prepend=False))
    ]
    words = split_at_offsets(data, np.append(boundaries, len(data))).take(
        np.arange(0, len(boundaries), 2)
    )
    list_offsets = np.searchsorted(boundaries[::2], text_offsets).astype(np.int32)
    return pa.ListArray.from_arrays(list_offsets, words.cast(pa.binary()))


def _build_lattice(words: list[bytes], trie: tuple[np.ndarray, np.ndarray]) -> Lattice:
    """Build a lattice, prefixing each word with a space (the vocabulary's word-start marker)."""
    return Lattice([b" " + word for word in words], *trie)


def _sample_per_language(docs: DataFrame, docs_per_language: int) -> DataFrame:
    labelled = docs.select(F.col("lang").cast("string"), "text").dropna(subset="lang")
    doc_counts = labelled.groupBy("lang").count()
    over_limit = doc_counts.filter(F.col("count") > docs_per_language).collect()
    fractions = [
        F.when(F.col("lang") == lang, docs_per_language / n_docs)
        for lang, n_docs in over_limit
    ]
    scaled_hash = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / (1 << 40)
    sampled = labelled.filter(
        scaled_hash < F.coalesce(*fractions, F.lit(1.0))
    ).distinct()
    return sampled.repartition(docs.sparkSession.sparkContext.defaultParallelism)


def _count_words(labelled: DataFrame) -> DataFrame:
    is_word_char = word_characters()
    words = map_slices(
        to_valid_utf8("text"),
        lambda texts: _split_words(texts, is_word_char),
        "array<binary>",
    )
    return (
        labelled.select("lang", F.explode(words).alias("word"))
        .groupBy("lang", "word")
        .count()
    )


def _run_em_step(word_counts: DataFrame, model: LanguageModel) -> LanguageModel:
    """Run one EM step: sum expected piece counts across tasks, then normalize and smooth them."""
    shape = model.log_probabilities.shape

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lattice = _build_lattice(batch["word"].to_pylist(), model.trie)
            lang_idx = pc.index_in(batch["lang"], pa.array(model.languages)).to_numpy()
            flat_idx = np.ravel_multi_index(
                (lattice.pieces, lang_idx[lattice.words]), shape
            )
            edge_counts = lattice.posteriors(model.log_probabilities.take(flat_idx))
            edge_counts *= batch["count"].to_numpy()[lattice.words]
            unique_idx, inverse = np.unique(flat_idx, return_inverse=True)
            yield pa.record_batch(
                {"entry": unique_idx, "uses": np.bincount(inverse, edge_counts)}
            )

    partial_counts = word_counts.mapInArrow(
        compute_expected_counts, "entry long, uses double"
    )
    totals = partial_counts.groupBy("entry").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(shape, np.float32)
    counts.put(*columns_to_numpy(totals, "entry", "uses"))
    smoothed = (1 - SMOOTHING) * counts / counts.sum(axis=0) + SMOOTHING / len(counts)
    return LanguageModel(model.languages, np.log(smoothed), model.trie)
