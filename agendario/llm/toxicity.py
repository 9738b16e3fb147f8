"""Score toxicity by weighted lexicon term density, and learn lexicons from labelled data."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agendario.llm.batches import (
    WorkerSingleton,
    columns_to_numpy,
    limit_arrow_batch_size,
    map_slices,
    iter_slices,
    to_valid_utf8,
)
from agendario.llm.lexicon import (
    DEFAULT_LEXICON,
    STEM_WILDCARD,
    Lexicon,
    LexiconMatcher,
    folding_table,
    normalized_variants,
)
from agendario.llm.logistic import fit_logistic, sigmoid
from agendario.llm.tables import with_struct_fields
from agendario.session import materialize, temporary_tables

DOCS_PER_LABEL = 10_000
NEW_TERMS = 2000
STEM_LENGTHS = range(3, 9)

# Smoothing added to every word count, so that one word cannot dominate a very short text's score.
LENGTH_PRIOR = 25

# Candidate term thresholds: document frequency in toxic texts, and toxic-to-clean rate ratio.
MIN_TOXIC_TEXTS = 2
MIN_RATE_RATIO = 8

_L2_PENALTY = 0.1
_WEIGHT_PENALTY = 0.1
_TERM_COUNT_COLUMNS = ("toxic_texts", "in_toxic", "in_clean")


def score_toxicity(docs_df: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for each full ``text``, and the matched ``terms``.

    Matching is robust to case, homoglyphs, invisible characters and leetspeak substitutions.
    Text with no matches, including null or empty text, is scored from the lexicon's bias alone.
    Duplicate rows get the same score. No shuffle is required.
    """
    return with_struct_fields(
        docs_df, _toxicity_result(docs_df.sparkSession, lexicon), "score", "terms"
    )


def drop_toxic(
    docs_df: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with the schema unchanged."""
    return docs_df.filter(
        _toxicity_result(docs_df.sparkSession, lexicon)["score"] < threshold
    )


def learn_lexicon(
    docs_df: DataFrame,
    labels_df: DataFrame,
    base_lexicon: Lexicon = DEFAULT_LEXICON,
    *,
    docs_per_label: int = DOCS_PER_LABEL,
    new_terms: int = NEW_TERMS,
) -> Lexicon:
    """Extend and reweight a lexicon using the documents whose ``doc_id`` has a ``toxic`` label.

    Trains on at most ``docs_per_label`` documents per class, sampled by a hash of the id. The
    ``new_terms`` words and stems most associated with the toxic class are added as candidates, and
    a logistic regression on term densities selects the terms to keep. Labels other than 0 and 1
    are ignored and duplicates count once. Returns ``base_lexicon`` if either class is missing.
    """
    spark = docs_df.sparkSession
    with temporary_tables(spark):
        sample_df = _sample_labelled_docs(docs_df, labels_df, docs_per_label)
        if sample_df.select("toxic").distinct().count() < 2:
            return base_lexicon
        terms = list(
            dict.fromkeys(
                [*base_lexicon.weights, *_select_toxic_terms(sample_df, new_terms)]
            )
        )
        densities = _term_densities(spark, terms, base_lexicon.exceptions).alias(
            "found"
        )
        feature_counts_df = (
            sample_df.select("toxic", densities).groupBy("toxic", "found").count()
        )
        training_table = (
            materialize(feature_counts_df).orderBy("toxic", "found").toArrow()
        )

    features = training_table["found"].combine_chunks()
    term_indices, values = (field.to_numpy() for field in features.flatten().flatten())
    weights, bias = fit_logistic(
        (features.value_parent_indices().to_numpy(), term_indices, values),
        *columns_to_numpy(training_table, "toxic", "count"),
        prior=np.array([base_lexicon.weights.get(term, 0.0) for term in terms]),
        prior_bias=base_lexicon.bias,
        ridge=_L2_PENALTY,
        cost=_WEIGHT_PENALTY,
    )
    positive_weights = {
        term: float(weight) for term, weight in zip(terms, weights) if weight > 0
    }
    # Cap the bias so that text with no matches scores below 0.5, regardless of class imbalance.
    return replace(base_lexicon, weights=positive_weights, bias=min(bias, -1.0))


def count_term_occurrences(labelled_df: DataFrame) -> DataFrame:
    """Count each normalized word and stem (``term``) in texts whose ``toxic`` label is 0 or 1.

    Returns the occurrence counts ``in_toxic`` and ``in_clean``, and the toxic document frequency
    ``toxic_texts``. Null and empty texts are ignored. Counts are pre-aggregated within each task.
    """
    limit_arrow_batch_size(labelled_df.sparkSession)
    char_map = WorkerSingleton(labelled_df.sparkSession, np.asarray, folding_table())

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in iter_slices(batch)):
            normalized = [
                normalized_variants(text, char_map.get())[0]
                for text in chunk["text"].to_pylist()
            ]
            words = pa.array(normalized, pa.list_(pa.string()))
            yield from _count_terms_in_batch(words, chunk["toxic"].to_numpy())

    partial_counts_df = labelled_df.select(
        "toxic", to_valid_utf8("text").alias("text")
    ).mapInArrow(
        count_partition, "term string, toxic_texts long, in_toxic long, in_clean long"
    )
    return partial_counts_df.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in _TERM_COUNT_COLUMNS]
    )


def _per_hundred_words(count: int, n_words: int) -> float:
    return 100 * count / (n_words + LENGTH_PRIOR)


def _toxicity_result(spark: SparkSession, lexicon: Lexicon) -> Column:
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())
    bias = lexicon.bias
    matcher = WorkerSingleton(
        spark, LexiconMatcher, terms, list(lexicon.exceptions), folding_table()
    )

    def score_texts(texts: pa.Array) -> pa.StructArray:
        weighted_sums, matched_terms = [], []
        for counts, n_words in map(matcher.get().count, texts.to_pylist()):
            matches = sorted(counts.items())
            weighted_sums.append(
                sum(
                    weights[index] * _per_hundred_words(n, n_words)
                    for index, n in matches
                )
            )
            matched_terms.append([terms[index] for index, _ in matches])
        fields = [
            sigmoid(bias + np.array(weighted_sums, float)),
            pa.array(matched_terms, pa.list_(pa.string())),
        ]
        return pa.StructArray.from_arrays(fields, ["score", "terms"])

    return map_slices(
        to_valid_utf8("text"), score_texts, "score double, terms array<string>"
    )


def _term_densities(
    spark: SparkSession, terms: Sequence[str], exceptions: Sequence[str]
) -> Column:
    matcher = WorkerSingleton(
        spark, LexiconMatcher, terms, list(exceptions), folding_table()
    )

    def compute_densities(texts: pa.Array) -> pa.Array:
        rows = [
            [
                (index, _per_hundred_words(n, n_words))
                for index, n in sorted(counts.items())
            ]
            for counts, n_words in map(matcher.get().count, texts.to_pylist())
        ]
        return pa.array(
            rows, pa.list_(pa.struct({"term": pa.int32(), "density": pa.float64()}))
        )

    return map_slices(
        to_valid_utf8("text"),
        compute_densities,
        "array<struct<term: int, density: double>>",
    )


def _sample_labelled_docs(
    docs_df: DataFrame, labels_df: DataFrame, docs_per_label: int
) -> DataFrame:
    """Sample distinct (``toxic``, ``text``) rows from each class.

    The bounded set of sampled ids is broadcast so that the join does not shuffle the texts.
    """
    matched_df = labels_df.select("doc_id", F.col("toxic").cast("int")).join(
        docs_df, "doc_id", "left_semi"
    )
    clean_df, toxic_df = (
        matched_df.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(docs_per_label)
        for label in (0, 1)
    )
    sampled_ids_df = F.broadcast(materialize(clean_df.union(toxic_df)))
    sample_df = (
        docs_df.select("doc_id", "text")
        .join(sampled_ids_df, "doc_id")
        .select("toxic", "text")
        .distinct()
    )
    return materialize(
        sample_df.repartition(docs_df.sparkSession.sparkContext.defaultParallelism)
    )


def _select_toxic_terms(sample_df: DataFrame, limit: int) -> list[str]:
    term_counts_df = materialize(count_term_occurrences(sample_df))
    total_toxic, total_clean = term_counts_df.agg(
        F.sum("in_toxic"), F.sum("in_clean")
    ).first()
    ratio = (
        F.col("in_toxic")
        / (F.col("in_clean") + 1)
        * ((total_clean or 1) / (total_toxic or 1))
    )
    candidates_df = term_counts_df.filter(
        (F.col("toxic_texts") >= MIN_TOXIC_TEXTS) & (ratio >= MIN_RATE_RATIO)
    )
    top_terms_df = candidates_df.orderBy(
        F.desc(F.col("toxic_texts") * F.log(ratio)), "term"
    ).limit(limit)
    return [row.term for row in top_terms_df.collect()]


def _count_terms_in_batch(
    words: pa.ListArray, labels: np.ndarray
) -> Iterator[pa.RecordBatch]:
    encoded_words = words.flatten().dictionary_encode()
    word_indices = encoded_words.indices.to_numpy()
    text_indices = words.value_parent_indices().to_numpy()
    vocabulary = encoded_words.dictionary.to_pylist()
    is_toxic = labels[text_indices] == 1
    stems = (
        [
            word[:length] + STEM_WILDCARD if len(word) >= length else None
            for word in vocabulary
        ]
        for length in STEM_LENGTHS
    )
    for word_forms in (vocabulary, *stems):
        terms = pa.array(word_forms, pa.string()).dictionary_encode(
            null_encoding="encode"
        )
        term_indices, n_terms = terms.indices.to_numpy()[word_indices], len(
            terms.dictionary
        )
        unique_per_text = (
            np.unique(text_indices[is_toxic] * n_terms + term_indices[is_toxic])
            % n_terms
        )
        occurrences = unique_per_text, term_indices[is_toxic], term_indices[~is_toxic]
        counts = [np.bincount(indices, minlength=n_terms) for indices in occurrences]
        yield pa.record_batch(
            [terms.dictionary, *counts], ["term", *_TERM_COUNT_COLUMNS]
        ).drop_null()
