"""Weakly supervised PII detection using only built-in Spark functions.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on them. Spark
counts each combination of votes and features across the corpus, producing a table whose size is
bounded regardless of corpus size. Expectation-maximisation on those counts estimates each labeler's
accuracy. The resulting soft labels train a span classifier, which is then applied as a column
expression.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from agendario.functions.columns import eval_once
from agendario.llm.logistic import fit_logistic, sigmoid
from agendario.llm.pii_kinds import PII_KINDS, PiiKind
from agendario.llm.spans import find_matches, mask_spans

# Prior log odds that a candidate span is PII.
PRIOR_LOG_ODDS = math.log(0.3 / 0.7)

# Labeler accuracy is smoothed with this many pseudo-votes at the prior accuracy, then clipped so
# that no labeler is treated as worse than chance or as perfect.
PRIOR_VOTES, PRIOR_ACCURACY = 20, 0.85
ACCURACY_RANGE = (0.55, 0.99)

# Number of hash buckets for each of the classifier's value-shape and previous-word features.
FEATURE_BUCKETS = 16

_EM_ITERATIONS = 50
_L2_PENALTY = 0.05


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler accuracies and classifier weights for one PII kind."""

    accuracies: Mapping[str, float]
    vote_weights: Sequence[float]
    shape_weights: Sequence[float]
    word_weights: Sequence[float]
    bias: float


def fit_span_models(
    docs: DataFrame, kinds: Sequence[PiiKind] = PII_KINDS
) -> dict[str, SpanModel]:
    """Fit one model per PII kind on the candidate spans in ``text``; no labels are needed.

    At most 3 ** labelers * FEATURE_BUCKETS ** 2 counts per kind are collected to the driver. A kind
    with no candidates (for example, on empty input) weights all its labelers equally.
    """

    def extract_features(kind: PiiKind) -> Column:
        return F.transform(
            _find_candidate_spans(kind),
            lambda match: F.struct(
                F.lit(kind.name).alias("kind"),
                F.array(*[labeler(match) for labeler in kind.labelers.values()]).alias(
                    "votes"
                ),
                _shape_bucket(match).alias("shape"),
                _previous_word_bucket(match).alias("word"),
            ),
        )

    candidates = docs.select(F.inline(F.concat(*map(extract_features, kinds))))
    feature_counts = sorted(
        candidates.groupBy(*candidates.columns).agg(F.count("*").alias("n")).collect()
    )
    return {
        kind.name: _fit_span_model(
            kind, [row for row in feature_counts if row.kind == kind.name]
        )
        for kind in kinds
    }


def detect_pii(
    docs: DataFrame,
    models: Mapping[str, SpanModel],
    kinds: Sequence[PiiKind] = PII_KINDS,
) -> DataFrame:
    """Add the PII ``spans`` in each full ``text``: base spans first, then by kind and start.

    A span has ``kind``, ``start``, ``end``, the classifier's ``probability``, and ``base``, which
    is true if a strict rule matched. Base spans are always kept; others need a probability of at
    least 0.5. Spans of different kinds may overlap. Null or empty texts have no spans, and
    duplicate rows get identical spans. No shuffle is required.
    """
    return docs.withColumn("spans", _detect_spans(models, kinds))


def mask_pii(
    docs: DataFrame,
    models: Mapping[str, SpanModel],
    kinds: Sequence[PiiKind] = PII_KINDS,
    mask: str = "[PERSONAL]",
) -> DataFrame:
    """Replace PII in ``text`` with ``mask``, preserving nulls."""
    masked = eval_once(
        _detect_spans(models, kinds), lambda spans: mask_spans("text", spans, mask)
    )
    return docs.withColumn("text", masked)


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate the accuracy of each labeler (column) from agreement alone, ignoring abstentions."""
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    for _ in range(_EM_ITERATIONS):
        pii_probs = _soft_labels(votes, accuracies)[:, None]
        expected_correct = counts @ (
            (votes > 0) * pii_probs + (votes < 0) * (1 - pii_probs)
        )
        n_votes = counts @ (votes != 0)
        smoothed = (expected_correct + PRIOR_VOTES * PRIOR_ACCURACY) / (
            n_votes + PRIOR_VOTES
        )
        accuracies = smoothed.clip(*ACCURACY_RANGE)
    return accuracies


def _log_odds(accuracies: np.ndarray) -> np.ndarray:
    return np.log(accuracies / (1 - accuracies))


def _soft_labels(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    return sigmoid(PRIOR_LOG_ODDS + votes @ _log_odds(accuracies))


def _fit_span_model(kind: PiiKind, feature_counts: Sequence[Row]) -> SpanModel:
    n_labelers = len(kind.labelers)
    one_hot = np.eye(FEATURE_BUCKETS)
    votes = np.array([row.votes for row in feature_counts]).reshape(-1, n_labelers)
    counts = np.array([row.n for row in feature_counts], float)
    accuracies = estimate_accuracies(votes, counts)

    hashed_features = [
        one_hot[[row[name] for row in feature_counts]] for name in ("shape", "word")
    ]
    features = np.hstack([votes, *hashed_features])
    weights, bias = fit_logistic(
        (*features.nonzero(), features[features != 0]),
        _soft_labels(votes, accuracies),
        counts,
        prior=np.append(
            _log_odds(accuracies) * ~votes.any(axis=0), np.zeros(2 * FEATURE_BUCKETS)
        ),
        prior_bias=PRIOR_LOG_ODDS,
        ridge=_L2_PENALTY,
    )
    weight_groups = [
        group.tolist() for group in np.split(weights, [n_labelers, -FEATURE_BUCKETS])
    ]
    return SpanModel(
        dict(zip(kind.labelers, accuracies.tolist())), *weight_groups, bias
    )


def _find_candidate_spans(kind: PiiKind) -> Column:
    matches = find_matches("text", kind.pattern, kind.needs)
    if kind.plausible is None:
        return matches
    return F.filter(matches, lambda match: kind.plausible(match.value))


def _feature_bucket(value: Column) -> Column:
    return F.pmod(F.hash(value), F.lit(FEATURE_BUCKETS))


def _shape_bucket(match: Column) -> Column:
    return _feature_bucket(
        F.regexp_replace(F.regexp_replace(match.value, r"\p{L}+", "a"), "[0-9]", "9")
    )


def _previous_word_bucket(match: Column) -> Column:
    return _feature_bucket(
        F.regexp_extract(F.lower(match.before), r"(\p{L}++)\P{L}*+\z", 1)
    )


def _detect_spans(models: Mapping[str, SpanModel], kinds: Sequence[PiiKind]) -> Column:
    scored_spans = F.concat(
        *[_score_candidates(kind, models[kind.name]) for kind in kinds]
    )

    def select_spans(spans: Column) -> Column:
        predicted_spans = F.filter(
            spans, lambda span: ~span.base & (span.probability >= 0.5)
        )
        return F.concat(F.filter(spans, lambda span: span.base), predicted_spans)

    return eval_once(scored_spans, select_spans)


def _score_candidates(kind: PiiKind, model: SpanModel) -> Column:
    def build_span(match: Column, is_base: Column) -> Column:
        weighted_labelers = zip(kind.labelers.values(), model.vote_weights)
        log_odds = (
            sum(
                (labeler(match) * weight for labeler, weight in weighted_labelers),
                F.lit(model.bias),
            )
            + F.lit(list(model.shape_weights))[_shape_bucket(match)]
            + F.lit(list(model.word_weights))[_previous_word_bucket(match)]
        )
        predicted_kind = f"{kind.name}_like" if kind.certain else kind.name
        return F.struct(
            F.when(is_base, kind.name).otherwise(predicted_kind).alias("kind"),
            match.start.alias("start"),
            match.end.alias("end"),
            (1 / (1 + F.exp(-log_odds))).alias("probability"),
            is_base.alias("base"),
        )

    def score_match(match: Column) -> Column:
        is_strict_match = kind.certain(match.value) if kind.certain else F.lit(False)
        return eval_once(is_strict_match, lambda is_base: build_span(match, is_base))

    return F.transform(_find_candidate_spans(kind), score_match)
