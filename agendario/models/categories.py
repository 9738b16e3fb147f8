"""Category classifiers for chat requests and scraped events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agendario.models.text_classifier import TokenClassifier, text_tokens
from agendario.sources.schemas import CATEGORIES, NO_CATEGORY


def known_category(category_col: str) -> Column:
    """Return the column's value if it exactly matches one of ``CATEGORIES``, otherwise null."""
    return F.when(F.col(category_col).isin(*CATEGORIES), F.col(category_col))


def request_label() -> Column:
    """Return a request's logged category, or ``NO_CATEGORY`` if it is missing or unknown."""
    return F.coalesce(known_category("intent_categoria"), F.lit(NO_CATEGORY))


def train_request_classifier(requests_df: DataFrame) -> TokenClassifier:
    """Train a classifier to predict a request's logged category from ``mensaje_raw`` alone."""
    labels = (*CATEGORIES, NO_CATEGORY)
    return TokenClassifier.train(
        requests_df, text_tokens("mensaje_raw"), request_label(), labels
    )


def categorize_requests(
    model: TokenClassifier, requests_df: DataFrame, text_col: str
) -> DataFrame:
    """Classify ``text_col``, adding the ``predicted`` category and its ``confidence``."""
    return model.predict(requests_df, text_tokens(text_col))


def train_event_classifier(events_df: DataFrame) -> TokenClassifier:
    """Train a classifier on the title and description of events with a known category."""
    return TokenClassifier.train(
        events_df, _event_tokens(), F.col("categoria"), CATEGORIES
    )


def categorize_events(model: TokenClassifier, events_df: DataFrame) -> DataFrame:
    """Classify each event, adding the ``predicted`` category and its ``confidence``."""
    return model.predict(events_df, _event_tokens())


def _event_tokens() -> Column:
    return text_tokens(F.concat_ws(" ", "titulo", "descripcion"))
