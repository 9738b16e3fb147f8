"""Queries that train models and return their predictions or clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agendario.models import error_causes, forecast, topics, users
from agendario.plans import training
from agendario.queries import TRAINING_CUTOFF
from agendario.session import new_scratch_path
from agendario.sources.schemas import ERRORS_LOG, QUERIES_LOG
from agendario.sources.tables import read_table


def intent_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and logged category of each request after the training cutoff."""
    output_dir = new_scratch_path(spark, "request-model")
    return training.train_request_model(spark, data_dir, output_dir, TRAINING_CUTOFF)


def event_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each scraped event's category with a model trained on the catalog."""
    return training.train_event_model(
        spark, data_dir, new_scratch_path(spark, "event-model")
    )


def extract_events_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all HTML and XHR page events with a model trained on past extractor responses."""
    return training.train_page_model(
        spark, data_dir, new_scratch_path(spark, "page-model")
    )


def extract_unseen_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the page model and extract events from pages with layouts not seen in training."""
    output_dir = new_scratch_path(spark, "page-model")
    training.train_page_model(spark, data_dir, output_dir)
    return training.extract_site_pages(spark, data_dir, output_dir)


def user_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's probability of returning within two weeks of the training cutoff."""
    return users.predict_returns(
        read_table(spark, data_dir, QUERIES_LOG), TRAINING_CUTOFF
    )


def user_interest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's categories by the interest shown before the training cutoff."""
    return users.rank_interests(
        read_table(spark, data_dir, QUERIES_LOG), TRAINING_CUTOFF
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily requests per category.

    The forecast horizon is two weeks from the training cutoff.
    """
    queries_df = read_table(spark, data_dir, QUERIES_LOG)
    return forecast.forecast_demand(queries_df, TRAINING_CUTOFF.date())


def ambiguous_request_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the topics of requests that needed a clarifying question."""
    return topics.ambiguous_request_topics(read_table(spark, data_dir, QUERIES_LOG))


def error_cause_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group logged errors by message template."""
    return error_causes.error_cause_groups(read_table(spark, data_dir, ERRORS_LOG))
