"""Queries that parse and answer chat requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendario.analytics.usage import filter_timestamped_requests
from agendario.operators import conversation, intents, matching, messages, rendering
from agendario.operators.intents import DIMENSIONS, INTENT_COLUMNS
from agendario.plans import chat as jobs
from agendario.queries import AS_OF
from agendario.session import new_scratch_path
from agendario.sources.schemas import (
    AGENT_REPLIES,
    CHAT_MESSAGES,
    EVENTOS,
    INTENT_RULES,
    QUERIES_LOG,
)
from agendario.sources.tables import read_table


def debounce_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each chat's messages sent in quick succession into a single request."""
    return jobs.buffer_requests(spark, data_dir, new_scratch_path(spark, "requests"))


def route_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag messages that are slash commands and attach each command's preset reply."""
    routed = messages.route_commands(_read_valid_messages(spark, data_dir))
    return routed.select("message_id", "chat_id", "es_comando", "comando", "reply")


def classify_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each message's category, date and zone intents, and flag ambiguous messages."""
    rules = read_table(spark, data_dir, INTENT_RULES)
    classified = intents.classify_intent(_read_valid_messages(spark, data_dir), rules)
    return classified.select("message_id", *INTENT_COLUMNS, "intent_ambiguo")


def flag_ambiguous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each interaction's ambiguity flag and return it alongside the logged flag."""
    log = read_table(spark, data_dir, QUERIES_LOG).withColumn(
        "as_logged", F.col("intent_ambiguo")
    )
    return intents.flag_ambiguous(log).select("id", "intent_ambiguo", "as_logged")


def conversation_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user message with the four preceding transcript entries."""
    replies = read_table(spark, data_dir, AGENT_REPLIES)
    return conversation.conversation_memory(
        _read_valid_messages(spark, data_dir), replies
    )


def carry_forward_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each logged request's missing intents from its chat's two previous turns."""
    turns = filter_timestamped_requests(read_table(spark, data_dir, QUERIES_LOG))
    return intents.carry_forward_intent(turns).select(
        "id", "chat_id", *DIMENSIONS, "inherited"
    )


def resolve_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each logged request's date intent to a date range."""
    requests = filter_timestamped_requests(read_table(spark, data_dir, QUERIES_LOG))
    return intents.resolve_date_range(requests).select("id", "date_from", "date_to")


def match_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest catalog events that match each unambiguous logged request."""
    return matching.match_requests(
        _build_searches(spark, data_dir), read_table(spark, data_dir, EVENTOS)
    )


def render_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a Markdown reply listing the matches for each unambiguous logged request."""
    catalog = read_table(spark, data_dir, EVENTOS)
    replies = rendering.render_replies(_build_searches(spark, data_dir), catalog)
    remaining = (F.col("found") - F.col("shown")).alias("remaining")
    return replies.select("request_id", "found", "shown", remaining, "reply")


def weekly_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to eight events for the coming weekend from each chat's saved preferences."""
    output_dir = new_scratch_path(spark, "recommendations")
    return jobs.send_recommendations(spark, data_dir, output_dir, AS_OF)


def chat_answer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each request from the catalog and return its outcome and reply."""
    answered = jobs.answer_requests(spark, data_dir, new_scratch_path(spark, "answers"))
    return answered.select(
        "message_id", "chat_id", "estado", "links", "remaining", "reply"
    )


def chat_request_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interaction log record for each request answered by the chat model."""
    return jobs.log_model_answers(
        spark, data_dir, new_scratch_path(spark, "interactions")
    ).select(
        "message_id",
        "chat_id",
        F.col("first_ts").alias("ts"),
        F.col("text").alias("mensaje_raw"),
        "es_comando",
        "comando",
        *INTENT_COLUMNS,
        "intent_ambiguo",
        "estado",
        "eventos_devueltos",
        "resultado_count",
        "fuente_resuelta",
        "latencia_ms",
        "tokens_in",
        "tokens_out",
    )


def _read_valid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.valid_messages(read_table(spark, data_dir, CHAT_MESSAGES))


def _build_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    unambiguous_requests = filter_timestamped_requests(
        read_table(spark, data_dir, QUERIES_LOG)
    ).filter(intents.is_unambiguous())
    column_mapping = {
        "id": "request_id",
        "intent_categoria": "categoria",
        "intent_zona": "zona",
    }
    searches = intents.resolve_date_range(unambiguous_requests).withColumnsRenamed(
        column_mapping
    )
    return searches.select("request_id", *matching.SEARCH)
