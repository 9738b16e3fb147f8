"""Queries over the chat model's replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agendario.analytics import assistant
from agendario.operators import replies
from agendario.plans.chat import check_replies
from agendario.session import new_scratch_path
from agendario.sources.schemas import (
    AGENT_REPLIES,
    CHAT_MESSAGES,
    EVENTOS,
    EXTRACTOR_OUTPUTS,
)
from agendario.sources.tables import read_table, read_tables


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each reply and return its validity flag, sent text and any error."""
    validated_df = check_replies(spark, data_dir, new_scratch_path(spark, "replies"))
    return validated_df.select(
        "reply_id", "chat_id", "valid", "sent_text", "tipo", "detalle"
    )


def check_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links cited in replies that are missing from the catalog."""
    return replies.check_grounding(
        *read_tables(spark, data_dir, AGENT_REPLIES, EVENTOS)
    )


def summarize_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalog events cited in each reply and identify their most frequent source."""
    return replies.summarize_results(
        *read_tables(spark, data_dir, AGENT_REPLIES, EVENTOS)
    )


def reply_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reply format violations per day and prompt version."""
    return assistant.reply_format_audit(read_table(spark, data_dir, AGENT_REPLIES))


def prompt_ab_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare invalid reply counts and re-ask rates across prompt versions."""
    tables = read_tables(spark, data_dir, AGENT_REPLIES, CHAT_MESSAGES)
    return assistant.prompt_ab_comparison(*tables)


def model_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report model calls, tokens and quota usage per day."""
    tables = read_tables(spark, data_dir, AGENT_REPLIES, EXTRACTOR_OUTPUTS)
    return assistant.model_usage_daily(*tables)


def interaction_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the model's reply attempts and the final status for each message."""
    return assistant.interaction_traces(
        *read_tables(spark, data_dir, CHAT_MESSAGES, AGENT_REPLIES)
    )
