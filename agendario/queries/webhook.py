"""Queries over raw chat webhook deliveries."""

from __future__ import annotations

from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from agendario.analytics import deliveries
from agendario.operators import follow_ups
from agendario.operators.intents import classify_intent
from agendario.operators.messages import debounce_messages
from agendario.plans.chat import answer_conversations
from agendario.plans.service import serve_period
from agendario.queries import ADMIN_CHAT
from agendario.session import materialize, new_scratch_path
from agendario.sources import webhook
from agendario.sources.schemas import INTENT_RULES, WEBHOOK_DELIVERIES
from agendario.sources.tables import read_table

# Cutoff times for the month's batch service runs; a final run processes the remaining data.
RUN_TIMES = (
    datetime(2024, 1, 12, 17, tzinfo=UTC),
    datetime(2024, 1, 24, 15, tzinfo=UTC),
)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid, deduplicated webhook messages with their sent and first-received timestamps."""
    return webhook.read_messages(read_table(spark, data_dir, WEBHOOK_DELIVERIES))


def webhook_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily webhook latency, redeliveries and out-of-order deliveries."""
    return deliveries.webhook_delivery_report(
        read_table(spark, data_dir, WEBHOOK_DELIVERIES)
    )


def resolve_follow_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request to a search and page number using its chat's earlier turns."""
    bursts = debounce_messages(materialize(read_messages(spark, data_dir)))
    requests = materialize(
        classify_intent(bursts, read_table(spark, data_dir, INTENT_RULES))
    )
    resolved = follow_ups.resolve_follow_ups(requests)
    return resolved.select("message_id", "chat_id", "kind", *follow_ups.SEARCH_PAGE)


def chat_follow_up_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page of events and the reply for each request, including follow-ups."""
    replies = answer_conversations(
        spark, data_dir, new_scratch_path(spark, "conversations")
    )
    return replies.select(
        "message_id", "chat_id", "page", "estado", "links", "remaining", "reply"
    )


def incremental_service_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts and requests stored by three consecutive batch service runs."""
    output_dir = new_scratch_path(spark, "service")
    for run_no, period in enumerate(pairwise([None, *RUN_TIMES, None]), start=1):
        stored = serve_period(spark, data_dir, output_dir, ADMIN_CHAT, run_no, *period)
    return stored
