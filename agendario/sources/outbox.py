"""Outbox of chat messages queued for a delivery service to send."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agendario.functions.columns import ColumnOrName, to_column
from agendario.sources.logs import DailyPartitionedLog
from agendario.sources.schemas import Table

PARSE_MODE = "Markdown"

OUTBOX = Table(
    "outbox",
    "message_key string, ts timestamp, chat_id string, text string, parse_mode string",
    key=("message_key",),
    time_column="ts",
    shared=True,
)


def enqueue_messages(
    df: DataFrame,
    output_dir: str,
    origin: str,
    *,
    key: ColumnOrName,
    text: ColumnOrName,
    chat_id: ColumnOrName = "chat_id",
    ts: ColumnOrName = "ts",
) -> None:
    """Enqueue one message per row, skipping keys that ``origin`` already enqueued for that day."""
    messages = df.select(
        to_column(key).alias("message_key"),
        to_column(ts).alias("ts"),
        to_column(chat_id).alias("chat_id"),
        to_column(text).alias("text"),
        F.lit(PARSE_MODE).alias("parse_mode"),
    )
    DailyPartitionedLog(df.sparkSession, output_dir, OUTBOX, origin).append(messages)
