"""Build the recent conversation history passed to the chat model with each message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agendario.operators.intents import MEMORY_TURNS
from agendario.operators.timeline import Timeline
from agendario.session import materialize


def conversation_memory(
    messages: DataFrame, replies: DataFrame, n_entries: int = 2 * MEMORY_TURNS
) -> DataFrame:
    """Return each valid message with a ``history`` of its chat's preceding entries, oldest first.

    When timestamps tie, user messages sort before assistant replies.
    """

    def to_entries(df: DataFrame, role: str, id_col: str, text_col: str) -> DataFrame:
        return df.filter(F.col(text_col).isNotNull()).select(
            "chat_id",
            "ts",
            F.lit(role != "user").alias("is_reply"),
            F.col(id_col).alias("entry_id"),
            F.lit(role).alias("role"),
            F.col(text_col).alias("text"),
        )

    user_entries = to_entries(materialize(messages), "user", "message_id", "text")
    assistant_entries = to_entries(replies, "assistant", "reply_id", "output")
    return (
        Timeline.of(
            user_entries.unionByName(assistant_entries),
            ["chat_id"],
            ["ts", "is_reply", "entry_id"],
        )
        .with_previous("history", ["role", "text"], n_entries)
        .rows.filter(~F.col("is_reply"))
        .select(F.col("entry_id").alias("message_id"), "chat_id", "history")
    )
