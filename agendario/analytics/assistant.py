"""Chat model reports: format compliance, prompt comparison, quota usage and message traces."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agendario.functions.columns import first_matching_label
from agendario.functions.markup import citations, has_html
from agendario.functions.times import (
    MINUTE,
    millis_between,
    add_duration,
    truncate_timestamp,
    utc_day,
)
from agendario.operators.catalog import PAGE_SIZE
from agendario.operators.intervals import sum_over_intervals
from agendario.operators.messages import is_valid_message
from agendario.operators.rendering import MAX_REPLY_CHARS
from agendario.operators.replies import is_valid_reply
from agendario.session import materialize

DAILY_CALL_QUOTA = 14_400
FOLLOW_UP_WINDOW = timedelta(minutes=5)


def reply_format_audit(replies: DataFrame) -> DataFrame:
    """Count replies that exceed length or citation limits or contain HTML, by day and prompt."""
    violations = {
        "too_long": F.length("output") > MAX_REPLY_CHARS,
        "too_many": F.size(citations("output")) > PAGE_SIZE,
        "with_html": has_html("output"),
    }
    return (
        replies.filter(F.col("output").isNotNull())
        .withColumns(violations)
        .groupBy(utc_day("ts").alias("dia"), "prompt_version")
        .agg(
            F.count("*").alias("replies"),
            *[F.count_if(violation).alias(violation) for violation in violations],
            F.count_if(~F.greatest(*violations)).alias("compliant"),
        )
    )


def prompt_ab_comparison(
    replies: DataFrame,
    messages: DataFrame,
    follow_up_window: timedelta = FOLLOW_UP_WINDOW,
) -> DataFrame:
    """Compare prompt versions by invalid replies and follow-ups within ``follow_up_window``."""
    versioned_replies = replies.filter(F.col("prompt_version").isNotNull()).select(
        "reply_id",
        "chat_id",
        "ts",
        "prompt_version",
        "tokens_out",
        is_valid_reply().alias("usable"),
    )
    valid_messages = messages.filter(is_valid_message()).select(
        "message_id", "chat_id", "ts"
    )
    with_follow_ups = sum_over_intervals(
        materialize(versioned_replies),
        materialize(valid_messages.distinct()),
        {"later_messages": F.lit(1)},
        start=add_duration("ts", timedelta.resolution),
        end=add_duration("ts", follow_up_window),
        fact_id="message_id",
        keys=["chat_id"],
    )
    reply_count = F.count("*")
    reask_count = F.count_if(F.col("later_messages") > 0)
    reask_rate = reask_count / reply_count
    return with_follow_ups.groupBy("prompt_version").agg(
        reply_count.alias("replies"),
        F.count_distinct("chat_id").alias("chats"),
        F.count_if(~F.col("usable")).alias("invalid"),
        reask_count.alias("reasked"),
        reask_rate.alias("reask_rate"),
        F.sqrt(reask_rate * (1 - reask_rate) / reply_count).alias("reask_std_error"),
        F.avg("tokens_out").alias("mean_tokens_out"),
    )


def model_usage_daily(
    replies: DataFrame, outputs: DataFrame, quota: int = DAILY_CALL_QUOTA
) -> DataFrame:
    """Aggregate daily chat and extractor calls, tokens, peak calls per minute and quota usage."""
    metric_cols = ["chat_calls", "extractor_calls", "tokens_in", "tokens_out"]
    chat = replies.select("ts", F.lit(1).alias("chat_calls"), "tokens_in", "tokens_out")
    extractor = outputs.select(
        F.col("responded_at").alias("ts"), F.lit(1).alias("extractor_calls")
    )
    sum_exprs = [F.sum(name).alias(name) for name in metric_cols]
    return (
        chat.unionByName(extractor, allowMissingColumns=True)
        .fillna(0, metric_cols)
        .groupBy(truncate_timestamp("ts", MINUTE).alias("minute"))
        .agg(*sum_exprs, F.count("*").alias("calls"))
        .groupBy(utc_day("minute").alias("dia"))
        .agg(
            *sum_exprs,
            F.max("calls").alias("peak_per_minute"),
            (F.sum("calls") / quota).alias("quota_used"),
        )
    )


def interaction_traces(messages: DataFrame, replies: DataFrame) -> DataFrame:
    """Return each message's model attempt count, first valid reply, latency and status."""
    attempt_key = F.struct("ts", "reply_id")
    attempts = (
        replies.select(
            "message_id", "ts", "reply_id", is_valid_reply().alias("is_usable")
        )
        .groupBy("message_id")
        .agg(
            F.count("*").alias("attempts"),
            F.min(attempt_key).alias("first"),
            F.min(F.when(F.col("is_usable"), attempt_key)).alias("usable"),
        )
    )
    received = messages.select(
        "message_id", "chat_id", F.col("ts").alias("received_at")
    ).distinct()
    status_conditions = {
        "orphan": F.col("received_at").isNull(),
        "no_model_call": F.col("attempts").isNull(),
        "failed": F.col("usable").isNull(),
        "recovered": F.col("first") < F.col("usable"),
    }
    return received.join(attempts, "message_id", "full").select(
        *received.columns,
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        F.col("usable.reply_id").alias("first_usable"),
        millis_between("received_at", "usable.ts").alias("wait_ms"),
        first_matching_label(status_conditions, "answered").alias("status"),
    )
