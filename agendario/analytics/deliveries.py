"""Chat webhook delivery metrics, for detecting outages and tuning allowed lateness in streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agendario.functions.times import millis_between, utc_day
from agendario.operators.percentiles import percentile, with_cumulative_counts
from agendario.operators.timeline import Timeline
from agendario.session import materialize
from agendario.sources.webhook import first_deliveries, parse_deliveries


def webhook_delivery_report(deliveries: DataFrame) -> DataFrame:
    """Count new messages, redeliveries and rejections (``set_aside``) per UTC arrival day.

    For new messages, also report exact delay statistics and the ``out_of_order`` count:
    messages that arrived after one sent later from the same chat.
    """
    parsed = materialize(
        parse_deliveries(deliveries).drop("payload").withColumn("text", F.lit(""))
    )
    arrival_day = utc_day("received_at").alias("dia")
    delivery_counts = parsed.groupBy(arrival_day).agg(
        F.count("*").alias("deliveries"), F.count("reason").alias("set_aside")
    )

    messages = materialize(first_deliveries(parsed))
    histogram = (
        Timeline.of(messages, ["chat_id"], ["received_at", "ts", "message_id"])
        .with_running_maxima(newest=F.col("ts"))
        .rows.groupBy(arrival_day, millis_between("ts", "received_at").alias("delay"))
        .agg(
            F.count("*").alias("count"),
            F.count_if(F.col("ts") < F.col("newest")).alias("behind"),
        )
    )
    delay_stats = (
        with_cumulative_counts(histogram, "dia", "delay")
        .groupBy("dia")
        .agg(
            F.sum("count").alias("messages"),
            F.sum("behind").alias("out_of_order"),
            percentile("delay", 50).alias("delay_p50_ms"),
            percentile("delay", 95).alias("delay_p95_ms"),
            F.max("delay").alias("delay_max_ms"),
        )
    )
    redeliveries = F.col("deliveries") - F.col("set_aside") - F.col("messages")
    return (
        delivery_counts.join(delay_stats, "dia", "left")
        .fillna(0, ["messages", "out_of_order"])
        .withColumn("redeliveries", redeliveries)
        .select(
            "dia", "messages", "redeliveries", "set_aside", *delay_stats.columns[2:]
        )
    )
