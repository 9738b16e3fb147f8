"""Jobs that dead-letter failed hosted extractor responses and recover them from later attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendario.functions.text import has_text
from agendario.operators.event_json import explode_events, response_events
from agendario.operators.keyed import first_per_key, lookup, semi_join, anti_join
from agendario.session import materialize, run_concurrently
from agendario.sources.dead_letters import RECOVERIES, DeadLetterQueue
from agendario.sources.logs import DailyPartitionedLog
from agendario.sources.schemas import EXTRACTOR_OUTPUTS, Table
from agendario.sources.tables import read_table

RECOVERED_EVENTS = Table(
    "recovered_events",
    "fetch_id bigint, item_no int, failed_at timestamp, recovered_by bigint, titulo string, "
    "fecha_original string, categoria string, ubicacion string, link string, descripcion string",
    key=("fetch_id", "item_no"),
    time_column="failed_at",
)


def record_failures(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Add the pages whose first extraction failed to the dead-letter queue, and return it."""
    outputs = read_table(spark, input_dir, EXTRACTOR_OUTPUTS)
    reason = F.when(has_text("response"), "malformed_json").otherwise("empty_response")
    failed_df = (
        first_per_key(outputs, ["fetch_id"], ["output_id"])
        .filter(response_events("response").isNull())
        .select(
            "fetch_id",
            F.col("responded_at").alias("failed_at"),
            F.lit(1).cast("bigint").alias("failures"),
            reason.alias("reason"),
            "response",
        )
    )
    dlq = DeadLetterQueue(spark, output_dir)
    return dlq.update(materialize(anti_join(failed_df, dlq.read(), ["fetch_id"])))


def replay_failures(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Recover each dead-lettered page from its first well-formed retry, if any.

    Recovered events are stored once and their pages are removed from the queue. Returns the
    status of every page that has ever failed.
    """
    dlq = DeadLetterQueue(spark, output_dir)
    recovery_log = DailyPartitionedLog(spark, output_dir, RECOVERIES)
    dlq_df = dlq.read().withColumnRenamed("failures", "failures_before")
    attempts = semi_join(
        read_table(spark, input_dir, EXTRACTOR_OUTPUTS), dlq_df, ["fetch_id"]
    )
    parsed_df = attempts.select(
        "fetch_id", "output_id", response_events("response").alias("events")
    )
    first_valid_df = first_per_key(parsed_df.dropna(), ["fetch_id"], ["output_id"])
    first_valid_df = materialize(
        first_valid_df.withColumnRenamed("output_id", "recovered_by")
    )
    failure_counts = (
        lookup(attempts, first_valid_df.drop("events"), ["fetch_id"])
        .filter(
            F.col("recovered_by").isNull()
            | (F.col("output_id") < F.col("recovered_by"))
        )
        .groupBy("fetch_id")
        .agg(F.count("*").alias("failures"))
    )
    replayed_df = materialize(
        dlq_df.join(first_valid_df, "fetch_id", "left")
        .join(failure_counts, "fetch_id", "left")
        .withColumn("failures", F.greatest("failures", "failures_before"))
    )

    recovered_df = replayed_df.dropna(subset=["recovered_by"]).withColumn(
        "n_events", F.size("events")
    )
    run_concurrently(
        spark,
        lambda: DailyPartitionedLog(spark, output_dir, RECOVERED_EVENTS).append(
            explode_events(recovered_df)
        ),
        lambda: recovery_log.append(recovered_df),
    )
    pending_df = dlq.update(replayed_df.filter(F.col("recovered_by").isNull()))

    status = F.when(F.col("recovered_by").isNull(), "pending").otherwise("recovered")
    return (
        recovery_log.read()
        .unionByName(pending_df, allowMissingColumns=True)
        .withColumn("status", status)
        .select(
            "fetch_id", "failed_at", "failures", "status", "recovered_by", "n_events"
        )
        .fillna(0, ["n_events"])
    )
