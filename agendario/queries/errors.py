"""Queries over crashes, the error log and health checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agendario.analytics import reliability
from agendario.operators import alerts, health
from agendario.plans.errors import alert_on_crashes, feed_error_log
from agendario.queries import ADMIN_CHAT
from agendario.session import materialize, new_scratch_path
from agendario.sources.logs import DailyPartitionedLog
from agendario.sources.outbox import OUTBOX
from agendario.sources.schemas import (
    ERROR_PAYLOADS,
    ERRORS_LOG,
    HEALTH_PINGS,
    QUERIES_LOG,
    Table,
)
from agendario.sources.tables import read_table, read_tables


def parse_error_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each crash payload into workflow, node, message and execution ID columns."""
    return alerts.parse_error_events(read_table(spark, data_dir, ERROR_PAYLOADS))


def redact_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask credentials in the error log's text columns and truncate them to 300 characters."""
    errors_df = read_table(spark, data_dir, ERRORS_LOG).select(
        "id", "mensaje", "detalle"
    )
    return alerts.redact_secrets(errors_df, ("mensaje", "detalle"))


def error_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crash's throttling key and the workflow and node it is derived from."""
    return _read_crashes(spark, data_dir).select(
        "delivery_id", "workflow", "nodo", "clave_error"
    )


def throttle_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag crash alerts suppressed by the one-hour cooldown, with the minutes remaining."""
    crashes_df = _read_crashes(spark, data_dir).select(
        "delivery_id", "ts", "clave_error"
    )
    return alerts.throttle_alerts(materialize(crashes_df))


def format_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the alert text for every crash, including those suppressed by the cooldown."""
    return alerts.format_alerts(_read_crashes(spark, data_dir)).select(
        "delivery_id", "texto"
    )


def error_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert job and return the log record and text of each alert sent to the admin."""
    sent_df = alert_on_crashes(
        spark, data_dir, new_scratch_path(spark, "alerts"), ADMIN_CHAT
    )
    return sent_df.select("delivery_id", *ERRORS_LOG.columns, "texto").drop("id")


def route_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert job on all crashes and return the persisted admin outbox."""
    return _run_alerts_and_read_table(spark, data_dir, OUTBOX)


def append_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert job on all crashes and return the persisted error log."""
    return _run_alerts_and_read_table(spark, data_dir, ERRORS_LOG)


def error_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error log after appending crashes, invalid replies and low-yield warnings."""
    return feed_error_log(spark, data_dir, new_scratch_path(spark, "error-log"))


def error_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 24-hour error rate at hourly intervals."""
    return reliability.error_rate_history(
        *read_tables(spark, data_dir, ERRORS_LOG, QUERIES_LOG)
    )


def error_incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's incidents with metrics for the requests made during them."""
    return reliability.error_incident_impact(
        *read_tables(spark, data_dir, ERRORS_LOG, QUERIES_LOG)
    )


def uptime_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each service's daily uptime, missed checks and longest failure streak."""
    return health.uptime_report(read_table(spark, data_dir, HEALTH_PINGS))


def _read_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.read_crashes(read_table(spark, data_dir, ERROR_PAYLOADS))


def _run_alerts_and_read_table(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    output_dir = new_scratch_path(spark, "alerts")
    alert_on_crashes(spark, data_dir, output_dir, ADMIN_CHAT)
    return table.conform(DailyPartitionedLog(spark, output_dir, table).read())
