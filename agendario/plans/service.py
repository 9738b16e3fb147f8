"""Incremental batch job that runs the chat and error pipelines on each period's deliveries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendario.functions.times import instant
from agendario.operators.alerts import read_crashes
from agendario.plans.chat import CatalogAssistant, accept_deliveries
from agendario.plans.errors import send_alerts, stored_alerts
from agendario.session import materialize, run_concurrently
from agendario.sources.schemas import ERROR_PAYLOADS, WEBHOOK_DELIVERIES
from agendario.sources.tables import read_tables


def serve_period(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    admin_chat: str,
    run_no: int,
    since: datetime | None = None,
    until: datetime | None = None,
    time_zone: str = "UTC",
) -> DataFrame:
    """Answer the messages and alert on the crashes received in ``[since, until)``.

    Cooldowns, recent turns and answered messages are persisted in the output directory, so a
    rerun on the same or appended input writes only new records. Returns every stored alert and
    request with the ``run_no`` of the run that stored it.
    """
    in_period = F.lit(True)
    if since:
        in_period &= F.col("received_at") >= instant(since)
    if until:
        in_period &= F.col("received_at") < instant(until)
    tables = read_tables(spark, input_dir, WEBHOOK_DELIVERIES, ERROR_PAYLOADS)
    deliveries, payloads = (table.filter(in_period) for table in tables)

    assistant = CatalogAssistant(spark, input_dir, output_dir, time_zone, run_no)
    crashes = read_crashes(payloads)
    run_concurrently(
        spark,
        lambda: assistant.serve(accept_deliveries(deliveries, output_dir)),
        lambda: send_alerts(
            materialize(crashes), output_dir, admin_chat, run_no=run_no
        ),
    )
    requests = assistant.requests()
    alerts = stored_alerts(spark, output_dir)

    def select_output(
        df: DataFrame, kind: str, id_column: str, *columns: str
    ) -> DataFrame:
        source_id = F.col(id_column).alias("source_id")
        return df.select(F.lit(kind).alias("kind"), source_id, "run_no", *columns)

    return select_output(
        requests, "request", "message_id", "chat_id", "estado", "links"
    ).unionByName(
        select_output(alerts, "alert", "delivery_id"), allowMissingColumns=True
    )
