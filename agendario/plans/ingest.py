"""Jobs that parse fetched feeds and pages into raw events and monitor scrape runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendario.operators.event_json import (
    EVENT_FIELDS,
    parse_event_json,
    response_events,
)
from agendario.operators.harvest import (
    MIN_YIELD,
    ORIGIN_COLUMNS,
    detect_low_yield,
    etl_run_report,
    harvest,
    harvest_feeds,
    get_latest_responses,
    drop_low_yield_events,
    raw_events,
    build_yield_warnings,
)
from agendario.operators.keyed import semi_join, anti_join
from agendario.session import materialize, run_concurrently
from agendario.sources.dead_letters import EXTRACTIONS, read_accepted_extractions
from agendario.sources.logs import DailyPartitionedLog, append_error_log, quarantine
from agendario.sources.outbox import enqueue_messages
from agendario.sources.schemas import EXTRACTOR_OUTPUTS, FETCHES, Table
from agendario.sources.tables import read_table, read_tables

RAW_EVENTS = Table(
    "raw_events",
    "fetch_id bigint, item_no int, run_id bigint, fetched_at timestamp, fuente string, "
    "fuente_tipo string, titulo string, fecha_original string, categoria string, "
    "ubicacion string, link string, descripcion string",
    key=("fetch_id", "item_no"),
    time_column="fetched_at",
)


def read_harvest(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Return every fetch in the input directory with its raw events.

    If a page's latest response in the input is missing or malformed, fall back to the response
    accepted by ``extract_pages`` or a retry, if there is one.
    """
    fetches, outputs = read_tables(spark, input_dir, FETCHES, EXTRACTOR_OUTPUTS)
    if DailyPartitionedLog(spark, output_dir, EXTRACTIONS).is_empty():
        return harvest(fetches, outputs)
    accepted = read_accepted_extractions(spark, output_dir).select(
        "fetch_id", "response"
    )
    input_responses = get_latest_responses(semi_join(outputs, accepted, ["fetch_id"]))
    fallbacks = anti_join(
        accepted,
        input_responses.filter(response_events("response").isNotNull()),
        ["fetch_id"],
    )
    fallback_outputs = fallbacks.withColumn("output_id", F.lit(2**63 - 1))
    return harvest(
        fetches, outputs.unionByName(fallback_outputs, allowMissingColumns=True)
    )


def parse_feeds(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Return the items of all RSS feeds as raw events, and quarantine the malformed feeds."""
    parsed_feeds = materialize(harvest_feeds(read_table(spark, input_dir, FETCHES)))
    quarantine_unreadable(parsed_feeds, output_dir)
    return RAW_EVENTS.conform(raw_events(parsed_feeds))


def parse_responses(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Parse all extractor responses into events, and quarantine the malformed responses."""
    parsed = materialize(
        parse_event_json(read_table(spark, input_dir, EXTRACTOR_OUTPUTS))
    )
    malformed = parsed.filter(F.col("status") == "malformed").select(
        *EXTRACTOR_OUTPUTS.columns
    )
    quarantine(malformed, output_dir, "responses", ["output_id"], "responded_at")
    return parsed.select("output_id", "item_no", "fetch_id", "status", *EVENT_FIELDS)


def check_yields(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    admin_chat: str,
    min_yield: int = MIN_YIELD,
) -> DataFrame:
    """Warn about sources with too few events, and store the raw events of the other sources."""
    parsed_fetches = materialize(read_harvest(spark, input_dir, output_dir))
    yields = materialize(detect_low_yield(parsed_fetches, min_yield))
    run_concurrently(
        spark,
        lambda: report_low_yields(yields, output_dir, admin_chat),
        lambda: DailyPartitionedLog(spark, output_dir, RAW_EVENTS).append(
            drop_low_yield_events(parsed_fetches, yields)
        ),
    )
    return yields


def report_runs(
    spark: SparkSession, input_dir: str, output_dir: str, admin_chat: str
) -> DataFrame:
    """Queue one report per scrape run for the admin, and return the run metrics."""
    report = materialize(
        etl_run_report(materialize(read_harvest(spark, input_dir, output_dir)))
    )
    text = F.format_string(
        "*Corrida %d: %s*\n%d de %d eventos se pueden cargar.\n%d de %d descargas fallaron.",
        "run_id",
        "estado",
        "eventos",
        "found",
        "failed_fetches",
        "n_fetches",
    )
    enqueue_messages(
        report,
        output_dir,
        "run_report",
        key="run_id",
        text=text,
        chat_id=F.lit(admin_chat),
        ts="finished_at",
    )
    return report


def quarantine_unreadable(parsed_fetches: DataFrame, output_dir: str) -> None:
    """Quarantine unparseable feeds and extractor responses with their failure reason."""
    unreadable = parsed_fetches.filter(F.col("reason").isNotNull())
    rejects = unreadable.select(*ORIGIN_COLUMNS, "reason", "raw")
    quarantine(rejects, output_dir, "fetches", ["fetch_id"], "fetched_at")


def report_low_yields(yields: DataFrame, output_dir: str, admin_chat: str) -> None:
    """Log a warning and queue an alert for each source with too few events."""
    warnings = build_yield_warnings(yields)
    text = F.format_string("⚠️ *Posible cambio en una fuente*\n\n%s.", "mensaje")
    run_concurrently(
        yields.sparkSession,
        lambda: append_error_log(warnings, output_dir, "yield"),
        lambda: enqueue_messages(
            warnings,
            output_dir,
            "yield",
            key="origin_key",
            text=text,
            chat_id=F.lit(admin_chat),
        ),
    )
