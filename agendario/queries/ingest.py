"""Queries over fetched feeds, pages and extractor responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendario.analytics import scraping
from agendario.operators import pages
from agendario.operators.event_json import response_events
from agendario.operators.harvest import harvest, raw_events
from agendario.plans import dead_letters, extraction, ingest
from agendario.queries import ADMIN_CHAT, AS_OF
from agendario.session import new_scratch_path
from agendario.sources.schemas import EVENTOS, EXTRACTOR_OUTPUTS, FETCHES, QUERIES_LOG
from agendario.sources.tables import read_table, read_tables


def parse_rss_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed RSS feeds into one raw event per item."""
    return ingest.parse_feeds(spark, data_dir, new_scratch_path(spark, "feeds"))


def clean_html_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip scripts and styles from fetched pages, then truncate them for the extractor."""
    cleaned_df = pages.clean_html_pages(read_table(spark, data_dir, FETCHES))
    return cleaned_df.select("fetch_id", "clean_text", "clean_chars", "truncated")


def skip_extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map pages with identical text within a run to one canonical page for extraction."""
    return pages.group_duplicate_pages(
        pages.clean_html_pages(read_table(spark, data_dir, FETCHES))
    )


def extract_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rule-based extractor and return each page's event or extraction error."""
    results_df = extraction.extract_pages(
        spark, data_dir, new_scratch_path(spark, "extractions")
    )
    return results_df.withColumn("event", F.get(response_events("response"), 0)).select(
        "fetch_id",
        "event.titulo",
        "event.fecha_original",
        "event.link",
        F.col("error").isNotNull().alias("failed"),
        "response",
        "error",
    )


def parse_event_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse extractor responses into one row per event and one per malformed response."""
    return ingest.parse_responses(spark, data_dir, new_scratch_path(spark, "responses"))


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw RSS, HTML and XHR events, each tagged with its source."""
    extracted_df = harvest(*read_tables(spark, data_dir, FETCHES, EXTRACTOR_OUTPUTS))
    return ingest.RAW_EVENTS.conform(raw_events(extracted_df))


def detect_low_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per run and source, and warn when there are fewer than five."""
    return ingest.check_yields(
        spark, data_dir, new_scratch_path(spark, "yields"), ADMIN_CHAT
    )


def etl_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and status reported to the admin for each scrape run."""
    return ingest.report_runs(
        spark, data_dir, new_scratch_path(spark, "run-reports"), ADMIN_CHAT
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay pages whose first extraction failed and report whether a retry succeeded."""
    output_dir = new_scratch_path(spark, "dead-letters")
    dead_letters.record_failures(spark, data_dir, output_dir)
    return dead_letters.replay_failures(spark, data_dir, output_dir)


def extraction_retry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recorded extractor responses, retry failures and return each page's status."""
    extractor = extraction.ReplayExtractor(
        read_table(spark, data_dir, EXTRACTOR_OUTPUTS)
    )
    output_dir = new_scratch_path(spark, "extractions")
    extraction.extract_pages(spark, data_dir, output_dir, extractor)
    return extraction.retry_dead_letters(spark, data_dir, output_dir, extractor)


def extraction_grounding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often extracted links are absent from their page, per run and source."""
    tables = read_tables(spark, data_dir, FETCHES, EXTRACTOR_OUTPUTS)
    return scraping.extraction_grounding_audit(*tables)


def source_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fetch failures, catalog events and events shown per source."""
    tables = read_tables(spark, data_dir, FETCHES, EVENTOS, QUERIES_LOG)
    return scraping.source_scorecard(*tables, AS_OF)
