"""Queries over scraped events and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agendario.operators import catalog, duplicates, events
from agendario.operators.event_json import EVENT_FIELDS
from agendario.plans import catalog as jobs
from agendario.queries import ADMIN_CHAT, AS_OF
from agendario.session import new_scratch_path
from agendario.sources.schemas import EVENTOS, SCRAPED_EVENTS
from agendario.sources.tables import read_table, read_tables


def standardize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the text fields of scraped events, convert blanks to null and truncate long values."""
    scraped = read_table(spark, data_dir, SCRAPED_EVENTS).select(
        "item_id", *events.TEXT_COLUMNS
    )
    return events.standardize_events(scraped).distinct()


def parse_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each scraped event's date text into a timestamp."""
    parsed = events.parse_event_dates(read_table(spark, data_dir, SCRAPED_EVENTS))
    return parsed.select("item_id", "fecha_iso").distinct()


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scraped event's validation result and rejection reason, if any."""
    validated = jobs.validate_staged_events(
        spark, data_dir, new_scratch_path(spark, "events"), AS_OF
    )
    return validated.select("item_id", "fecha_iso", "valid", "reason")


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest scraped event per link and, separately, per title."""
    scraped = read_table(spark, data_dir, SCRAPED_EVENTS)
    projected = scraped.select("item_id", "fetched_at", "fuente", *EVENT_FIELDS)
    return events.dedup_events(projected, keys=["link", "titulo"])


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog constraints that each scraped event would violate on a plain insert."""
    checked = jobs.screen_inserts(spark, data_dir, new_scratch_path(spark, "inserts"))
    return checked.select("item_id", "accepted", "violations")


def upsert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the scraped events by link and return the updated catalog."""
    return jobs.upsert_staged_events(
        spark, data_dir, new_scratch_path(spark, "upsert"), AS_OF
    )


def purge_past_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge past events and return a summary of the deleted and retained rows."""
    return jobs.purge_catalog(spark, data_dir, new_scratch_path(spark, "purge"), AS_OF)


def catalog_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all fetched feeds and extracted pages in one batch and return the updated catalog."""
    output_dir = new_scratch_path(spark, "refresh")
    return jobs.refresh_catalog(spark, data_dir, output_dir, AS_OF, ADMIN_CHAT)


def catalog_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each staged scrape run in order and return the backfilled catalog."""
    return jobs.backfill_catalog(
        spark, data_dir, new_scratch_path(spark, "backfill")
    ).drop("id")


def eventos_futuros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the public view of upcoming events, earliest first."""
    return catalog.eventos_futuros(read_table(spark, data_dir, EVENTOS), AS_OF)


def search_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest upcoming shows."""
    return catalog.search_events(read_table(spark, data_dir, EVENTOS), "shows", AS_OF)


def paginate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each category's upcoming events, eight per page."""
    upcoming = read_table(spark, data_dir, EVENTOS).filter(catalog.is_upcoming(AS_OF))
    return catalog.paginate_results(upcoming.select("link", "categoria", "fecha_iso"))


def listing_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's version history across scrapes (SCD Type 2)."""
    return events.listing_change_history(read_table(spark, data_dir, SCRAPED_EVENTS))


def duplicate_event_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stored and scraped links into connected components by shared title."""
    stored, scraped = read_tables(spark, data_dir, EVENTOS, SCRAPED_EVENTS)
    listings = stored.select("link", "titulo").union(scraped.select("link", "titulo"))
    return duplicates.duplicate_event_clusters(listings)


def similar_event_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of same-day catalog events from different sources with near-duplicate titles."""
    return duplicates.similar_event_pairs(read_table(spark, data_dir, EVENTOS))
