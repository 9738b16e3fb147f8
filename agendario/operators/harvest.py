"""Scrape results: raw events per fetch, yield per source and the ETL run report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agendario.functions.columns import (
    ColumnOrName,
    to_column,
    first_matching_label,
    or_empty,
    deterministic_uuid,
)
from agendario.operators.event_json import explode_events, response_events
from agendario.operators.events import prepare_events
from agendario.operators.feeds import feed_events
from agendario.operators.keyed import first_per_key, lookup, anti_join
from agendario.operators.pages import fetch_succeeded, is_page
from agendario.sources.schemas import LOW_YIELD_ERROR_TYPE, UNKNOWN_SOURCE

# A source with fewer events than this in one run has probably changed its page layout.
MIN_YIELD = 5

# Load statuses reported to the admin.
COMPLETED = "Completado"
NO_EVENTS = "Sin Eventos Encontrados"

ORIGIN_COLUMNS = ("fetch_id", "run_id", "fetched_at", "fuente", "fuente_tipo")


def source_name() -> Column:
    """Return ``fuente``, defaulting to ``UNKNOWN_SOURCE`` when it is null or empty."""
    return F.coalesce(F.nullif("fuente", F.lit("")), F.lit(UNKNOWN_SOURCE))


def load_status(loaded_count: ColumnOrName) -> Column:
    """Return the load status for the given number of loaded events."""
    return F.when(to_column(loaded_count) > 0, COMPLETED).otherwise(NO_EVENTS)


def get_latest_responses(outputs: DataFrame) -> DataFrame:
    """Return the ``response`` from the latest extraction attempt for each fetch."""
    latest = first_per_key(outputs, ["fetch_id"], [F.desc("output_id")])
    return latest.select("fetch_id", "output_id", "response")


def harvest_feeds(fetches: DataFrame) -> DataFrame:
    """Return the ``harvest`` rows for successfully fetched RSS feeds."""
    feeds = fetches.filter(_is_feed()).withColumn(
        "events", feed_events("body", "categoria")
    )
    return _to_harvest_rows(feeds, {"malformed_feed": F.col("events").isNull()}, "body")


def harvest(fetches: DataFrame, outputs: DataFrame) -> DataFrame:
    """Return one row per fetch with raw ``events`` from its feed or latest extractor response.

    If a successful fetch has no parseable payload, ``reason`` holds the cause and ``raw`` holds
    the original text.
    """
    other_fetches = (
        fetches.filter(~_is_feed())
        .join(get_latest_responses(outputs), "fetch_id", "left")
        .withColumn("events", F.when(is_page(), response_events("response")))
    )
    error_rules = {
        "no_response": is_page() & F.col("output_id").isNull(),
        "malformed_response": is_page() & F.col("events").isNull(),
    }
    return harvest_feeds(fetches).unionByName(
        _to_harvest_rows(other_fetches, error_rules, "response")
    )


def raw_events(harvested: DataFrame) -> DataFrame:
    """Explode to one row per event with its lineage columns, without cleaning or deduplicating."""
    return explode_events(harvested.select(*ORIGIN_COLUMNS, "events"))


def detect_low_yield(harvested: DataFrame, threshold: int = MIN_YIELD) -> DataFrame:
    """Count events per run and source, and flag counts below ``threshold`` as warnings."""
    is_low_yield = F.col("cantidad") < threshold
    return (
        harvested.groupBy("run_id", source_name().alias("fuente"))
        .agg(F.sum(_event_count()).alias("cantidad"), F.max("fetched_at").alias("ts"))
        .select(
            "run_id",
            "fuente",
            "cantidad",
            F.when(is_low_yield, 0).otherwise(F.col("cantidad")).alias("passed"),
            F.when(is_low_yield, "WARN").alias("level"),
            F.when(is_low_yield, LOW_YIELD_ERROR_TYPE).alias("tipo"),
            "ts",
        )
    )


def build_yield_warnings(yields: DataFrame) -> DataFrame:
    """Convert ``detect_low_yield`` warnings to error log rows with an ``origin_key``."""
    origin_key = F.concat_ws(":", "run_id", "fuente")
    return yields.filter(F.col("level").isNotNull()).select(
        origin_key.alias("origin_key"),
        deterministic_uuid(LOW_YIELD_ERROR_TYPE, origin_key).alias("id"),
        "ts",
        "level",
        F.lit("Carga del catálogo").alias("workflow"),
        F.lit("Control de rendimiento").alias("nodo"),
        "tipo",
        F.format_string("%s trajo solo %d eventos", "fuente", "cantidad").alias(
            "mensaje"
        ),
        F.format_string("fuente: %s, cantidad: %d", "fuente", "cantidad").alias(
            "detalle"
        ),
    )


def drop_low_yield_events(harvested: DataFrame, yields: DataFrame) -> DataFrame:
    """Return raw events, excluding sources with a low-yield warning in the same run."""
    low_yield_sources = yields.filter(F.col("level").isNotNull()).withColumnRenamed(
        "fuente", "source"
    )
    with_source = harvested.withColumn("source", source_name())
    return raw_events(anti_join(with_source, low_yield_sources, ["run_id", "source"]))


def etl_run_report(harvested: DataFrame, threshold: int = MIN_YIELD) -> DataFrame:
    """Report fetch counts, events found, distinct loadable links and load status per run."""
    run_stats = harvested.groupBy("run_id").agg(
        F.max("fetched_at").alias("finished_at"),
        F.count("*").alias("n_fetches"),
        F.count_if(~fetch_succeeded()).alias("failed_fetches"),
        F.sum(_event_count()).alias("found"),
    )
    events = drop_low_yield_events(harvested, detect_low_yield(harvested, threshold))
    events_with_run_end = lookup(
        events, run_stats.select("run_id", "finished_at"), ["run_id"]
    )
    loadable_counts = (
        prepare_events(events_with_run_end, F.col("finished_at"))
        .groupBy("run_id")
        .agg(F.count_distinct(F.when(F.col("valid"), F.col("link"))).alias("eventos"))
    )
    report = run_stats.join(loadable_counts, "run_id", "left").fillna(0, ["eventos"])
    return report.withColumn("estado", load_status("eventos"))


def _is_feed() -> Column:
    return (F.col("fuente_tipo") == "rss") & fetch_succeeded()


def _event_count() -> Column:
    return F.size(or_empty("events"))


def _to_harvest_rows(
    fetches: DataFrame, error_rules: dict[str, Column], raw_col: str
) -> DataFrame:
    reason = first_matching_label(error_rules)
    raw = F.when(reason.isNotNull(), F.col(raw_col))
    return fetches.select(
        *ORIGIN_COLUMNS,
        "http_status",
        "events",
        reason.alias("reason"),
        raw.alias("raw"),
    )
