"""Scraping and extraction quality metrics per source."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agendario.analytics.usage import filter_requests
from agendario.functions.columns import or_empty
from agendario.functions.text import trim_to_null
from agendario.operators.catalog import is_upcoming
from agendario.operators.event_json import response_events
from agendario.operators.harvest import get_latest_responses, source_name
from agendario.operators.pages import fetch_succeeded, is_page


def source_scorecard(
    fetches: DataFrame, catalog: DataFrame, log: DataFrame, as_of: datetime
) -> DataFrame:
    """Summarize fetch failures, catalog events and events shown to users for each source."""
    failure_count = F.count_if(~fetch_succeeded())
    fetch_stats = fetches.groupBy(source_name().alias("fuente")).agg(
        F.count("*").alias("n_fetches"),
        failure_count.alias("failed_fetches"),
        (failure_count / F.count("*")).alias("failure_rate"),
        F.max(F.when(fetch_succeeded(), F.col("fetched_at"))).alias("last_success"),
    )
    catalog_stats = catalog.groupBy("fuente").agg(
        F.count("*").alias("catalog_events"),
        F.count_if(is_upcoming(as_of)).alias("upcoming"),
        F.count_if(F.col("fecha_iso").isNull()).alias("undated"),
    )
    usage_stats = (
        filter_requests(log)
        .filter(F.col("fuente_resuelta").isNotNull())
        .groupBy(F.col("fuente_resuelta").alias("fuente"))
        .agg(
            F.count("*").alias("answers"),
            F.sum("eventos_devueltos").alias("events_shown"),
        )
    )
    scorecard = fetch_stats.join(catalog_stats, "fuente", "full").join(
        usage_stats, "fuente", "full"
    )
    return scorecard.fillna(
        0, [name for name, dtype in scorecard.dtypes if dtype == "bigint"]
    )


def extraction_grounding_audit(fetches: DataFrame, outputs: DataFrame) -> DataFrame:
    """Count extracted links that do and do not occur in the fetched page, per run and source."""

    def is_grounded(link: Column) -> Column:
        escaped = F.replace(link, F.lit("&"), F.lit("&amp;"))
        return F.col("body").contains(link) | F.col("body").contains(escaped)

    pages = (
        fetches.filter(is_page())
        .join(get_latest_responses(outputs), "fetch_id")
        .withColumn("raw_links", or_empty(response_events("response")["link"]))
        .withColumn("links", F.array_compact(F.transform("raw_links", trim_to_null)))
    )
    event_count = F.sum(F.size("raw_links"))
    link_count = F.sum(F.size("links"))
    grounded_count = F.sum(F.size(F.filter("links", is_grounded)))
    return (
        pages.groupBy("run_id", source_name().alias("fuente"))
        .agg(
            event_count.alias("extracted"),
            (event_count - link_count).alias("without_link"),
            grounded_count.alias("grounded"),
            (link_count - grounded_count).alias("invented"),
            F.try_divide(link_count - grounded_count, link_count).alias(
                "invented_rate"
            ),
        )
        .filter(F.col("extracted") > 0)
    )
