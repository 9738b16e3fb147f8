"""Cleaning, date parsing, validation and deduplication of scraped events."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agendario.functions.columns import all_matching_labels, first_matching_label
from agendario.functions.dates import parse_event_time
from agendario.functions.numbers import indicator
from agendario.functions.text import has_text, trim_to_null
from agendario.operators.event_json import EVENT_FIELDS
from agendario.operators.keyed import first_per_key
from agendario.operators.timeline import Timeline
from agendario.session import materialize

TEXT_COLUMNS = ("fuente", "fuente_tipo", *EVENT_FIELDS)
REQUIRED_COLUMNS = ("titulo", "categoria", "link", "fuente")
MAX_LENGTHS = {"titulo": 200, "ubicacion": 200, "descripcion": 500}

# A change in any of these columns creates a new version of a listing.
VERSIONED_COLUMNS = ("titulo", "fecha_original", "ubicacion", "descripcion")


def standardize_events(
    events: DataFrame, max_lengths: Mapping[str, int] = MAX_LENGTHS
) -> DataFrame:
    """Trim text columns, convert blanks to null and truncate values to ``max_lengths``.

    ``was_cut`` flags rows with a truncated value.
    """
    exceeds_limit = [F.length(name) > limit for name, limit in max_lengths.items()]
    return (
        events.withColumns({name: trim_to_null(name) for name in TEXT_COLUMNS})
        .withColumn("was_cut", F.array_max(F.array(F.lit(False), *exceeds_limit)))
        .withColumns(
            {name: F.substring(name, 1, limit) for name, limit in max_lengths.items()}
        )
    )


def parse_event_dates(events: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Parse ``fecha_original`` into ``fecha_iso``, using ``fetched_at`` as the reference time."""
    return events.withColumn(
        "fecha_iso", parse_event_time("fecha_original", "fetched_at", time_zone)
    )


def validate_events(events: DataFrame, now: Column) -> DataFrame:
    """Add a ``valid`` flag and the first rejection ``reason``. A missing date is allowed."""
    rejection_rules = {f"missing_{name}": ~has_text(name) for name in REQUIRED_COLUMNS}
    reason = first_matching_label(rejection_rules | {"past": F.col("fecha_iso") < now})
    return events.withColumn("reason", reason).withColumn(
        "valid", F.col("reason").isNull()
    )


def prepare_events(events: DataFrame, now: Column, time_zone: str = "UTC") -> DataFrame:
    """Standardize raw events, parse their dates and validate them."""
    return validate_events(
        parse_event_dates(standardize_events(events), time_zone), now
    )


def latest_per_link(events: DataFrame, ties: Sequence[str] = ("item_id",)) -> DataFrame:
    """Return the most recently fetched row per link, breaking ties by ``ties`` ascending."""
    return first_per_key(events, ["link"], [F.desc("fetched_at"), *ties])


def dedup_events(events: DataFrame, keys: Sequence[str] = ("link",)) -> DataFrame:
    """Deduplicate on each of ``keys`` independently, keeping the latest row per trimmed value.

    Rows with a blank key are excluded for that key. ``copies`` counts the distinct rows per
    value, so exact duplicates count once.
    """
    key_structs = [
        F.struct(F.lit(key).alias("key_name"), trim_to_null(key).alias("key_value"))
        for key in keys
    ]
    newest_first = F.struct(-F.unix_micros("fetched_at"), "item_id")
    return (
        events.distinct()
        .select("*", F.inline(F.array(*key_structs)))
        .filter(F.col("key_value").isNotNull())
        .groupBy("key_name", "key_value")
        .agg(
            F.min_by(F.struct(*events.columns), newest_first).alias("survivor"),
            F.count("*").alias("copies"),
        )
        .select("key_name", "key_value", "survivor.*", "copies")
    )


def listing_change_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per link, with validity intervals and changed columns."""
    snapshots = materialize(
        standardize_events(events)
        .filter(F.col("link").isNotNull())
        .select("link", "fetched_at", "item_id", *VERSIONED_COLUMNS)
        .distinct()
    )
    previous_row = F.get("previous", 0)
    changed_columns = all_matching_labels(
        {
            name: previous_row.isNotNull() & ~previous_row[name].eqNullSafe(F.col(name))
            for name in VERSIONED_COLUMNS
        }
    )
    is_new_version = previous_row.isNull() | (F.size(changed_columns) > 0)
    new_values = F.struct(*VERSIONED_COLUMNS, changed_columns.alias("changed"))
    versioned = (
        Timeline.of(snapshots, ["link"], ["fetched_at", "item_id"])
        .with_previous("previous", VERSIONED_COLUMNS)
        .with_running_sums(own_version=indicator(is_new_version))
        .rows.withColumn("start", F.when(is_new_version, new_values))
    )

    # A row that opens a version also closes the previous one, so explode it into both groups.
    row_version = F.col("own_version")
    closes_previous = F.col("start").isNotNull() & (row_version > 1)
    versions = F.when(closes_previous, F.array(row_version - 1, row_version)).otherwise(
        F.array(row_version)
    )
    in_version = F.col("version") == row_version
    return (
        versioned.withColumn("version", F.explode(versions))
        .groupBy("link", "version")
        .agg(
            F.max(F.when(in_version, F.col("start"))).alias("start"),
            F.min("fetched_at").alias("valid_from"),
            F.max(F.when(~in_version, F.col("fetched_at"))).alias("valid_to"),
            F.count_if(in_version).alias("sightings"),
        )
        .select(
            "link",
            "version",
            *[f"start.{name}" for name in VERSIONED_COLUMNS],
            "valid_from",
            "valid_to",
            "sightings",
            "start.changed",
        )
    )
