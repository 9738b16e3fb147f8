"""Upsert, purge and query operations for the event catalog."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agendario.functions.columns import (
    ColumnOrName,
    first_matching_label,
    deterministic_uuid,
)
from agendario.functions.numbers import floor_div
from agendario.functions.times import instant
from agendario.operators.timeline import Timeline
from agendario.sources.schemas import EVENTOS

# A new observation of an event overwrites the updated columns (even with null), but never the
# insert-only columns.
UPDATED_COLUMNS = (
    "titulo",
    "fecha_original",
    "fecha_iso",
    "ubicacion",
    "descripcion",
    "scraped_at",
)
INSERT_ONLY_COLUMNS = ("id", "categoria", "fuente", "fuente_tipo")

# Track which observations supplied the updated and insert-only columns, so that late-arriving
# data cannot revert newer updates.
RANK_COLUMNS = ("latest_sighting", "first_sighting")
_RANK_TYPE = "struct<fetched_at: timestamp, tie: bigint>"

# Columns and row limit for an assistant search, and the number of events per reply.
SEARCH_COLUMNS = ("titulo", "fecha_original", "ubicacion", "link", "descripcion")
SEARCH_LIMIT = 10
PAGE_SIZE = 8


def as_catalog_rows(
    events: DataFrame, scraped_at: Column, key: str = "link"
) -> DataFrame:
    """Add the ``id`` and ``scraped_at`` columns needed to insert events into the catalog."""
    return events.withColumns(
        {"id": deterministic_uuid(EVENTOS.name, key), "scraped_at": scraped_at}
    )


def with_ranks(catalog: DataFrame) -> DataFrame:
    """Select the catalog and rank columns, filling missing rank columns with null."""
    missing_ranks = {
        name: F.lit(None).cast(_RANK_TYPE)
        for name in set(RANK_COLUMNS) - set(catalog.columns)
    }
    return catalog.withColumns(missing_ranks).select(*EVENTOS.columns, *RANK_COLUMNS)


def upsert_events(
    catalog: DataFrame, batch: DataFrame, as_of: datetime, key: str = "link"
) -> DataFrame:
    """Upsert a batch with one row per ``key`` into the catalog, and add each row's ``action``.

    Rank columns are maintained if present. Updates use a left join and inserts use an anti join
    on the keys only, so a small batch is broadcast and the wide catalog is not shuffled.
    """
    columns = _stored_columns(catalog)
    incoming = _prepare_batch(batch, instant(as_of), columns, key)
    is_updated = F.col("new").isNotNull()
    updates = {
        name: F.when(is_updated, F.col("new")[name]).otherwise(F.col(name))
        for name in UPDATED_COLUMNS
    }
    if "latest_sighting" in columns:
        updates["latest_sighting"] = F.greatest(
            "latest_sighting", "new.latest_sighting"
        )
    existing = (
        catalog.join(incoming.select(key, F.struct(*updates).alias("new")), key, "left")
        .withColumns(updates)
        .select(
            *columns,
            F.when(is_updated, "updated").otherwise("untouched").alias("action"),
        )
    )
    inserted = incoming.join(catalog.select(key), key, "left_anti")
    return existing.unionByName(inserted.withColumn("action", F.lit("inserted")))


def rank_observations(observations: DataFrame) -> DataFrame:
    """Convert dated observations to catalog rows, ranked to pick each link's latest and first."""
    return as_catalog_rows(observations, F.col("fetched_at")).select(
        *EVENTOS.columns,
        F.struct("fetched_at", F.bitwise_not("item_id").alias("tie")).alias(
            "latest_sighting"
        ),
        F.struct("fetched_at", F.col("item_id").alias("tie")).alias("first_sighting"),
    )


def merge_observations(catalog: DataFrame, observations: DataFrame) -> DataFrame:
    """Upsert ranked observations into the catalog. The merge is idempotent and order-independent.

    Updated columns come from a link's latest observation. Insert-only columns come from the
    catalog, falling back to the first observation. The result includes the rank columns, so it
    can be used as either input of another merge.
    """
    # Rows not created from an observation have null ranks, which sort first inside a struct.
    return (
        catalog.unionByName(observations, allowMissingColumns=True)
        .groupBy("link")
        .agg(
            F.max(F.struct("latest_sighting", *UPDATED_COLUMNS)).alias("updated"),
            F.min(F.struct("first_sighting", *INSERT_ONLY_COLUMNS)).alias("kept"),
        )
        .select("link", "updated.*", "kept.*")
        .select(*observations.columns)
    )


def purge_past_events(catalog: DataFrame, as_of: datetime) -> DataFrame:
    """Remove events dated before ``as_of``. Undated events are retained."""
    return catalog.filter(is_retained(as_of))


def is_retained(as_of: datetime) -> Column:
    """Return whether an event is undated or upcoming. The result is never null."""
    return F.col("fecha_iso").isNull() | is_upcoming(as_of)


def replay_runs(
    catalog: DataFrame, batches: DataFrame, run_times: Sequence[datetime]
) -> DataFrame:
    """Replay a sequence of upserts and purges with a single shuffle instead of one per run.

    ``batches`` has at most one row per ``link`` and ``step``; step ``n`` is upserted and then
    purged at ``run_times[n - 1]``. Returns every version of each event, with its ``step`` (0 for
    the initial catalog), the ``action`` that produced it, the step that purged it (``purged_in``)
    and whether it is current after the last run (``is_current``).
    """
    scraped_at = F.element_at(F.array(*map(instant, run_times)), F.col("step"))
    columns = _stored_columns(catalog)
    incoming = _prepare_batch(batches, scraped_at, [*columns, "step"])
    versions = catalog.withColumn("step", F.lit(0)).unionByName(incoming)

    link_window = Window.partitionBy("link").orderBy("step")
    if "latest_sighting" in columns:
        versions = versions.withColumn(
            "latest_sighting", F.max("latest_sighting").over(link_window)
        )
    purge_steps = [
        F.when((F.col("step") <= step) & (F.col("fecha_iso") < instant(run_time)), step)
        for step, run_time in enumerate(run_times, start=1)
    ]
    expiry_step = F.coalesce(*purge_steps)
    sentinel_step = len(run_times) + 1
    action = first_matching_label(
        {
            "untouched": F.col("step") == 0,
            "updated": F.lag("survives").over(link_window),
        },
        "inserted",
    )
    insert_values = F.when(F.col("action") != "updated", F.struct(*INSERT_ONLY_COLUMNS))
    return (
        versions.withColumn(
            "replaced_in", F.lead("step", default=sentinel_step).over(link_window)
        )
        .withColumn(
            "purged_in", F.when(expiry_step < F.col("replaced_in"), expiry_step)
        )
        .withColumn("survives", F.col("purged_in").isNull())
        .withColumn("action", action)
        .withColumn("kept", F.last(insert_values, ignorenulls=True).over(link_window))
        .withColumns({name: F.col("kept")[name] for name in INSERT_ONLY_COLUMNS})
        .withColumn(
            "is_current", F.col("survives") & (F.col("replaced_in") == sentinel_step)
        )
        .select(*columns, "step", "action", "purged_in", "is_current")
    )


def is_upcoming(as_of: datetime) -> Column:
    """Return whether an event is dated at or after ``as_of``."""
    return F.col("fecha_iso") >= instant(as_of)


def eventos_futuros(catalog: DataFrame, as_of: datetime) -> DataFrame:
    """Return the public view of upcoming events, earliest first."""
    return (
        catalog.filter(is_upcoming(as_of))
        .drop("scraped_at", "fuente_tipo")
        .orderBy("fecha_iso", "link")
    )


def search_events(
    catalog: DataFrame,
    category: str,
    since: datetime,
    columns: Sequence[str] = SEARCH_COLUMNS,
    order_by: Sequence[ColumnOrName] = ("fecha_iso",),
    limit: int = SEARCH_LIMIT,
) -> DataFrame:
    """Return a category's first ``limit`` events at or after ``since``, breaking ties by link."""
    return (
        catalog.filter((F.col("categoria") == category) & is_upcoming(since))
        .orderBy(*order_by, "link")
        .limit(limit)
        .select(*columns)
    )


def paginate_results(
    events: DataFrame, keys: Sequence[str] = ("categoria",), page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate each key's events by date, adding ``page``, ``slot`` and ``remaining``."""
    numbered = (
        Timeline.of(events, keys, ["fecha_iso", "link"])
        .with_running_sums(_from_start=F.lit(1))
        .reversed()
        .with_running_sums(_from_end=F.lit(1))
        .rows
    )
    rows_before = F.col("_from_start") - 1
    rows_after = F.col("_from_end") - 1
    slot = rows_before % page_size + 1
    return numbered.select(
        *events.columns,
        (floor_div(rows_before, page_size) + 1).alias("page"),
        slot.cast("int").alias("slot"),
        F.greatest(rows_after - (page_size - slot), F.lit(0)).alias("remaining"),
    )


def _stored_columns(catalog: DataFrame) -> list[str]:
    return [
        *EVENTOS.columns,
        *(name for name in RANK_COLUMNS if name in catalog.columns),
    ]


def _prepare_batch(
    batch: DataFrame, scraped_at: Column, columns: Sequence[str], key: str = "link"
) -> DataFrame:
    """Convert a batch to catalog rows.

    Batch rows take precedence over streamed observations fetched at the same time or earlier.
    """
    df = as_catalog_rows(batch, scraped_at, key)
    if "latest_sighting" in columns:
        latest_rank = F.struct("fetched_at", F.lit(2**63 - 1).alias("tie"))
        df = df.withColumns(
            dict(zip(RANK_COLUMNS, [latest_rank, F.lit(None).cast(_RANK_TYPE)]))
        )
    return df.select(*columns)
