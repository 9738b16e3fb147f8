"""Streaming job that merges scraped events into the catalog as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendario.functions.columns import all_matching_labels
from agendario.operators.events import REQUIRED_COLUMNS, parse_event_dates
from agendario.session import run_concurrently
from agendario.sources.catalog_store import CatalogStore
from agendario.sources.logs import quarantine
from agendario.sources.schemas import SCRAPED_EVENTS
from agendario.sources.tables import stream_table
from agendario.streaming.runner import CATCH_UP, Cadence, run_stream


def follow_scraped_events(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    state_dir: str,
    cadence: Cadence = CATCH_UP,
) -> DataFrame:
    """Merge each micro-batch of scraped events into the stored catalog, and return the catalog.

    The merge is idempotent and order-independent, so late rows and replayed batches are safe.
    Rows with a null in a required column are quarantined.
    """
    store = CatalogStore(spark, input_dir, output_dir)
    violations = all_matching_labels(
        {f"null_{name}": F.col(name).isNull() for name in REQUIRED_COLUMNS}
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        valid_events = parse_event_dates(batch.dropna(subset=list(REQUIRED_COLUMNS)))
        rejects = batch.withColumn("violations", violations).filter(
            F.size("violations") > 0
        )
        run_concurrently(
            spark,
            lambda: store.add_sightings(valid_events),
            lambda: quarantine(
                rejects.distinct(),
                output_dir,
                "streamed_events",
                ["item_id"],
                "fetched_at",
            ),
        )

    events = stream_table(spark, input_dir, SCRAPED_EVENTS, cadence.max_files_per_batch)
    run_stream(events, merge_batch, state_dir, cadence)
    return store.read()
