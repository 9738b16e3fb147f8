"""Extraction result tables and the dead-letter queue for pages that failed extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendario.operators.keyed import anti_join
from agendario.sources.logs import DailyPartitionedLog
from agendario.sources.schemas import Table
from agendario.sources.snapshots import SnapshotStore

# One row per extractor run on a page. ``calls`` is the page's cumulative call count across runs,
# and ``reason`` is null if the response was accepted.
EXTRACTIONS = Table(
    "extractions",
    "fetch_id bigint, fetched_at timestamp, calls int, output_id bigint, response string, "
    "error string, reason string, n_events bigint",
    key=("fetch_id", "calls"),
    time_column="fetched_at",
)

# Dead-lettered pages for which the hosted extractor later returned a valid response.
RECOVERIES = Table(
    "recovered_pages",
    "fetch_id bigint, failed_at timestamp, failures bigint, recovered_by bigint, n_events bigint",
    key=("fetch_id",),
    time_column="failed_at",
)

DEAD_LETTERS = Table(
    "dead_letters",
    "fetch_id bigint, failed_at timestamp, failures bigint, reason string, response string",
    key=("fetch_id",),
)


def read_accepted_extractions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the accepted extractor responses, at most one per page."""
    return (
        DailyPartitionedLog(spark, output_dir, EXTRACTIONS)
        .read()
        .filter(F.col("reason").isNull())
    )


class DeadLetterQueue:
    """Tracks the pages in an output directory that have unresolved extraction failures."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark, self._output_dir = spark, output_dir
        self._versions = SnapshotStore(spark, f"{output_dir}/{DEAD_LETTERS.name}")

    def read(self) -> DataFrame:
        """Read the latest published snapshot, or an empty table if there is none."""
        latest = self._versions.latest()
        return (
            latest.read(DEAD_LETTERS.name)
            if latest
            else DEAD_LETTERS.empty(self._spark)
        )

    def update(self, dead_letters: DataFrame) -> DataFrame:
        """Upsert dead letters, drop extracted or recovered pages, and publish a new snapshot."""
        unchanged = anti_join(self.read(), dead_letters, ["fetch_id"])
        resolved = read_accepted_extractions(self._spark, self._output_dir).unionByName(
            DailyPartitionedLog(self._spark, self._output_dir, RECOVERIES).read(),
            allowMissingColumns=True,
        )
        merged = DEAD_LETTERS.conform(dead_letters).unionByName(unchanged)
        return self._versions.publish(
            DEAD_LETTERS.name, anti_join(merged, resolved, ["fetch_id"])
        )
