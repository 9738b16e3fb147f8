"""Append-only Parquet logs, partitioned by day and deduplicated by key."""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendario.functions.times import utc_day
from agendario.operators.keyed import first_per_key, anti_join
from agendario.session import materialize
from agendario.sources import files
from agendario.sources.schemas import ERRORS_LOG, QUERIES_LOG, Table
from agendario.sources.tables import read_table, stream_files, stream_table

# Deduplication key: rows that match on these columns are the same interaction, regardless of id.
INTERACTION_KEY = ("chat_id", "ts", "mensaje_raw")

# The origin partition where a shared log stores historical rows copied from the input directory.
HISTORICAL_ORIGIN = "existing"

# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class DailyPartitionedLog:
    """An append-only log for ``table`` under an output directory.

    Rows are partitioned by the UTC date (``dia``) of the table's time column, so late rows land
    in their event-date partition. Appends skip existing keys, so a failed one is safe to retry.

    A log supports one writer at a time. A shared table has one log per ``origin`` so that its
    producers can run concurrently; if no origin is given, reads cover all origins.
    """

    spark: SparkSession
    folder: str
    table: Table
    origin: str | None = None

    @property
    def path(self) -> str:
        """The log's base path."""
        root = f"{self.folder}/{self.table.name}"
        return f"{root}/origin={self.origin}" if self.origin else root

    def is_empty(self) -> bool:
        """Return whether the log has no date partitions yet."""
        return not self._days()

    def read(self) -> DataFrame:
        """Read the currently stored rows, including the ``dia`` partition column."""
        return self._read([self.path] if files.exists(self.spark, self.path) else [])

    def read_days_of(self, df: DataFrame, margin_days: int = 0) -> DataFrame:
        """Read partitions within ``margin_days`` of the dates in ``df``, listing no other files."""
        date_cols = [
            F.date_add("day", offset) for offset in range(-margin_days, margin_days + 1)
        ]
        days = df.select(utc_day(self.table.time_column).alias("day")).distinct()
        date_rows = days.select(
            F.explode(F.array(*date_cols).cast("array<string>"))
        ).collect()
        partitions = {f"dia={day or _NULL_PARTITION}" for (day,) in date_rows}
        return self._read(
            [f"{self.path}/{name}" for name in self._days() if name in partitions]
        )

    def read_from(self, day: date) -> DataFrame:
        """Read partitions on or after ``day``, without listing files in earlier partitions."""
        return self._read(
            [f"{self.path}/{name}" for name in self._days() if name >= f"dia={day}"]
        )

    def unseen(self, df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
        """Return rows whose key is not already stored in the date partitions covered by ``df``."""
        if self.is_empty():
            return df
        df = materialize(df)
        return anti_join(df, self.read_days_of(df), key or self.table.key)

    def append(self, df: DataFrame, key: Sequence[str] | None = None) -> None:
        """Append rows with new keys. ``df`` must already be deduplicated by key."""
        self.append_all(self.unseen(self.table.conform(df), key))

    def append_all(self, df: DataFrame) -> None:
        """Append rows without deduplication, for logs that tolerate duplicates."""
        if self._spans_origins():
            raise ValueError(f"An append to {self.table.name} must name its origin.")
        # A killed job leaves completed task files in its attempt's temporary directory.
        # A unique attempt id prevents this write from committing those stale files with its own.
        attempt_id = 1 + secrets.randbelow(2**31 - 1)
        (
            self.table.conform(df)
            .withColumn("dia", utc_day(self.table.time_column))
            .hint("rebalance", "dia")
            .write.option("mapreduce.job.application.attempt.id", attempt_id)
            .partitionBy("dia")
            .parquet(self.path, mode="append")
        )

    def _days(self) -> list[str]:
        return [
            name
            for name in files.list_dir(self.spark, self.path)
            if name.startswith("dia=")
        ]

    def _read(self, paths: list[str]) -> DataFrame:
        partition_ddl = (
            "origin string, dia date" if self._spans_origins() else "dia date"
        )
        log_table = replace(self.table, ddl=f"{self.table.ddl}, {partition_ddl}")
        if not paths:
            return log_table.empty(self.spark)
        return (
            self.spark.read.schema(log_table.ddl)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def _spans_origins(self) -> bool:
        return self.table.shared and not self.origin


def read_full_log(
    spark: SparkSession, input_dir: str, output_dir: str, table: Table
) -> DataFrame:
    """Read a log's historical rows from the input directory, plus new rows appended by jobs."""
    historical = read_table(spark, input_dir, table)
    appended = table.conform(DailyPartitionedLog(spark, output_dir, table).read())
    if appended.isEmpty():
        return historical
    return historical.unionByName(
        materialize(anti_join(appended, historical, table.key))
    )


def stream_full_log(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    table: Table,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream historical and appended rows; the streaming counterpart of ``read_full_log``."""
    root = DailyPartitionedLog(spark, output_dir, table).path
    glob = f"{root}/origin=*/dia=*" if table.shared else f"{root}/dia=*"
    is_copy = F.col("_metadata.file_path").contains(
        f"/{table.name}/origin={HISTORICAL_ORIGIN}/"
    )
    appended = stream_files(spark, glob, table, max_files_per_batch).filter(~is_copy)
    historical = stream_table(spark, input_dir, table, max_files_per_batch)
    return historical.unionByName(appended.select(*table.columns))


def append_query_log(interactions: DataFrame, output_dir: str) -> DataFrame:
    """Append interactions to the query log, deduplicating them even if their ids differ.

    Among duplicates within a batch, the row with the lowest id is kept. Returns the stored log.
    """
    log = DailyPartitionedLog(interactions.sparkSession, output_dir, QUERIES_LOG)
    log.append(
        first_per_key(interactions, INTERACTION_KEY, ["id"]), key=INTERACTION_KEY
    )
    return log.read()


def append_error_log(errors: DataFrame, output_dir: str, origin: str) -> None:
    """Append a producer's errors to the error log, skipping those already logged."""
    DailyPartitionedLog(errors.sparkSession, output_dir, ERRORS_LOG, origin).append(
        errors
    )


def quarantine(
    rejects: DataFrame, output_dir: str, name: str, key: Sequence[str], time_column: str
) -> None:
    """Append rejected rows, with all their columns, to the ``quarantine/NAME`` log."""
    ddl = ", ".join(f"{column} {dtype}" for column, dtype in rejects.dtypes)
    table = Table(f"quarantine/{name}", ddl, tuple(key), time_column)
    DailyPartitionedLog(rejects.sparkSession, output_dir, table).append(rejects)
