"""Batch and streaming readers for an input directory with each table at ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agendario.sources.schemas import Table


def read_table(spark: SparkSession, input_dir: str, table: Table) -> DataFrame:
    """Read a table from a Parquet file or directory using its declared schema."""
    return spark.read.schema(table.ddl).parquet(f"{input_dir}/{table.name}.parquet")


def read_tables(spark: SparkSession, input_dir: str, *tables: Table) -> list[DataFrame]:
    """Read multiple tables from the same directory."""
    return [read_table(spark, input_dir, table) for table in tables]


def stream_table(
    spark: SparkSession,
    input_dir: str,
    table: Table,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a stream, picking up new files as they arrive."""
    # The braces make the path a glob, which lets the file source also accept a single file.
    return stream_files(
        spark, f"{input_dir}/{{{table.name}.parquet}}", table, max_files_per_batch
    )


def stream_files(
    spark: SparkSession, glob: str, table: Table, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream files matching ``glob`` regardless of age. The stream can start before any exist."""
    reader = spark.readStream.schema(table.ddl).option("maxFileAge", "36500d")
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(glob)
