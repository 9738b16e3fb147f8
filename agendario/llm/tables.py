"""Corpus table readers and DataFrame utilities shared by several operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agendario.operators.keyed import first_per_key
from agendario.session import materialize, new_scratch_path, temporary_tables
from agendario.sources import files

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Spark's minimum split size for a scan task. With less data per core, some cores stay idle.
MIN_SCAN_BYTES = 4 << 20

# Maximum number of ids to broadcast, at eight bytes per id.
MAX_BROADCAST_IDS = 3_000_000


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``input_dir``."""
    return spark.read.parquet(f"{input_dir}/documents.parquet").select(
        *DOCUMENT_COLUMNS
    )


def read_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``embeddings`` table from ``input_dir``."""
    return spark.read.parquet(f"{input_dir}/embeddings.parquet").select(
        "vec_id", "embedding", "label"
    )


def read_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the document labels from ``input_dir``: ``toxic`` is 1 if toxic and 0 if not."""
    return spark.read.parquet(f"{input_dir}/labels.parquet").select("doc_id", "toxic")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check if the CRC-32 of the ``doc_id`` string mod ``n_folds`` is ``fold``. False if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame that is too small for its scan to use all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        df.repartition(parallelism) if size_bytes < parallelism * MIN_SCAN_BYTES else df
    )


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(
    df: DataFrame, struct_col: Column, *field_names: str
) -> DataFrame:
    """Add fields of a struct as columns, computing the struct once."""
    temp_col = temp_column_name()
    fields = {name: F.col(temp_col)[name] for name in field_names}
    return df.withColumn(temp_col, struct_col).withColumns(fields).drop(temp_col)


def deduplicate_by_id(df: DataFrame, id_col: str, order_col: str) -> DataFrame:
    """Keep the first row per id by ascending ``order_col`` (nulls last), and all null-id rows.

    Only the ids are shuffled unless there are duplicates.
    """
    non_null_df = df.filter(F.col(id_col).isNotNull())
    if (
        non_null_df.groupBy(id_col).agg(F.count("*").alias("n")).filter("n > 1").count()
        == 0
    ):
        return df
    struct_df = non_null_df.select(
        F.col(id_col).alias("id"), F.struct("*").alias("row")
    )
    deduped_df = first_per_key(
        struct_df, ["id"], [F.col("row")[order_col].asc_nulls_last(), F.to_json("row")]
    )
    return deduped_df.select("row.*").union(df.filter(F.col(id_col).isNull()))


def broadcast_if_small(ids_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to materialized ids, unless there are over ``MAX_BROADCAST_IDS``."""
    return F.broadcast(ids_df) if ids_df.count() <= MAX_BROADCAST_IDS else ids_df


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a temporary table scope and yield a function that materializes results outside it."""
    outer_context = copy_context()
    with temporary_tables(spark):
        yield partial(outer_context.run, materialize)


def materialize_result(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn``, then drop its intermediate tables."""
    with working_tables(spark) as materialize_output:
        return materialize_output(build_fn())


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory in the shared scratch space that is deleted on application exit."""
    scratch_dir = new_scratch_path(spark, purpose)
    files.create_text_file(spark, f"{scratch_dir}/_SCRATCH", "")
    files.delete_dir_on_exit(spark, scratch_dir)
    return scratch_dir
