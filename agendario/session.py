"""Spark session setup, shared scratch storage and execution helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from agendario.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scoped_temp_dir: ContextVar[str | None] = ContextVar("block_folder", default=None)


def build_session(
    app_name: str = "agendario",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``SPARK_CONFIG`` affects performance under skew, not results."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SPARK_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster has to name one,
    because files on one machine's disk are lost with that machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="agendario-")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared directory, where it survives executor loss.

    Downstream plans get accurate size statistics and column pruning. ``checkpoint()`` would keep
    the old size estimate, which compounds with every join in a loop. The table is deleted when
    the enclosing ``temporary_tables`` context or the application exits.
    """
    spark = rows.sparkSession
    temp_dir = _scoped_temp_dir.get()
    path = (
        f"{temp_dir}/{uuid.uuid4().hex}"
        if temp_dir
        else new_scratch_path(spark, "table")
    )
    rows.write.parquet(path)
    if not temp_dir:
        files.delete_dir_on_exit(spark, path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Scope materialized tables to a block, such as a micro-batch, and delete them on exit."""
    temp_dir = new_scratch_path(spark, "tables")
    token = _scoped_temp_dir.set(temp_dir)
    try:
        yield
    finally:
        _scoped_temp_dir.reset(token)
        files.delete_dir(spark, temp_dir)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions run to completion even if one fails; the first exception is then re-raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
