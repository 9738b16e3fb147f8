"""Test that Python worker memory stays bounded regardless of how much text a task reads."""

from __future__ import annotations

import mmap
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from agendario.llm.batches import MAX_SLICE_BYTES, WorkerSingleton, map_slices
from tests.support import collect_tuples

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def received(spark):
    """Return a helper that reports (length, Arrow buffer bytes) per text within a single task."""
    spark.conf.unset(MAX_BATCH_BYTES_KEY)

    def measure_slice(texts: pa.Array) -> pa.Array:
        buffer_bytes = texts.get_total_buffer_size()
        return pa.array(
            [{"length": len(text), "held": buffer_bytes} for text in texts.to_pylist()]
        )

    def run(lengths: list[int]) -> list[tuple]:
        df = spark.range(0, 1, 1, 1).select(F.explode(F.lit(lengths)).alias("n"))
        stats_col = map_slices(
            F.repeat(F.lit("x"), F.col("n")), measure_slice, "length long, held long"
        )
        return collect_tuples(
            df.select(stats_col.alias("seen")), "seen.length", "seen.held"
        )

    return run


def get_rss_bytes() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_worker_buffer_stays_within_slice_limit(received):
    lengths, buffer_sizes = zip(*received([100_000] * 200))
    assert lengths == (100_000,) * 200
    assert max(buffer_sizes) <= MAX_SLICE_BYTES


def test_text_exceeding_slice_limit_is_not_split(received):
    lengths = [0, 7, 3 * MAX_SLICE_BYTES]
    assert sorted(length for length, _ in received(lengths)) == lengths


def test_preserves_session_batch_limit(spark, received, settings_for_test):
    settings_for_test({MAX_BATCH_BYTES_KEY: "8m"})
    received([7])
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "8m"


def test_worker_singleton_releases_freed_memory_after_init(spark):
    singleton = WorkerSingleton(
        spark, lambda n: [b"%d" % i * 1000 for i in range(n)][::100], 40_001
    )
    rss_before = get_rss_bytes()
    assert len(singleton.get()) == 401
    assert get_rss_bytes() - rss_before < 40 << 20
