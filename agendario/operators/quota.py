"""Sliding-window rate limiting: admit at most ``limit`` rows per key in any ``window``.

The alert cooldown allows one row per hour, and the chat rate limit allows twenty. Rejected rows
do not count toward the limit, so each decision depends on earlier decisions, which a SQL window
function cannot express. Admissions are found by a sequential scan of each key's sorted timestamps
that skips from one admission to the next. All other rows are then evaluated in parallel against
that small set.

Hot keys are pruned before the scan. Their rows are counted per short time bucket, and two scans
over the counts, one lenient and one strict, give lower and upper bounds for each true admission.
Rows outside those bounds are always rejected, so pruning them does not change any decision.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agendario.functions.columns import or_empty
from agendario.functions.numbers import floor_div
from agendario.functions.times import time_bucket, to_micros
from agendario.operators.keyed import lookup, top_per_key, semi_join, anti_join
from agendario.session import materialize

# Keys with more rows than this session setting are pruned. Each row takes 16 bytes in a scan.
MAX_SCAN_ROWS_SETTING = "spark.agendario.maxWalkRows"
MAX_SCAN_ROWS = 1_000_000

# Buckets per window in successive pruning passes: 1 s, 10 ms and 0.1 ms for a one-hour window.
BUCKETS_PER_WINDOW = (3_600, 360_000, 36_000_000)


@dataclass(frozen=True)
class RateLimiter:
    """Admits up to ``limit`` rows per ``key`` in any ``window``, ordered by ``ts``, ``row_id``."""

    key: str
    row_id: str
    limit: int
    window: timedelta
    ts: str = "ts"

    def __post_init__(self) -> None:
        if self.limit < 1 or self.window <= timedelta(0):
            raise ValueError("A quota needs a positive limit and a positive window.")

    def admitted(self, df: DataFrame) -> DataFrame:
        """Return only the admitted rows."""
        admitted_ids = self._admissions(df).select(F.col("id").alias(self.row_id))
        return df.join(admitted_ids, self.row_id, "left_semi")

    def decide(self, df: DataFrame) -> DataFrame:
        """Add ``used``, ``admitted`` and ``retry_at`` to every row.

        ``used`` counts the key's earlier admissions that are less than one window old. For a
        rejected row, ``retry_at`` is when the oldest of them expires.
        """
        window_us = to_micros(self.window)
        period = floor_div(F.col("at"), window_us)
        admissions_by_period = (
            self._admissions(df)
            .withColumn("_period", F.explode(F.array(period, period + 1)))
            .groupBy(F.col("key").alias(self.key), "_period")
            .agg(F.collect_list(F.struct("at", "id")).alias("_nearby"))
        )
        ts_us = F.unix_micros(self.ts)
        current_row = F.struct(ts_us.alias("at"), F.col(self.row_id).alias("id"))
        active_admissions = F.filter(
            or_empty("_nearby"),
            lambda x: (x["at"] > ts_us - window_us) & (x < current_row),
        )
        bucketed_df = df.withColumn("_period", time_bucket(self.ts, self.window))
        used = F.size("_counted")
        expires_at = F.timestamp_micros(F.array_min("_counted.at") + window_us)
        return (
            lookup(bucketed_df, admissions_by_period, [self.key, "_period"])
            .withColumn("_counted", active_admissions)
            .select(
                *df.columns,
                used.alias("used"),
                (used < self.limit).alias("admitted"),
                F.when(used >= self.limit, expires_at).alias("retry_at"),
            )
        )

    def _admissions(self, df: DataFrame) -> DataFrame:
        """Return the ``key``, ``at`` (microseconds) and ``id`` of each admitted row."""
        limit = self.limit
        window_us = to_micros(self.window)
        candidates = df.select(
            F.col(self.key).alias("key"),
            F.unix_micros(self.ts).alias("at"),
            F.col(self.row_id).alias("id"),
        )
        pruned_df = self._thin(candidates, BUCKETS_PER_WINDOW)
        return _scan_by_key(
            pruned_df, window_us, lambda: _AdmissionScanner(limit, window_us).choose
        )

    def _thin(self, candidates: DataFrame, resolutions: Sequence[int]) -> DataFrame:
        """Prune hot-key rows that cannot be admitted."""
        max_rows = int(
            candidates.sparkSession.conf.get(MAX_SCAN_ROWS_SETTING, str(MAX_SCAN_ROWS))
        )
        hot_keys = candidates.groupBy("key").count().filter(F.col("count") > max_rows)
        if hot_keys.isEmpty():
            return candidates
        hot_keys = materialize(hot_keys)
        cold_df = anti_join(candidates, hot_keys, ["key"])
        hot_df = semi_join(candidates, hot_keys, ["key"])
        limit = self.limit
        window_us = to_micros(self.window)
        if not resolutions:
            top_per_timestamp = top_per_key(hot_df, ["key", "at"], ["id"], limit, "tie")
            return cold_df.unionByName(top_per_timestamp.drop("tie"))

        width = max(window_us // resolutions[0], 1)
        hot_df = hot_df.withColumn("cell", floor_div(F.col("at"), width) * width)
        copies = F.array_repeat("cell", F.least("count", F.lit(limit)).cast("int"))
        buckets = (
            hot_df.groupBy("key", "cell")
            .count()
            .select("key", F.explode(copies).alias("at"))
        )
        eligible = _scan_by_key(
            buckets,
            window_us,
            lambda: _CandidateBucketScanner(limit, window_us, width).choose,
        )
        pruned_df = semi_join(
            hot_df, eligible.withColumnRenamed("at", "cell"), ["key", "cell"]
        )
        return cold_df.unionByName(
            self._thin(materialize(pruned_df.drop("cell")), resolutions[1:])
        )


class _AdmissionScanner:
    """Applies the rate limit to one key's sorted timestamps, received in consecutive chunks."""

    def __init__(self, limit: int, window_us: int) -> None:
        self.recent: deque[int] = deque(maxlen=limit)
        self.window = window_us

    def choose(self, timestamps: Sequence[int]) -> list[int]:
        """Return the indices of the admitted rows in the next chunk."""
        admitted, index = [], 0
        while True:
            if len(self.recent) == self.recent.maxlen:
                index = bisect_left(timestamps, self.recent[0] + self.window, index)
            if index == len(timestamps):
                return admitted
            self.recent.append(timestamps[index])
            admitted.append(index)
            index += 1


class _CandidateBucketScanner:
    """Finds the buckets that may contain an admission, given timestamps floored to their bucket.

    ``cell`` is the bucket width in microseconds. The n-th true admission occurs no earlier than
    the n-th under a window rounded down to whole buckets, and no later than the n-th under a
    window that is one bucket longer.
    """

    def __init__(self, limit: int, window_us: int, cell: int) -> None:
        self.lenient = _AdmissionScanner(limit, window_us - window_us % cell)
        self.strict = _AdmissionScanner(limit, window_us + cell)
        self.open_brackets = 0

    def choose(self, timestamps: Sequence[int]) -> list[int]:
        """Return the indices in the next chunk that fall within the bounds of an admission."""
        buckets = np.asarray(timestamps)
        starts = buckets[self.lenient.choose(timestamps)]
        ends = buckets[self.strict.choose(timestamps)]
        num_started = self.open_brackets + np.searchsorted(
            starts, buckets, side="right"
        )
        self.open_brackets += len(starts) - len(ends)
        return np.flatnonzero(
            num_started > np.searchsorted(ends, buckets, side="left")
        ).tolist()


def _scan_by_key(
    df: DataFrame,
    window_us: int,
    make_selector: Callable[[], Callable[[Sequence[int]], list[int]]],
) -> DataFrame:
    """Scan each key in time order and keep the rows (``key``, ``at``, ...) a selector picks.

    Rows are sorted and collected in parallel into one chunk per key and window. Each task streams
    through the chunks of its keys and creates a new selector for each key and after each empty
    window.
    """
    entry = F.struct(*[name for name in df.columns if name != "key"])
    previous_period: Column = F.lag("period").over(
        Window.partitionBy("key").orderBy("period")
    )
    chunks = (
        df.groupBy("key", floor_div(F.col("at"), window_us).alias("period"))
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .withColumn("continues", previous_period.eqNullSafe(F.col("period") - 1))
        .sortWithinPartitions("key", "period")
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        selector = make_selector()
        for batch in batches:
            entries = pa.RecordBatch.from_struct_array(batch["entries"].flatten())
            timestamps = memoryview(entries["at"].to_numpy())
            sizes = batch["entries"].value_lengths().to_pylist()
            selected, start = [], 0
            for size, continues in zip(sizes, batch["continues"].to_pylist()):
                if not continues:
                    selector = make_selector()
                selected += [
                    start + index
                    for index in selector(timestamps[start : start + size])
                ]
                start += size
            indices = pa.array(selected, pa.int64())
            keys = batch["key"].take(
                pc.list_parent_indices(batch["entries"]).take(indices)
            )
            yield entries.take(indices).add_column(0, "key", keys)

    return chunks.mapInArrow(scan_partition, df.schema.toNullable())
