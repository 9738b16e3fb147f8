"""Skew-resistant ordered windows that spread hot keys across tasks.

A standard window sorts all rows of a key in one task. Here, a key with more than one task's share
of the rows is split into consecutive slices at sampled boundaries. Window functions run within
each slice, and state from earlier slices (running totals, trailing rows) is passed through a
carry-over table with one row per slice. The join to that table reuses the window's partitioning,
so no broadcast is needed. Sampling only affects how the work is split, never the results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from agendario.functions.columns import eval_once, is_true, or_empty
from agendario.functions.times import to_micros, micros_between
from agendario.operators.keyed import first_per_key, top_per_key

# Keys with fewer rows than this session setting are not worth splitting.
MIN_SLICE_SETTING = "spark.agendario.minSliceRows"
MIN_SLICE_ROWS = 50_000

# Capping the slice count limits the size of the collected sample and the per-slice tables.
MAX_SLICES = 8192
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 16

_POSITION = "_position"
_SLICE = "_slice"
_EXACT_JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted by ``order``, which must be unique within a key."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_cut: Column | None = None
    descending: bool = False

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Timeline:
        """Build a timeline from ``df``, splitting hot keys. Without keys, rows form one sequence.

        ``df`` is scanned several times, so materialize it first if it is expensive to compute.
        """
        key_hash = F.xxhash64(F.lit(0), *keys)
        positioned_df = df.withColumn(
            _POSITION, F.struct(key_hash.alias("_key"), *order)
        )
        min_rows = df.sparkSession.conf.get(MIN_SLICE_SETTING, str(MIN_SLICE_ROWS))
        boundaries = _compute_slice_boundaries(
            positioned_df, min_slice_rows=int(min_rows) if keys else 1
        )
        if not boundaries:
            return cls(df, keys, order)
        hot_key_hashes, positions = zip(*boundaries)
        is_hot_key = key_hash.isin(*set(hot_key_hashes))
        return cls(
            _assign_slices(positioned_df, keys, is_hot_key, positions),
            keys,
            order,
            is_hot_key,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self.frame.drop(_SLICE)

    @property
    def is_sliced(self) -> bool:
        """Whether any key was split into slices."""
        return self.is_cut is not None

    def reversed(self) -> Timeline:
        """Reverse the sort order, so that "previous" means "following"."""
        return replace(self, descending=not self.descending)

    def with_previous(
        self, name: str, columns: Sequence[str], count: int = 1
    ) -> Timeline:
        """Add an array of ``columns`` from up to ``count`` preceding rows, nearest last."""
        value = F.struct(*columns)
        preceding = F.collect_list(value).over(
            self._inside_slice().rowsBetween(-count, -1)
        )
        df = self.frame.withColumn(name, preceding)
        if not self.is_sliced:
            return replace(self, frame=df)

        reverse_order = self.reversed()._sorted(self.order)
        tails_df = top_per_key(
            self._cut_rows(), [_SLICE], reverse_order, count, "_from_end"
        )
        key_window = Window.partitionBy(*self.keys).orderBy(*self._sorted(self.order))
        tails_df = tails_df.withColumn(
            "_before", F.collect_list(value).over(key_window.rowsBetween(-count, -1))
        )
        carry_df = first_per_key(tails_df, [_SLICE], [F.desc("_from_end")])

        history = F.concat(or_empty("_before"), name)
        nearest = F.slice(
            history, F.greatest(F.size(history) - count + 1, F.lit(1)), count
        )
        df = df.join(carry_df.select(_SLICE, "_before"), _SLICE, "left")
        return replace(self, frame=df.withColumn(name, nearest).drop("_before"))

    def with_running_sums(self, **exprs: Column) -> Timeline:
        """Add the running sum of each expression, including the current row. Nulls count as 0."""
        exprs = {name: F.coalesce(expr, F.lit(0)) for name, expr in exprs.items()}
        return self._with_running(
            exprs, F.sum, lambda local, carry: local + F.zeroifnull(carry)
        )

    def with_running_maxima(self, **exprs: Column) -> Timeline:
        """Add the running maximum of each expression, including the current row."""
        return self._with_running(exprs, F.max, F.greatest)

    def with_sessions(
        self, name: str, row_id: str, gap: timedelta, ts: str = "ts"
    ) -> Timeline:
        """Sessionize the rows, using the first ``row_id`` of each session as its ID.

        A new session starts after a period of inactivity longer than ``gap``.
        """

        def exceeds_gap(previous_ts: Column, current_ts: str) -> Column:
            return F.abs(micros_between(previous_ts, current_ts)) > to_micros(gap)

        slice_window = self._inside_slice()
        cumulative = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        new_session_id = F.when(
            exceeds_gap(F.lag(ts).over(slice_window), ts), F.col(row_id)
        )
        df = self.frame.withColumn(name, new_session_id).withColumns(
            {
                name: F.last(name, True).over(cumulative),
                "_first": F.first(row_id).over(cumulative),
            }
        )
        id_cols = [name, "_first"]
        if self.is_sliced:
            first, last = (
                (F.max_by, F.min_by) if self.descending else (F.min_by, F.max_by)
            )
            sort_key = F.struct(*self.order)
            summary_df = (
                df.filter(self.is_cut)
                .groupBy(_SLICE, *self.keys, "_first")
                .agg(
                    first(ts, sort_key).alias("_from"),
                    last(ts, sort_key).alias("_to"),
                    last(name, sort_key).alias(name),
                )
            )
            continues = is_true(
                ~exceeds_gap(F.last("_to").over(self._earlier_slices()), "_from")
            )
            previous_session_id = F.last(name, True).over(self._earlier_slices())
            carry_df = (
                summary_df.withColumn("_goes_on", continues)
                .withColumn(
                    name, F.coalesce(name, F.when(~F.col("_goes_on"), F.col("_first")))
                )
                .select(
                    _SLICE,
                    F.when(F.col("_goes_on"), previous_session_id).alias("_carried"),
                )
            )
            df = df.join(carry_df, _SLICE, "left")
            id_cols = [name, "_carried", "_first"]
        return replace(
            self, frame=df.withColumn(name, F.coalesce(*id_cols)).drop(*id_cols[1:])
        )

    def _with_running(
        self,
        exprs: Mapping[str, Column],
        agg_fn: Callable[[Column], Column],
        merge_fn: Callable[[Column, Column], Column],
    ) -> Timeline:
        cumulative = self._inside_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = self.frame.withColumns(
            {name: agg_fn(expr).over(cumulative) for name, expr in exprs.items()}
        )
        if not self.is_sliced:
            return replace(self, frame=df)

        carry_cols = {name: f"_before_{name}" for name in exprs}
        carry_df = (
            self._cut_rows()
            .groupBy(_SLICE, *self.keys)
            .agg(*[agg_fn(expr).alias(name) for name, expr in exprs.items()])
            .select(
                _SLICE,
                *[agg_fn(F.col(name)).over(self._earlier_slices()) for name in exprs],
            )
            .toDF(_SLICE, *carry_cols.values())
        )
        df = df.join(carry_df, _SLICE, "left").withColumns(
            {name: merge_fn(F.col(name), F.col(carry_cols[name])) for name in exprs}
        )
        return replace(self, frame=df.drop(*carry_cols.values()))

    def _sorted(self, names: Sequence[str]) -> list[Column]:
        return [F.desc(name) if self.descending else F.asc(name) for name in names]

    def _inside_slice(self) -> WindowSpec:
        keys = [_SLICE] if self.is_sliced else self.keys
        return Window.partitionBy(*keys).orderBy(*self._sorted(self.order))

    def _earlier_slices(self) -> WindowSpec:
        key_window = Window.partitionBy(*self.keys).orderBy(*self._sorted([_SLICE]))
        return key_window.rowsBetween(Window.unboundedPreceding, -1)

    def _cut_rows(self) -> DataFrame:
        return self.frame.filter(self.is_cut)


def _compute_slice_boundaries(
    df: DataFrame, min_slice_rows: int
) -> list[tuple[int, str]]:
    """Return the key hash and JSON-encoded position of each row that starts a new slice."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_rows = df.count()
    target_rows = math.ceil(
        total_rows / min(SLICES_PER_PARTITION * num_partitions, MAX_SLICES)
    )
    slice_rows = max(target_rows, min_slice_rows, SAMPLES_PER_SLICE)
    if total_rows <= 2 * slice_rows:
        return []
    sample = (
        df.select(_POSITION)
        .sample(fraction=SAMPLES_PER_SLICE / slice_rows, seed=0)
        .orderBy(_POSITION)
        .limit(2 * SAMPLES_PER_SLICE * MAX_SLICES)
        .select(F.col(_POSITION)["_key"], F.to_json(_POSITION, _EXACT_JSON))
        .collect()
    )
    return [
        boundary
        for _, key_samples in groupby(sample, key=lambda row: row[0])
        for boundary in list(key_samples)[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
    ]


def _assign_slices(
    df: DataFrame, keys: Sequence[str], is_hot_key: Column, boundaries: Sequence[str]
) -> DataFrame:
    """Add a slice ID: the row's keys and, for hot keys, the number of boundaries at or before it.

    The binary search is a single expression. With one column per step, the optimizer would inline
    each step into the next, which takes exponential time for thousands of boundaries.
    """
    array_type = ArrayType(df.schema[_POSITION].dataType)
    boundary_array = F.from_json(
        F.lit(f"[{','.join(boundaries)}]"), array_type, _EXACT_JSON
    )
    steps = F.lit([2**power for power in reversed(range(len(boundaries).bit_length()))])

    def binary_search(position: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            reached = F.try_element_at(boundary_array, index + step) <= position
            return F.when(reached, index + step).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance)

    position = F.col(_POSITION).cast(array_type.elementType.toNullable())
    slice_index = F.when(is_hot_key, eval_once(position, binary_search)).alias(
        "_number"
    )
    return df.withColumn(_SLICE, F.struct(*keys, slice_index)).drop(_POSITION)
