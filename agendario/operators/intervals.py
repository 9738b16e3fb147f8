"""Gap-based sessionization and aggregation over time intervals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agendario.functions.numbers import indicator
from agendario.functions.times import time_bucket, to_micros, micros_between
from agendario.operators.timeline import Timeline


def sessionize(df: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Group rows into sessions per key, with consecutive ``ts`` values at most ``gap`` apart.

    Returns the keys with ``started_at``, ``ended_at`` and ``size``. Rows in the same time bucket
    of length ``gap`` always share a session, so they are pre-aggregated. The window then
    processes at most one row per key and bucket, even for hot keys.
    """
    buckets = df.groupBy(*keys, time_bucket("ts", gap).alias("period")).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("size"),
    )
    window = Window.partitionBy(*keys).orderBy("period")
    idle_micros = micros_between(F.lag("last_ts").over(window), "first_ts")
    return (
        buckets.withColumn("starts", indicator(idle_micros > to_micros(gap)))
        .withColumn("session", F.sum("starts").over(window))
        .groupBy(*keys, "session")
        .agg(
            F.min("first_ts").alias("started_at"),
            F.max("last_ts").alias("ended_at"),
            F.sum("size").alias("size"),
        )
        .drop("session")
    )


def sum_over_intervals(
    intervals: DataFrame,
    facts: DataFrame,
    measures: Mapping[str, Column],
    *,
    start: Column | None,
    end: Column,
    fact_id: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the sums of ``measures`` over the matching facts to each interval.

    A fact matches if it has the interval's ``keys`` and a ``ts`` between ``start`` and ``end``,
    inclusive; ``start=None`` means no lower bound. Intervals must be distinct rows. To avoid a
    range join, interval boundaries are unioned and sorted with the facts, and each total is
    computed as the difference between two running sums.
    """
    boundaries = [F.struct(end.alias("_at"), F.lit(1).alias("_side"))]
    if start is not None:
        boundaries.append(F.struct(start.alias("_at"), F.lit(-1).alias("_side")))
    boundary_rows = intervals.select(
        *keys,
        F.struct(*intervals.columns).alias("_span"),
        F.xxhash64(*intervals.columns).alias("_tie"),
        F.inline(F.array(*boundaries)),
    )
    fact_rows = facts.filter(F.col("ts").isNotNull()).select(
        *keys,
        F.col("ts").alias("_at"),
        F.lit(0).alias("_side"),
        F.xxhash64(fact_id).alias("_tie"),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    combined = boundary_rows.unionByName(fact_rows, allowMissingColumns=True)
    return (
        Timeline.of(combined, keys, ["_at", "_side", "_tie"])
        .with_running_sums(**{name: F.col(name) for name in measures})
        .rows.filter(F.col("_side") != 0)
        .groupBy("_span")
        .agg(*[F.sum(F.col("_side") * F.col(name)).alias(name) for name in measures])
        .select("_span.*", *measures)
    )
