"""Health check failure streaks and daily uptime metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agendario.functions.numbers import indicator
from agendario.functions.times import DAY, time_bucket, utc_day
from agendario.operators.timeline import Timeline
from agendario.session import materialize

# Health check interval, and the number of consecutive failures that counts as an outage.
CHECK_INTERVAL = timedelta(minutes=15)
OUTAGE_FAILURES = 3


def find_failure_streaks(
    pings: DataFrame,
    open_streaks: DataFrame | None = None,
    threshold: int = OUTAGE_FAILURES,
) -> DataFrame:
    """Find streaks of failed pings per service, continuing ``open_streaks`` from earlier pings.

    ``ping_id`` and ``alerted_at`` come from the failure that reaches ``threshold``, and are null
    for shorter streaks. ``recovered_at`` is the time of the success that ends the streak, if any.
    """
    checks = _prepare_health_checks(pings).withColumn("is_new", F.lit(True))
    previous_alerted_at = F.lit(None)
    if open_streaks is not None:
        # Represent each open streak as a single check that sorts first and holds its failure count.
        carryover_checks = open_streaks.select(
            "service",
            F.col("down_since").alias("ts"),
            "ping_id",
            "alerted_at",
            "failures",
        ).withColumn("is_new", F.lit(False))
        checks = checks.unionByName(carryover_checks, allowMissingColumns=True)
        previous_alerted_at = F.col("alerted_at")

    def update_streak(streak: Column, check: Column) -> Column:
        return F.when(check["failures"] > 0, streak + check["failures"]).otherwise(0)

    failed = F.col("failures") > 0
    previous_streak = F.aggregate("previous", F.lit(0).cast("bigint"), update_streak)
    reaches_threshold = F.col("is_new") & failed & (previous_streak == threshold - 1)
    return (
        Timeline.of(checks, ["service"], ["is_new", "ts", "ping_id"])
        .with_previous("previous", ["failures"], threshold)
        .with_running_sums(successes=indicator(~failed))
        .rows.filter(failed | (previous_streak > 0))
        .withColumn(
            "alerted_at",
            F.when(reaches_threshold, F.col("ts")).otherwise(previous_alerted_at),
        )
        .groupBy("service", (F.col("successes") - indicator(~failed)).alias("run"))
        .agg(
            F.max_by("ping_id", "alerted_at").alias("ping_id"),
            F.min("ts").alias("down_since"),
            F.max("alerted_at").alias("alerted_at"),
            F.sum("failures").alias("failures"),
            F.max(F.when(~failed, F.col("ts"))).alias("recovered_at"),
        )
        .select(
            "ping_id", "service", "down_since", "alerted_at", "failures", "recovered_at"
        )
    )


def uptime_report(pings: DataFrame, interval: timedelta = CHECK_INTERVAL) -> DataFrame:
    """Aggregate health metrics per service and UTC day.

    Reports uptime, missed checks, the longest failure streak and the mean response time of
    successful checks.
    """
    succeeded = F.col("failures") == 0
    response_ms = F.when(succeeded, F.col("response_ms"))
    checks = _prepare_health_checks(pings).withColumn("dia", utc_day("ts"))
    streaks = (
        Timeline.of(checks, ["service", "dia"], ["ts", "ping_id"])
        .with_running_sums(run=indicator(succeeded))
        .rows.groupBy("service", "dia", "run")
        .agg(
            F.count("*").alias("pings"),
            F.sum("failures").alias("failures"),
            F.collect_set(time_bucket("ts", interval)).alias("slots"),
            F.sum(response_ms).alias("response_ms"),
            F.count(response_ms).alias("timed"),
        )
    )
    # A streak may span several slots. Sum its totals on the first only to avoid double counting.
    is_first_slot = F.col("position") == 0
    totals = [
        F.sum(F.when(is_first_slot, F.col(name))).alias(name)
        for name in ("pings", "failures", "response_ms", "timed")
    ]
    return (
        streaks.select("*", F.posexplode("slots").alias("position", "slot"))
        .groupBy("service", "dia")
        .agg(
            *totals,
            F.count_distinct("slot").alias("slots"),
            F.max("failures").alias("longest"),
        )
        .select(
            "service",
            "dia",
            "pings",
            "failures",
            ((F.col("pings") - F.col("failures")) / F.col("pings")).alias("uptime"),
            (DAY // interval - F.col("slots")).alias("missed_slots"),
            F.col("longest").alias("longest_failure_run"),
            F.try_divide("response_ms", "timed").alias("mean_response_ms"),
        )
    )


def _prepare_health_checks(pings: DataFrame) -> DataFrame:
    """Deduplicate pings and set ``failures`` to 0 for a 2xx status and 1 otherwise."""
    succeeded = indicator(F.col("http_status").between(200, 299))
    return materialize(pings.distinct()).withColumn(
        "failures", (1 - succeeded).cast("bigint")
    )
