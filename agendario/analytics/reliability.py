"""Dashboard error views and reports on the user impact of errors."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agendario.analytics.usage import has_empty_results, filter_requests
from agendario.functions.numbers import indicator, percentage
from agendario.functions.times import (
    DAY,
    HOUR,
    time_bucket,
    instant,
    local_day,
    to_micros,
    add_duration,
)
from agendario.operators.intervals import sessionize, sum_over_intervals
from agendario.session import materialize
from agendario.sources.schemas import (
    LOW_YIELD_ERROR_TYPE,
    UNKNOWN,
    INVALID_REPLY_ERROR_TYPE,
    WORKFLOW_ERROR_TYPE,
)

ACTIVITY_COUNTS = ("errors", "critical", "warnings", "interactions")


def build_activity_events(errors: DataFrame, log: DataFrame) -> DataFrame:
    """Union timestamped errors and requests as ``ts`` plus 0/1 ``ACTIVITY_COUNTS`` indicators.

    Also supports streaming DataFrames.
    """
    one, zero = F.lit(1), F.lit(0)
    error_events = errors.select(
        "ts", one, indicator(_has_level("ERROR")), indicator(_has_level("WARN")), zero
    )
    request_events = filter_requests(log).select("ts", zero, zero, zero, one)
    return (
        error_events.union(request_events)
        .toDF("ts", *ACTIVITY_COUNTS)
        .filter(F.col("ts").isNotNull())
    )


def activity_sum_exprs() -> list[Column]:
    """Return a sum expression for each column in ``ACTIVITY_COUNTS``."""
    return [F.sum(name).alias(name) for name in ACTIVITY_COUNTS]


def error_rate() -> Column:
    """Return errors per 100 interactions (may exceed 100), or null if there are no interactions."""
    return percentage("errors", "interactions", 2)


def kpi_errores_24h(errors: DataFrame, log: DataFrame, as_of: datetime) -> DataFrame:
    """Summarize errors and requests in one row, from 24 hours before ``as_of`` (no upper bound)."""
    has_errors = F.col("errors") > 0
    return (
        build_activity_events(errors, log)
        .filter(F.col("ts") >= add_duration(instant(as_of), -DAY))
        .agg(*activity_sum_exprs())
        .select(
            F.coalesce("errors", F.lit(0)).alias("total_errores_24h"),
            F.when(has_errors, F.col("critical")).alias("errores_criticos"),
            F.when(has_errors, F.col("warnings")).alias("advertencias"),
            F.coalesce("interactions", F.lit(0)).alias("total_interacciones_24h"),
            error_rate().alias("tasa_errores_pct"),
        )
    )


def kpi_errores_por_tipo(errors: DataFrame) -> DataFrame:
    """Count errors per type and level, with the latest timestamp, most frequent first."""
    return _count_errors_by(errors, ["tipo", "level"], "total")


def kpi_errores_por_nodo(errors: DataFrame) -> DataFrame:
    """Count errors per node and workflow, with the latest timestamp, most frequent first."""
    return _count_errors_by(errors, ["nodo", "workflow"], "total_errores")


def kpi_errores_por_dia(errors: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Count daily errors by severity and by error type, most recent day first."""
    return (
        errors.groupBy(local_day("ts", time_zone).alias("dia"))
        .agg(
            F.count("*").alias("total_errores"),
            F.count_if(_has_level("ERROR")).alias("errores_criticos"),
            F.count_if(_has_level("WARN")).alias("advertencias"),
            F.count_if(F.col("tipo") == LOW_YIELD_ERROR_TYPE).alias("schema_warnings"),
            F.count_if(F.col("tipo") == INVALID_REPLY_ERROR_TYPE).alias("llm_errors"),
            F.count_if(F.col("tipo") == WORKFLOW_ERROR_TYPE).alias("workflow_crashes"),
        )
        .orderBy(F.desc_nulls_first("dia"))
    )


def error_rate_history(
    errors: DataFrame, log: DataFrame, window_hours: int = 24
) -> DataFrame:
    """Compute the trailing error rate at each hour boundary. Only hourly totals are exploded."""
    window_end_hours = F.sequence(F.col("hour") + 1, F.col("hour") + window_hours)
    return (
        build_activity_events(errors, log)
        .groupBy(time_bucket("ts", HOUR).alias("hour"))
        .agg(*activity_sum_exprs())
        .withColumn("hour", F.explode(window_end_hours))
        .groupBy(F.timestamp_micros(F.col("hour") * to_micros(HOUR)).alias("as_of"))
        .agg(*activity_sum_exprs())
        .withColumn("error_rate_pct", error_rate())
    )


def error_incident_impact(
    errors: DataFrame, log: DataFrame, gap: timedelta = HOUR, min_errors: int = 2
) -> DataFrame:
    """Sessionize critical errors per node and aggregate all requests made during each incident."""
    critical_errors = errors.filter(_has_level("ERROR") & F.col("ts").isNotNull())
    incidents = (
        sessionize(critical_errors, ["workflow", "nodo"], gap)
        .withColumnRenamed("size", "errors")
        .filter(F.col("errors") >= min_errors)
    )
    measures = {
        "interactions": F.lit(1),
        "empty_answers": indicator(has_empty_results()),
        "latency": F.col("latencia_ms"),
        "timed": indicator(F.col("latencia_ms").isNotNull()),
    }
    impact = sum_over_intervals(
        materialize(incidents),
        filter_requests(log),
        measures,
        start=F.col("started_at"),
        end=F.col("ended_at"),
        fact_id="id",
    )
    mean_latency = F.try_divide("latency", "timed")
    return impact.withColumn("mean_latency_ms", mean_latency).drop("latency", "timed")


def _has_level(level: str) -> Column:
    return F.col("level") == level


def _count_errors_by(errors: DataFrame, keys: list[str], count_col: str) -> DataFrame:
    # Fill nulls after grouping so they are not merged with rows whose key is already UNKNOWN.
    return (
        errors.groupBy(*keys)
        .agg(F.count("*").alias(count_col), F.max("ts").alias("ultimo_ocurrido"))
        .fillna(UNKNOWN, keys)
        .orderBy(F.desc(count_col), *keys)
    )
