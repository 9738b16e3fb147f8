"""Dashboard usage views over the interaction log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agendario.functions.numbers import divide_half_up, indicator, percentage
from agendario.functions.times import local_day
from agendario.operators.intervals import sum_over_intervals
from agendario.operators.percentiles import percentile, with_cumulative_counts
from agendario.session import materialize, run_concurrently
from agendario.sources.schemas import NO_CATEGORY

_DIGEST_LABELS = {
    "total_queries": "Consultas",
    "usuarios_unicos_total": "Usuarios únicos",
    "latencia_promedio_ms": "Latencia promedio (ms)",
    "tasa_exito_pct": "Tasa de éxito (%)",
    "total_repregunas": "Repreguntas",
}


def filter_requests(log: DataFrame) -> DataFrame:
    """Return non-command interactions, excluding rows where ``es_comando`` is null."""
    return log.filter(~F.col("es_comando"))


def filter_timestamped_requests(log: DataFrame) -> DataFrame:
    """Return requests with a non-null timestamp."""
    return filter_requests(log).filter(F.col("ts").isNotNull())


def has_results() -> Column:
    """Check whether an interaction returned at least one event."""
    return F.col("eventos_devueltos") > 0


def has_empty_results() -> Column:
    """Check for zero events. Null and negative counts match neither this nor ``has_results``."""
    return F.col("eventos_devueltos") == 0


def kpi_queries_por_dia(log: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Count requests and distinct users per day, most recent day first."""
    return _daily_requests(_daily_chat_counts(log, time_zone))


def kpi_top_categorias(log: DataFrame) -> DataFrame:
    """Count requests per category with their share of all requests, largest first."""
    return _category_shares(_request_measures(log))


def kpi_tasa_resultados(log: DataFrame) -> DataFrame:
    """Return one row with the counts of requests with and without results, and the success rate."""
    return _result_rate(_request_measures(log))


def kpi_latencia(log: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Compute daily mean, median and 95th percentile reply latency, in whole milliseconds.

    The percentiles are exact. They are computed from a histogram with one row per day and
    latency value, so no task has to hold a full day of requests.
    """
    histogram = (
        filter_requests(log)
        .filter(F.col("latencia_ms").isNotNull())
        .groupBy(local_day("ts", time_zone).alias("dia"), "latencia_ms")
        .count()
    )
    mean_latency = divide_half_up(
        F.sum(F.col("latencia_ms") * F.col("count")), F.sum("count")
    )
    return (
        with_cumulative_counts(histogram, "dia", "latencia_ms")
        .groupBy("dia")
        .agg(
            mean_latency.alias("latencia_promedio_ms"),
            F.bround(percentile("latencia_ms", 50))
            .cast("bigint")
            .alias("latencia_p50_ms"),
            F.bround(percentile("latencia_ms", 95))
            .cast("bigint")
            .alias("latencia_p95_ms"),
        )
        .orderBy(F.desc_nulls_first("dia"))
    )


def kpi_fuentes(log: DataFrame) -> DataFrame:
    """Count answers and returned events per primary source, most events first."""
    return _events_by_source(_request_measures(log))


def kpi_resumen(log: DataFrame) -> DataFrame:
    """Return one row of summary metrics. Dashboards rely on the spelling ``total_repregunas``."""
    return _summary_metrics(_request_measures(log))


def build_usage_views(log: DataFrame, time_zone: str = "UTC") -> dict[str, DataFrame]:
    """Return all six views by name. Five reuse two materialized aggregates to avoid log rescans."""
    measures = _request_measures(log).drop("chat_id")
    keys = ("categoria", "fuente")
    sum_exprs = [F.sum(name).alias(name) for name in measures.drop(*keys).columns]
    totals, chat_counts = run_concurrently(
        log.sparkSession,
        lambda: materialize(measures.groupBy(*keys).agg(*sum_exprs)),
        lambda: materialize(_daily_chat_counts(log, time_zone)),
    )
    with_chat_ids = totals.unionByName(
        chat_counts.select("chat_id"), allowMissingColumns=True
    )
    return {
        "kpi_queries_por_dia": _daily_requests(chat_counts),
        "kpi_top_categorias": _category_shares(totals),
        "kpi_tasa_resultados": _result_rate(totals),
        "kpi_latencia": kpi_latencia(log, time_zone),
        "kpi_fuentes": _events_by_source(totals),
        "kpi_resumen": _summary_metrics(with_chat_ids),
    }


def metrics_digest(log: DataFrame) -> DataFrame:
    """Build a digest of point-in-time summary metrics for each ``/metrics`` command."""
    commands = log.filter(
        F.col("es_comando") & (F.col("comando") == "/metrics") & F.col("ts").isNotNull()
    )
    requests = filter_timestamped_requests(log)
    measures = _summary_measures()
    # Count each chat as a distinct user once, at its first request.
    first_requests = requests.groupBy(F.col("chat_id").alias("id")).agg(
        F.min("ts").alias("ts"), F.lit(1).alias("users")
    )
    facts = requests.select(
        "id", "ts", *[expr.alias(name) for name, expr in measures.items()]
    )
    totals = sum_over_intervals(
        commands.select("id", "ts"),
        facts.unionByName(materialize(first_requests), allowMissingColumns=True),
        {name: F.col(name) for name in ["users", *measures]},
        start=None,
        end=F.col("ts"),
        fact_id="id",
    )
    lines = [
        F.concat(F.lit(f"{label}: "), F.col(name).cast("string"))
        for name, label in _DIGEST_LABELS.items()
    ]
    metrics = totals.select("id", "ts", *_summary_metric_exprs())
    return metrics.withColumn(
        "digest", F.concat_ws("\n", F.lit("📊 *Métricas*"), *lines)
    )


def _daily_chat_counts(log: DataFrame, time_zone: str) -> DataFrame:
    return (
        filter_requests(log)
        .groupBy(local_day("ts", time_zone).alias("dia"), "chat_id")
        .count()
    )


def _request_measures(log: DataFrame) -> DataFrame:
    """Select per-request measures. The views only sum them, so they can be pre-aggregated."""
    return filter_requests(log).select(
        "chat_id",
        F.coalesce("intent_categoria", F.lit(NO_CATEGORY)).alias("categoria"),
        F.col("fuente_resuelta").alias("fuente"),
        F.col("eventos_devueltos").alias("shown"),
        indicator(has_empty_results()).alias("empty"),
        *[expr.alias(name) for name, expr in _summary_measures().items()],
    )


def _daily_requests(chat_counts: DataFrame) -> DataFrame:
    return (
        chat_counts.groupBy("dia")
        .agg(
            F.sum("count").alias("total_queries"),
            F.count("chat_id").alias("usuarios_unicos"),
        )
        .orderBy(F.desc_nulls_first("dia"))
    )


def _category_shares(measures: DataFrame) -> DataFrame:
    counts = measures.groupBy("categoria").agg(F.sum("requests").alias("total"))
    return (
        counts.withColumn("overall", counts.agg(F.sum("total")).scalar())
        .select(
            "categoria", "total", percentage("total", "overall", 1).alias("porcentaje")
        )
        .orderBy(F.desc("total"), "categoria")
    )


def _result_rate(measures: DataFrame) -> DataFrame:
    counts = measures.agg(
        F.sum("answered").alias("con_resultados"),
        F.sum("empty").alias("sin_resultados"),
        F.zeroifnull(F.sum("requests")).alias("total"),
    )
    return counts.withColumn("tasa_exito_pct", percentage("con_resultados", "total", 1))


def _events_by_source(measures: DataFrame) -> DataFrame:
    return (
        measures.filter(F.col("fuente").isNotNull())
        .groupBy("fuente")
        .agg(
            F.sum("requests").alias("apariciones"),
            F.sum("shown").alias("total_eventos_resueltos"),
        )
        .orderBy(F.desc_nulls_first("total_eventos_resueltos"), "fuente")
    )


def _summary_metrics(measures: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in _summary_measures()]
    return measures.agg(F.count_distinct("chat_id").alias("users"), *sum_exprs).select(
        *_summary_metric_exprs()
    )


def _summary_measures() -> dict[str, Column]:
    return {
        "requests": F.lit(1),
        "latency": F.col("latencia_ms"),
        "timed": indicator(F.col("latencia_ms").isNotNull()),
        "answered": indicator(has_results()),
        "questions": indicator("intent_ambiguo"),
    }


def _summary_metric_exprs() -> list[Column]:
    """Build the summary metric expressions from ``users`` and the sums of ``_summary_measures``."""
    return [
        F.coalesce("requests", F.lit(0)).alias("total_queries"),
        F.col("users").alias("usuarios_unicos_total"),
        divide_half_up("latency", "timed").alias("latencia_promedio_ms"),
        percentage("answered", "requests", 1).alias("tasa_exito_pct"),
        F.when(F.col("requests") > 0, F.col("questions")).alias("total_repregunas"),
    ]
