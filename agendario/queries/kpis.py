"""Queries that compute and publish the dashboard's KPI views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agendario.analytics import reliability, usage
from agendario.plans.dashboard import publish_dashboard
from agendario.queries import AS_OF
from agendario.session import new_scratch_path
from agendario.sources.schemas import ERRORS_LOG, QUERIES_LOG
from agendario.sources.tables import read_table, read_tables


def kpi_queries_por_dia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and distinct users per day."""
    return usage.kpi_queries_por_dia(read_table(spark, data_dir, QUERIES_LOG))


def kpi_top_categorias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's request count and share of all requests."""
    return usage.kpi_top_categorias(read_table(spark, data_dir, QUERIES_LOG))


def kpi_tasa_resultados(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests with and without event results."""
    return usage.kpi_tasa_resultados(read_table(spark, data_dir, QUERIES_LOG))


def kpi_latencia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, p50 and p95 reply latency per day."""
    return usage.kpi_latencia(read_table(spark, data_dir, QUERIES_LOG))


def kpi_fuentes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events shown to users by source."""
    return usage.kpi_fuentes(read_table(spark, data_dir, QUERIES_LOG))


def kpi_resumen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize total requests, users, mean latency, success rate and clarifying questions."""
    return usage.kpi_resumen(read_table(spark, data_dir, QUERIES_LOG))


def kpi_errores_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute errors as a percentage of requests over the last 24 hours."""
    errors_df, queries_df = read_tables(spark, data_dir, ERRORS_LOG, QUERIES_LOG)
    return reliability.kpi_errores_24h(errors_df, queries_df, AS_OF)


def kpi_errores_por_tipo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors by type and severity."""
    return reliability.kpi_errores_por_tipo(read_table(spark, data_dir, ERRORS_LOG))


def kpi_errores_por_dia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily errors by severity and by producer."""
    return reliability.kpi_errores_por_dia(read_table(spark, data_dir, ERRORS_LOG))


def kpi_errores_por_nodo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors per workflow node."""
    return reliability.kpi_errores_por_nodo(read_table(spark, data_dir, ERRORS_LOG))


def metrics_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point-in-time KPI summary for each ``/metrics`` command."""
    return usage.metrics_digest(read_table(spark, data_dir, QUERIES_LOG))


def dashboard_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog and its eleven views, and return the manifest."""
    return publish_dashboard(
        spark, data_dir, new_scratch_path(spark, "dashboard"), AS_OF
    )
