"""Queries on user activity and demand for the assistant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agendario.analytics import audience, demand, sketches
from agendario.plans.dashboard import publish_active_users
from agendario.queries import AS_OF
from agendario.session import new_scratch_path
from agendario.sources.schemas import EVENTOS, QUERIES_LOG
from agendario.sources.tables import read_table, read_tables


def kpi_queries_por_semana(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and users per week, split into new and returning users."""
    return audience.kpi_queries_por_semana(read_table(spark, data_dir, QUERIES_LOG))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention, with cohorts defined by the week of a user's first request."""
    return audience.retention_cohorts(read_table(spark, data_dir, QUERIES_LOG))


def user_activity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each chat's requests, sessions, active days and top category and zone."""
    return audience.user_activity_profiles(read_table(spark, data_dir, QUERIES_LOG))


def outcome_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count interactions by outcome, per week and in total."""
    return audience.outcome_funnel(read_table(spark, data_dir, QUERIES_LOG))


def clarification_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily clarifying questions by outcome, such as clarified or abandoned."""
    return audience.clarification_recovery(read_table(spark, data_dir, QUERIES_LOG))


def poorly_answered_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank combinations of category, date and zone by their number of zero-result requests."""
    return demand.poorly_answered_intents(read_table(spark, data_dir, QUERIES_LOG))


def demand_vs_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand with catalog coverage per category and flag underserved categories."""
    return demand.demand_vs_coverage(
        *read_tables(spark, data_dir, QUERIES_LOG, EVENTOS), AS_OF
    )


def frequent_unmet_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent phrases in requests that the intent rules left uncategorized."""
    return demand.frequent_unmet_phrases(read_table(spark, data_dir, QUERIES_LOG))


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users for every day from daily sketches."""
    return publish_active_users(
        spark, data_dir, new_scratch_path(spark, "active-users")
    )


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail reply latency by day, by category, by both and overall."""
    return sketches.latency_percentiles(read_table(spark, data_dir, QUERIES_LOG))
