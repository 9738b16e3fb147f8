"""User activity, retention and request outcome reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agendario.analytics.usage import has_results, filter_timestamped_requests
from agendario.functions.columns import first_matching_label, is_true
from agendario.functions.times import (
    DAY,
    time_bucket,
    to_micros,
    micros_between,
    utc_day,
    utc_week,
)
from agendario.operators.intervals import sessionize
from agendario.operators.timeline import Timeline

SESSION_GAP = timedelta(minutes=30)
CLARIFICATION_WINDOW = timedelta(minutes=10)


def kpi_queries_por_semana(log: DataFrame) -> DataFrame:
    """Count requests and distinct users per week, split into new and returning users."""
    is_new = F.col("week") == F.col("cohort")
    return (
        _weekly_chat_activity(log)
        .groupBy(F.col("week").alias("semana"))
        .agg(
            F.sum("count").alias("total_queries"),
            F.count("*").alias("usuarios_unicos"),
            F.count_if(is_new).alias("usuarios_nuevos"),
            F.count_if(~is_new).alias("usuarios_recurrentes"),
        )
    )


def retention_cohorts(log: DataFrame) -> DataFrame:
    """Compute weekly retention for each first-week cohort of chats, through the log's last week."""
    active_counts = _weekly_chat_activity(log).groupBy("cohort", "week").count()
    last_week = filter_timestamped_requests(log).agg(utc_week(F.max("ts"))).scalar()
    week_offsets = F.sequence(
        F.lit(0), F.floor(F.datediff("last_week", "cohort") / 7).cast("int")
    )

    def get_chat_count(week: Column) -> Column:
        return F.coalesce(F.try_element_at("by_week", week), F.lit(0))

    return (
        active_counts.groupBy("cohort")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week", "count"))).alias(
                "by_week"
            )
        )
        .withColumn("last_week", last_week)
        .withColumn("weeks_later", F.explode(week_offsets))
        .select(
            "cohort",
            "weeks_later",
            get_chat_count(F.col("cohort")).alias("cohort_size"),
            get_chat_count(F.date_add("cohort", F.col("weeks_later") * 7)).alias(
                "active_chats"
            ),
        )
        .withColumn("retention", F.col("active_chats") / F.col("cohort_size"))
    )


def user_activity_profiles(log: DataFrame) -> DataFrame:
    """Summarize each chat's requests, active days, sessions and most frequent category and zone."""
    requests = filter_timestamped_requests(log)
    facets = F.create_map(
        F.lit("categoria"), "intent_categoria", F.lit("zona"), "intent_zona"
    )
    session_days = F.sequence(
        time_bucket("started_at", DAY), time_bucket("ended_at", DAY)
    )
    active_days = F.array_distinct(F.flatten(F.collect_set(session_days)))

    def get_top_value(facet: str) -> Column:
        sort_key = F.struct(-F.col("count"), "value")
        return F.min(F.when(F.col("facet") == facet, sort_key))["value"]

    preferences = (
        requests.select("chat_id", F.explode(facets).alias("facet", "value"))
        .filter(F.col("value").isNotNull())
        .groupBy("chat_id", "facet", "value")
        .count()
        .groupBy("chat_id")
        .agg(
            get_top_value("categoria").alias("top_categoria"),
            get_top_value("zona").alias("top_zona"),
        )
    )
    session_stats = (
        sessionize(requests, ["chat_id"], SESSION_GAP)
        .groupBy("chat_id")
        .agg(
            F.sum("size").alias("requests"),
            F.min("started_at").alias("first_seen"),
            F.max("ended_at").alias("last_seen"),
            F.size(active_days).cast("bigint").alias("active_days"),
            F.count("*").alias("visits"),
        )
    )
    return session_stats.join(preferences, "chat_id", "left")


def outcome_funnel(log: DataFrame) -> DataFrame:
    """Count interactions and chats per outcome, by week and overall (``'total'``)."""
    outcome_conditions = {
        "comando": F.col("es_comando"),
        "repregunta": F.col("intent_ambiguo"),
        "respuesta": has_results(),
    }
    outcome = first_matching_label(outcome_conditions, "sin_resultados")
    periods = F.array_compact(F.array(F.lit("total"), F.col("week").cast("string")))
    period_total = F.sum("interactions").over(Window.partitionBy("period"))
    return (
        log.select(utc_week("ts").alias("week"), outcome.alias("estado"), "chat_id")
        .withColumn("period", F.explode(periods))
        .groupBy("period", "estado")
        .agg(
            F.count("*").alias("interactions"),
            F.count_distinct("chat_id").alias("chats"),
        )
        .withColumn("share", F.col("interactions") / period_total)
    )


def clarification_recovery(
    log: DataFrame, timeout: timedelta = CLARIFICATION_WINDOW
) -> DataFrame:
    """Count daily clarifying questions by the outcome of the next turn within ``timeout``."""
    turns = filter_timestamped_requests(log).select(
        "chat_id",
        "ts",
        "id",
        is_true("intent_ambiguo").alias("is_question"),
        has_results().alias("has_results"),
    )
    next_turn = F.get("following", 0)
    within_timeout = is_true(
        micros_between("ts", next_turn["ts"]) <= to_micros(timeout)
    )
    is_clarified = within_timeout & ~next_turn["is_question"]
    return (
        Timeline.of(turns, ["chat_id"], ["ts", "id"])
        .reversed()
        .with_previous("following", ["ts", "is_question", "has_results"])
        .rows.filter(F.col("is_question"))
        .groupBy(utc_day("ts").alias("dia"))
        .agg(
            F.count("*").alias("questions"),
            F.count_if(~within_timeout).alias("abandoned"),
            F.count_if(within_timeout & next_turn["is_question"]).alias(
                "still_ambiguous"
            ),
            F.count_if(is_clarified).alias("clarified"),
            F.count_if(is_clarified & next_turn["has_results"]).alias("answered"),
        )
    )


def _weekly_chat_activity(log: DataFrame) -> DataFrame:
    """Count requests per chat and ``week``, adding the chat's first week as ``cohort``."""
    return (
        filter_timestamped_requests(log)
        .groupBy("chat_id", utc_week("ts").alias("week"))
        .count()
        .withColumn("cohort", F.min("week").over(Window.partitionBy("chat_id")))
    )
