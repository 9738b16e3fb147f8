"""Sketch-based approximate metrics for logs too large to rescan or sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agendario.analytics.usage import filter_timestamped_requests
from agendario.functions.times import utc_day
from agendario.sources.schemas import NO_CATEGORY

# 2**15 HyperLogLog registers: at most 32 KB per day, with a standard error of 0.6%.
HLL_LG_CONFIG_K = 15
ACTIVE_USER_WINDOW_DAYS = (1, 7, 30)

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def daily_user_sketches(log: DataFrame) -> DataFrame:
    """Compute the exact request count and a HyperLogLog sketch of chat ids per UTC day."""
    return (
        filter_timestamped_requests(log)
        .groupBy(utc_day("ts").alias("dia"))
        .agg(
            F.count("*").alias("total_queries"),
            # Hash first, because the sketch would skip an empty chat id.
            F.hll_sketch_agg(F.xxhash64("chat_id"), HLL_LG_CONFIG_K).alias("users"),
        )
    )


def active_users(
    sketches: DataFrame, window_days: Sequence[int] = ACTIVE_USER_WINDOW_DAYS
) -> DataFrame:
    """Estimate distinct users over trailing windows ending on each day that has a sketch."""
    day_offset = F.col("age")
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(day_offset < days, F.col("users")))
        ).alias(f"users_{days}d")
        for days in window_days
    ]
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("dia", day_offset).alias("dia"))
        .agg(
            F.sum(F.when(day_offset == 0, F.col("total_queries"))).alias(
                "total_queries"
            ),
            *estimates,
        )
        .filter(F.col("total_queries").isNotNull())
    )


def latency_percentiles(
    log: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Estimate reply latency percentiles by day and category, by each alone, and overall."""
    grain = F.lit(["day_category", "day", "category", "all"])[F.grouping_id()]
    estimates = F.percentile_approx("latencia_ms", list(PERCENTILES.values()), accuracy)
    return (
        filter_timestamped_requests(log)
        .filter(F.col("latencia_ms").isNotNull())
        .select(
            utc_day("ts").alias("dia"),
            F.coalesce("intent_categoria", F.lit(NO_CATEGORY)).alias("categoria"),
            F.col("latencia_ms").cast("double"),
        )
        .cube("dia", "categoria")
        .agg(
            grain.alias("grain"), F.count("*").alias("n"), estimates.alias("estimates")
        )
        .select(
            "grain",
            "dia",
            "categoria",
            "n",
            *[F.col("estimates")[i].alias(name) for i, name in enumerate(PERCENTILES)],
        )
    )
