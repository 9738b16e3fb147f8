"""Forecast daily request counts per category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from agendario.analytics.usage import filter_timestamped_requests
from agendario.functions.times import utc_day
from agendario.session import materialize
from agendario.sources.schemas import CATEGORIES

FORECAST_DAYS = 14

# Half-life of the exponential decay that down-weights older weeks.
HALF_LIFE_WEEKS = 3


def forecast_demand(
    log_df: DataFrame,
    start_date: date,
    horizon_days: int = FORECAST_DAYS,
    half_life_weeks: float = HALF_LIFE_WEEKS,
) -> DataFrame:
    """Forecast daily requests per known category for ``horizon_days`` days from ``start_date``.

    The model is fitted on all earlier days. Each category's level is a linear trend through its
    weekly means, weighted towards recent weeks, and is multiplied by a day-of-week seasonality
    factor shared by all categories. ``actual`` holds the logged count for evaluation. After the
    initial aggregation, all steps operate on one row per day and category.
    """
    offset = F.col("offset")
    counts_df = materialize(
        filter_timestamped_requests(log_df)
        .filter(F.col("intent_categoria").isin(*CATEGORIES))
        .groupBy(
            F.datediff(utc_day("ts"), F.lit(start_date)).alias("offset"),
            F.col("intent_categoria").alias("categoria"),
        )
        .count()
        .filter(offset < horizon_days)
    )
    offsets = F.sequence(
        F.least(F.min(offset), F.lit(-7)), F.lit(horizon_days - 1)
    ).alias("offsets")
    calendar_df = counts_df.agg(offsets).select(F.explode("offsets").alias("offset"))
    zero_fill_df = calendar_df.select(
        offset, F.explode(F.lit(list(CATEGORIES))), F.lit(0)
    )
    daily_df = (
        counts_df.union(zero_fill_df)
        .groupBy("offset", "categoria")
        .agg(F.sum("count").alias("actual"))
    )

    category_window = Window.partitionBy("categoria")
    weekday_window = Window.partitionBy(F.pmod(offset, 7))
    week = F.floor(offset / 7)
    first_seen = F.min(F.when((offset < 0) & (F.col("actual") > 0), offset)).over(
        category_window
    )
    is_history = offset.between(F.least(first_seen, F.lit(-7)), -1)
    weight = F.col("weight")
    actual = F.col("actual")
    midweek = week * 7 + 3

    def weighted_mean(value: Column, window: WindowSpec = category_window) -> Column:
        return F.sum(weight * value).over(window) / F.sum(weight).over(window)

    variance = weighted_mean(midweek * midweek) - weighted_mean(midweek) ** 2
    covariance = weighted_mean(midweek * actual) - weighted_mean(
        midweek
    ) * weighted_mean(actual)
    slope = F.when(first_seen <= -14, covariance / variance).otherwise(0.0)
    level = F.greatest(
        weighted_mean(actual) + slope * (offset - weighted_mean(midweek)), F.lit(0.0)
    )
    seasonality = F.try_divide(
        weighted_mean(actual, weekday_window),
        weighted_mean(F.col("level"), weekday_window),
    )
    return (
        daily_df.withColumn(
            "weight", F.when(is_history, F.pow(F.lit(2), week / half_life_weeks))
        )
        .withColumn("level", level)
        .withColumn(
            "forecast", F.round(F.col("level") * F.coalesce(seasonality, F.lit(1.0)), 6)
        )
        .filter(offset >= 0)
        .withColumn("dia", F.date_add(F.lit(start_date), offset))
        .select("dia", "categoria", "actual", "forecast")
    )
