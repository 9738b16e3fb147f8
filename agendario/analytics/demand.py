"""Reports on user demand that the catalog or the intent rules do not cover."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agendario.analytics.usage import has_empty_results, has_results, filter_requests
from agendario.functions.columns import eval_once, is_true
from agendario.functions.text import word_bigrams, words
from agendario.operators.catalog import is_upcoming
from agendario.operators.intents import INTENT_COLUMNS
from agendario.operators.keyed import lookup
from agendario.session import materialize

MIN_PHRASE_SHARE = Decimal("0.005")


def poorly_answered_intents(log: DataFrame) -> DataFrame:
    """Rank the requested combinations of category, date and zone by empty result count."""
    intent_stats = materialize(
        filter_requests(log)
        .filter(~is_true("intent_ambiguo"))
        .groupBy(*INTENT_COLUMNS)
        .agg(
            F.count("*").alias("total"),
            F.count_if(has_results()).alias("con_resultados"),
            F.count_if(has_empty_results()).alias("sin_resultados"),
            F.count_distinct(F.when(has_empty_results(), F.col("chat_id"))).alias(
                "chats_affected"
            ),
        )
        .withColumn("empty_rate", F.col("sin_resultados") / F.col("total"))
    )
    # Rank only distinct counts to keep the global window small: at most sqrt(2n) + 1 for n rows.
    rank_window = Window.orderBy(F.desc("sin_resultados")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = F.coalesce(F.sum("count").over(rank_window), F.lit(0)) + 1
    ranks = (
        intent_stats.groupBy("sin_resultados").count().withColumn("worst_rank", rank)
    )
    return lookup(intent_stats, ranks.drop("count"), ["sin_resultados"])


def demand_vs_coverage(
    log: DataFrame, catalog: DataFrame, as_of: datetime
) -> DataFrame:
    """Compare each category's share of requests with its share of upcoming events."""
    demand = (
        filter_requests(log)
        .filter(F.col("intent_categoria").isNotNull())
        .groupBy(F.col("intent_categoria").alias("categoria"))
        .agg(F.count("*").alias("requests"), F.count_distinct("chat_id").alias("chats"))
    )
    supply = (
        catalog.filter(is_upcoming(as_of))
        .groupBy("categoria")
        .agg(F.count("*").alias("upcoming"))
    )
    joined = materialize(demand.join(supply, "categoria", "full").fillna(0))
    share_exprs = {
        share_col: F.coalesce(
            F.try_divide(count_col, joined.agg(F.sum(count_col)).scalar()), F.lit(0.0)
        )
        for share_col, count_col in [
            ("demand_share", "requests"),
            ("supply_share", "upcoming"),
        ]
    }
    return (
        joined.withColumns(share_exprs)
        .withColumn("requests_per_event", F.try_divide("requests", "upcoming"))
        .withColumn("underserved", F.col("demand_share") > F.col("supply_share"))
    )


def frequent_unmet_phrases(
    log: DataFrame, min_share: Decimal = MIN_PHRASE_SHARE
) -> DataFrame:
    """Find unigrams and bigrams that occur in at least ``min_share`` of uncategorized requests.

    Counts are exact.
    """
    uncategorized = filter_requests(log).filter(
        F.col("intent_categoria").isNull() & F.col("mensaje_raw").isNotNull()
    )
    phrases = eval_once(
        words("mensaje_raw"), lambda tokens: F.array_union(tokens, word_bigrams(tokens))
    )
    return (
        uncategorized.select(F.explode(phrases).alias("phrase"))
        .groupBy("phrase")
        .agg(F.count("*").alias("requests"))
        .filter(
            F.col("requests")
            >= uncategorized.agg(F.count("*") * F.lit(min_share)).scalar()
        )
        .select("phrase", F.size(F.split("phrase", " ")).alias("n_words"), "requests")
    )
