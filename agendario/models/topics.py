"""Topic extraction for requests that needed a clarifying question."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agendario.analytics.usage import filter_requests
from agendario.functions.columns import (
    ColumnOrName,
    to_column,
    first_matching_label,
    is_true,
    or_empty,
)
from agendario.functions.text import word_bigrams, words
from agendario.operators.components import connected_components
from agendario.operators.keyed import first_per_key, lookup, top_per_key
from agendario.session import materialize

# Fallback topics for requests with no unmet demand: small talk, typo, zone only, no topic.
SMALL_TALK = "sin_pedido"
TYPO = "mal_escrito"
ZONE_ONLY = "solo_zona"
NO_TOPIC = "sin_tema"

# Minimum keyword support, as an absolute count of ambiguous requests.
MIN_KEYWORD_REQUESTS = 3

# Minimum lift in a keyword's uncategorized rate, as a fraction of the gap from baseline to 100%.
MIN_KEYWORD_LIFT = 0.8

# A typo is at least this many times rarer than its correct spelling. Also used for small talk,
# which includes a date or zone at least this many times less often than the baseline.
TYPO_FREQUENCY_RATIO = 5

WORDS_PER_NAME = 3
PHRASES_PER_TOPIC = 5


def assign_topics(log: DataFrame) -> DataFrame:
    """Return the ambiguous requests with their ``words`` and an assigned ``topic``.

    Keywords occur almost exclusively in uncategorized requests, unlike stop words and zones. A
    keyword is classified as small talk if it rarely appears with a date or zone, as a typo if it
    is a common word missing one letter, and otherwise as unmet demand. Demand keywords that
    usually co-occur form one topic, and each request is assigned the topic of its demand keyword
    with the highest support.
    """
    requests = materialize(
        filter_requests(log).select(
            "id",
            "chat_id",
            F.when(F.col("intent_ambiguo"), F.col("mensaje_raw")).alias("mensaje_raw"),
            "intent_zona",
            or_empty(words("mensaje_raw")).alias("words"),
            is_true("intent_ambiguo").alias("ambiguous"),
            F.col("intent_categoria").isNull().cast("int").alias("unserved"),
            F.coalesce("intent_fecha", "intent_zona")
            .isNotNull()
            .cast("int")
            .alias("planned"),
        )
    )
    keywords = materialize(_extract_keywords(requests))
    ambiguous = requests.filter("ambiguous").drop("ambiguous", "unserved", "planned")
    tokens = ambiguous.select(
        "id", F.posexplode(F.array_distinct("words")).alias("position", "word")
    )
    mentions = materialize(tokens.join(keywords, "word"))

    labelled = lookup(
        mentions,
        _name_unmet_demand_topics(mentions.filter(F.col("kind").isNull())),
        ["word"],
    )
    top_mentions = first_per_key(labelled, ["id"], ["kind", F.desc("support"), "word"])
    fallback_topic = F.when(F.col("intent_zona").isNotNull(), ZONE_ONLY).otherwise(
        NO_TOPIC
    )
    return ambiguous.join(top_mentions, "id", "left").select(
        *ambiguous.columns, F.coalesce("kind", "name", fallback_topic).alias("topic")
    )


def ambiguous_request_topics(log: DataFrame) -> DataFrame:
    """Summarize each topic with top bigrams and an example, unmet demand first, then by size."""
    assigned = materialize(assign_topics(log))
    topic_stats = assigned.groupBy("topic").agg(
        (~F.col("topic").isin(SMALL_TALK, TYPO, ZONE_ONLY, NO_TOPIC)).alias("is_wish"),
        F.count("*").alias("requests"),
        F.count_distinct("chat_id").alias("chats"),
        (F.count("intent_zona") / F.count("*")).alias("zone_share"),
    )
    bigrams = assigned.select(
        "topic", F.explode(word_bigrams(F.col("words"))).alias("phrase")
    )
    bigram_counts = bigrams.groupBy("topic", "phrase").count()
    phrases = (
        top_per_key(
            bigram_counts,
            ["topic"],
            [F.desc("count"), "phrase"],
            PHRASES_PER_TOPIC,
            "rank",
        )
        .groupBy("topic")
        .agg(_collect_ordered("rank", "phrase").alias("phrases"))
    )
    message_counts = assigned.groupBy(
        "topic", F.col("mensaje_raw").alias("example")
    ).count()
    examples = first_per_key(
        message_counts, ["topic"], [F.desc("count"), "example"]
    ).drop("count")
    return (
        topic_stats.withColumn(
            "share", F.col("requests") / assigned.agg(F.count("*")).scalar()
        )
        .join(phrases, "topic", "left")
        .join(examples, "topic")
        .withColumn("phrases", or_empty("phrases"))
        .orderBy(F.desc("is_wish"), F.desc("requests"), "topic")
    )


def _extract_keywords(requests: DataFrame) -> DataFrame:
    """Return each keyword with its ``support`` and ``kind`` (null for unmet demand)."""
    vocabulary = materialize(
        requests.withColumn("word", F.explode(F.array_distinct("words")))
        .groupBy("word")
        .agg(
            F.count("*").alias("uses"),
            F.count_if("ambiguous").alias("support"),
            F.avg("unserved").alias("unserved"),
            F.sum("planned").alias("planned"),
        )
    )
    uncategorized_rate, date_or_zone_rate = (
        requests.groupBy().avg("unserved", "planned").fillna(0).first()
    )
    has_high_lift = (
        F.col("unserved")
        >= uncategorized_rate + (1 - uncategorized_rate) * MIN_KEYWORD_LIFT
    )
    keywords = vocabulary.filter(
        has_high_lift & (F.col("support") >= MIN_KEYWORD_REQUESTS)
    )
    typos = _find_typos(keywords, vocabulary.filter(~has_high_lift)).withColumn(
        "is_typo", F.lit(True)
    )
    kind_rules = {
        SMALL_TALK: (F.col("planned") + 1) * TYPO_FREQUENCY_RATIO
        <= F.col("uses") * date_or_zone_rate,
        TYPO: F.col("is_typo"),
    }
    flagged = keywords.join(typos, "word", "left")
    return flagged.select(
        "word", "support", first_matching_label(kind_rules).alias("kind")
    )


def _find_typos(keywords: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Find keywords that match a much more frequent vocabulary word with one letter deleted.

    One deletion leaves the first or last half intact, so the halves are used as blocking keys.
    """

    def explode_blocking_keys(word_col: str, length: Column) -> Column:
        half_length = F.floor(length / 2).cast("int")
        halves = (
            substring_fn(word_col, half_length).alias("half")
            for substring_fn in (F.left, F.right)
        )
        return F.inline(
            F.array(*[F.struct(length.alias("length"), half) for half in halves])
        )

    frequent = vocabulary.filter(
        F.col("uses") >= TYPO_FREQUENCY_RATIO * MIN_KEYWORD_REQUESTS
    ).select("word", "uses")
    corrections = frequent.toDF("right", "right_uses").select(
        "*", explode_blocking_keys("right", F.length("right") - 1)
    )
    return (
        keywords.select("word", "uses", explode_blocking_keys("word", F.length("word")))
        .join(corrections, ["length", "half"])
        .filter(F.levenshtein("word", "right", 1) == 1)
        .filter(F.col("uses") * TYPO_FREQUENCY_RATIO <= F.col("right_uses"))
        .select("word")
        .distinct()
    )


def _name_unmet_demand_topics(mentions: DataFrame) -> DataFrame:
    """Map each demand ``word`` to a topic ``name``: the topic's top words by average position."""
    demand_words = materialize(
        mentions.groupBy("word", "support").agg(F.avg("position").alias("position"))
    )
    ordered_words = _collect_ordered("position", F.struct("word", "support"))
    adjacent_pairs = F.arrays_zip(
        F.col("wishes"), F.slice("wishes", 2, F.size("wishes"))
    )
    cooccurrences = (
        mentions.groupBy("id")
        .agg(ordered_words.alias("wishes"))
        .select(F.inline(adjacent_pairs).alias("a", "b"))
        .groupBy("a", "b")
        .count()
        .filter(
            F.col("b").isNotNull()
            & (2 * F.col("count") > F.greatest("a.support", "b.support"))
        )
    )
    components = connected_components(
        cooccurrences.select("a.word", "b.word").toDF("a", "b")
    )
    clustered = demand_words.join(components.toDF("word", "group"), "word", "left")
    clustered = materialize(clustered.withColumn("group", F.coalesce("group", "word")))
    topic_names = (
        top_per_key(
            clustered, ["group"], [F.desc("support"), "word"], WORDS_PER_NAME, "rank"
        )
        .groupBy("group")
        .agg(F.array_join(_collect_ordered("position", "word"), " ").alias("name"))
    )
    return clustered.join(topic_names, "group").select("word", "name")


def _collect_ordered(order_by: str, value: ColumnOrName) -> Column:
    return F.sort_array(
        F.collect_list(F.struct(order_by, to_column(value).alias("value")))
    )["value"]
