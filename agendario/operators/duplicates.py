"""Detect duplicate events listed under different links."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agendario.functions.columns import or_empty
from agendario.functions.numbers import floor_div
from agendario.functions.text import trim_to_null, to_padded_words, words
from agendario.functions.times import utc_day
from agendario.operators.components import connected_components
from agendario.operators.keyed import lookup
from agendario.operators.pairing import join_across_sources
from agendario.session import materialize

MIN_TITLE_SIMILARITY = Fraction(7, 10)

# Titles with more words than this are indexed by single words to avoid generating too many pairs.
MAX_PAIRED_WORDS = 64


def duplicate_event_clusters(listings: DataFrame) -> DataFrame:
    """Cluster links that share a title, directly or transitively through title changes.

    Titles are compared by their normalized words. Returns each ``link`` with its cluster's minimum
    link and size. Links are connected to their title's minimum link to avoid an all-pairs join.
    """
    normalized = materialize(
        listings.select(
            trim_to_null("link").alias("link"), to_padded_words("titulo").alias("form")
        )
        .filter(F.col("link").isNotNull())
        .distinct()
    )
    titled_links = normalized.filter(F.col("form") != " ")
    min_links = titled_links.groupBy("form").agg(F.min("link").alias("b"))
    edges = lookup(titled_links, min_links, ["form"]).select(
        F.col("link").alias("a"), "b"
    )
    members = materialize(connected_components(edges).withColumnRenamed("node", "link"))
    clusters = members.groupBy("component").agg(
        F.min("link").alias("cluster_link"), F.count("*").alias("cluster_size")
    )
    return (
        normalized.select("link")
        .distinct()
        .join(lookup(members, clusters, ["component"]), "link", "left")
        .select(
            "link",
            F.coalesce("cluster_link", "link").alias("cluster_link"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )


def similar_event_pairs(
    catalog: DataFrame, threshold: Fraction = MIN_TITLE_SIMILARITY
) -> DataFrame:
    """Find all event pairs from different sources with the same UTC day and similar titles.

    Similarity is the Jaccard index of the titles' words, and the result is exact. Events are
    deduplicated by day and word set before comparison, then joined back to their links.
    """
    if not Fraction(1, 2) < threshold <= 1:
        raise ValueError("The similarity threshold must be above 1/2 and at most 1.")
    events = materialize(
        catalog.filter(F.col("fecha_iso").isNotNull())
        .select(
            "link",
            "fuente",
            utc_day("fecha_iso").alias("dia"),
            F.sort_array(F.array_distinct(words("titulo"))).alias("words"),
        )
        .filter(F.size("words") > 0)
        .withColumn("title", F.unhex(F.sha2(F.to_json(F.struct("dia", "words")), 256)))
    )
    single_source = F.when(F.min("fuente") == F.max("fuente"), F.min("fuente")).alias(
        "fuente"
    )
    titles = materialize(events.groupBy("title", "dia", "words").agg(single_source))

    def alias_as_other(df: DataFrame, *columns: str) -> DataFrame:
        return df.select("title", *columns).toDF(
            "other", *[f"other_{name}" for name in columns]
        )

    intersection_size = F.size(F.array_intersect("words", "other_words"))
    union_size = F.size("words") + F.size("other_words") - intersection_size
    exact_matches = titles.filter(F.col("fuente").isNull()).select(
        "title", "title", F.lit(1.0)
    )
    similar_pairs = (
        _find_candidate_pairs(titles, threshold)
        .join(titles, "title")
        .join(alias_as_other(titles, "words"), "other")
        .filter(intersection_size >= _ceil_fraction(union_size, threshold))
        .select("title", "other", (intersection_size / union_size).alias("similarity"))
        .union(exact_matches)
    )
    matched_events = materialize(similar_pairs).join(events.drop("words"), "title")
    return (
        join_across_sources(
            matched_events, alias_as_other(events, "link", "fuente"), ["other"]
        )
        .filter(
            (F.col("title") != F.col("other")) | (F.col("link") < F.col("other_link"))
        )
        .select(
            F.least("link", "other_link").alias("link_a"),
            F.greatest("link", "other_link").alias("link_b"),
            "dia",
            "similarity",
        )
    )


def _find_candidate_pairs(titles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate pairs (``title``, ``other``) covering all similar titles across sources.

    With words sorted by ascending frequency, two titles that share ``k`` words have their first
    two shared words in the prefixes that exclude the last ``k - 2`` words (the prefix filter of
    Wang, Li and Feng, SIGMOD 2012). Titles are therefore joined on signatures of two rare words.
    """
    occurrences = titles.select(
        "title", "dia", "fuente", F.explode("words").alias("word")
    )
    frequencies = occurrences.groupBy("dia", "word").count()
    frequency_sorted = materialize(
        lookup(occurrences, frequencies, ["dia", "word"])
        .groupBy("title", "dia", "fuente")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "word")))["word"].alias(
                "words"
            )
        )
        .withColumn("size", F.size("words"))
    )

    size = F.col("size")
    uses_word_pairs = size.between(2, MAX_PAIRED_WORDS)
    overlap_with_longer = _ceil_fraction(size, 2 * threshold / (1 + threshold))
    overlap_with_shorter = _ceil_fraction(size, threshold)
    shorter_signatures = F.when(
        uses_word_pairs, _prefix_word_pairs(overlap_with_longer)
    ).otherwise(_prefix(overlap_with_longer, 1))
    longer_signatures = F.concat(
        or_empty(
            F.when(
                overlap_with_shorter <= MAX_PAIRED_WORDS,
                _prefix_word_pairs(overlap_with_shorter),
            )
        ),
        or_empty(F.when(~uses_word_pairs, _prefix(overlap_with_shorter, 1))),
    )
    longer_titles = frequency_sorted.withColumn(
        "signature", F.explode(longer_signatures)
    ).drop("words")
    shorter_titles = frequency_sorted.select(
        "dia",
        F.explode(shorter_signatures).alias("signature"),
        F.col("title").alias("other"),
        F.col("fuente").alias("other_fuente"),
        size.alias("other_size"),
    )
    return (
        join_across_sources(longer_titles, shorter_titles, ["dia", "signature"])
        .filter(F.col("other_size").between(overlap_with_shorter, size))
        .filter((F.col("other_size") < size) | (F.col("other") < F.col("title")))
        .select("title", "other")
        .distinct()
    )


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    return -floor_div(-count.cast("bigint") * fraction.numerator, fraction.denominator)


def _prefix(overlap: Column, min_matches: int) -> Column:
    """Return the title prefix containing at least ``min_matches`` of any ``overlap`` words."""
    return F.slice("words", 1, (F.col("size") - overlap + min_matches).cast("int"))


def _prefix_word_pairs(overlap: Column) -> Column:
    prefix = _prefix(overlap, 2)

    def pair_with_preceding(word: Column, position: Column) -> Column:
        preceding_words = F.slice(prefix, 1, position)
        return F.transform(preceding_words, lambda other: F.concat_ws(" ", other, word))

    return F.flatten(F.transform(prefix, pair_with_preceding))
