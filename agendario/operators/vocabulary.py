"""Substring matching of vocabulary terms against text, without a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from agendario.functions.columns import eval_once, or_empty
from agendario.operators.keyed import lookup

# Session setting for the largest vocabulary, in entries, that is inlined as a literal.
INLINE_TERMS_SETTING = "spark.agendario.maxInlineTerms"
MAX_INLINE_TERMS = 1000


def with_contained_terms(
    df: DataFrame, text: Column, vocabulary: DataFrame, output_col: str
) -> DataFrame:
    """Add a sorted array of the vocabulary rows whose ``term`` is a substring of ``text``.

    Null text matches no terms. A small vocabulary is inlined to avoid a shuffle. A larger one is
    joined to the substrings of each text.
    """
    limit = int(df.sparkSession.conf.get(INLINE_TERMS_SETTING, str(MAX_INLINE_TERMS)))
    entry = F.struct(*vocabulary.columns)
    entries = [
        row[0] for row in vocabulary.select(F.to_json(entry)).limit(limit + 1).collect()
    ]
    if len(entries) > limit:
        return _join_on_substrings(df, text, vocabulary, output_col)

    inlined = F.from_json(F.lit(f"[{','.join(entries)}]"), ArrayType(vocabulary.schema))

    def match_terms(value: Column) -> Column:
        return F.filter(
            F.sort_array(inlined), lambda item: value.contains(item["term"])
        )

    return df.withColumn(output_col, eval_once(text, match_terms))


def _join_on_substrings(
    df: DataFrame, text: Column, vocabulary: DataFrame, output_col: str
) -> DataFrame:
    term_lengths = vocabulary.agg(F.collect_set(F.length("term"))).scalar()
    starts = F.sequence(F.lit(1), F.length("text") - F.col("length") + 1)
    ngrams = F.transform(
        starts, lambda start: F.substring("text", start, F.col("length"))
    )
    substrings = (
        df.select(text.alias("text"))
        .distinct()
        .select(
            "text", F.sha2("text", 256).alias("_digest"), term_lengths.alias("lengths")
        )
        .withColumn("length", F.explode("lengths"))
        .filter(F.col("length") <= F.length("text"))
        .select("_digest", F.explode(F.array_distinct(ngrams)).alias("term"))
    )
    matches = (
        lookup(substrings, vocabulary, ["term"], "inner")
        .groupBy("_digest")
        .agg(
            F.sort_array(F.collect_list(F.struct(*vocabulary.columns))).alias(
                output_col
            )
        )
    )
    joined_df = lookup(
        df.withColumn("_digest", F.sha2(text, 256)), matches, ["_digest"]
    )
    return joined_df.withColumn(output_col, or_empty(output_col)).drop("_digest")
