"""Group error messages by log template."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agendario.functions.secrets import mask_secrets, redact
from agendario.functions.text import normalize_whitespace, trim
from agendario.operators.keyed import first_per_key, lookup
from agendario.session import materialize

NO_MESSAGE = "<sin mensaje>"
WILDCARD = "<*>"

# (pattern, placeholder) pairs for the parts of a message that vary between errors with the same
# cause. Indented lines are stack frames.
MASKING_RULES = (
    (r"\R[ \t]+[^\r\n]*", ""),
    (r"\b\w++://\S+", "<url>"),
    (r"=[^\s&]+", "=<valor>"),
    (r"\b\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\b", "<id>"),
    (r"(?<![\w.-])[\w.-]*\w\.[a-z]{2,}+\b", "<host>"),
    (r"\b(?=\p{XDigit}*\d)(?=\p{XDigit}*[a-f])\p{XDigit}{8,}\b", "<id>"),
    (r"\d++(?:[.,:]\d++)*+", "<n>"),
)

# A span of up to MAX_VARIABLE_WORDS words becomes a template variable when at least MIN_VARIANTS
# messages differ only in that span.
MAX_VARIABLE_WORDS = 3
MIN_VARIANTS = 3


def assign_causes(errors_df: DataFrame) -> DataFrame:
    """Add a ``cause`` column with the template of each error's ``mensaje``.

    Regex rules mask stack frames, addresses, values and numbers to produce the ``shape`` column.
    Other variables, such as source names, are inferred from the masked messages.
    """
    masked_df = materialize(errors_df.withColumn("shape", _mask_message("mensaje")))
    templates_df = _learn_templates(masked_df.select("shape").distinct())
    return lookup(masked_df, templates_df, ["shape"]).withColumn(
        "cause", F.coalesce("cause", "shape")
    )


def error_cause_groups(errors_df: DataFrame) -> DataFrame:
    """Summarize each cause with counts, time range and a redacted example, most frequent first."""
    return (
        assign_causes(errors_df.select("ts", "level", "workflow", "mensaje"))
        .groupBy("cause")
        .agg(
            F.count("*").alias("errors"),
            F.count_if(F.col("level") == "ERROR").alias("critical"),
            F.count_distinct("mensaje").alias("distinct_messages"),
            F.count_distinct("workflow").alias("workflows"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
            redact(F.min("mensaje")).alias("example"),
        )
        .orderBy(F.desc("errors"), "cause")
    )


def _mask_message(message_col: str) -> Column:
    text = F.lower(mask_secrets(trim(message_col)))
    for pattern, placeholder in MASKING_RULES:
        text = F.regexp_replace(text, pattern, placeholder)
    return F.regexp_replace(
        F.coalesce(normalize_whitespace(text), F.lit("")), "^$", NO_MESSAGE
    )


def _learn_templates(masked_df: DataFrame) -> DataFrame:
    """Map each masked message (``shape``) to its most widely shared single-wildcard template.

    A template keeps at least half of the message's words, and at least two. Messages are grouped
    by cumulative hashes of the words before and after the wildcard to avoid pairwise comparison.
    """
    masked_df = masked_df.withColumns(
        {"words": F.split("shape", " "), "shape_id": F.sha2("shape", 256)}
    )
    size = F.col("size")
    start = F.col("start")
    width = F.col("width")
    asc_window = Window.partitionBy("shape_id").orderBy("start")
    desc_window = Window.partitionBy("shape_id").orderBy(F.desc("start"))
    preceding_frame = (Window.unboundedPreceding, -1)
    suffix_hashes = [
        F.lead("after", offset).over(asc_window) for offset in range(MAX_VARIABLE_WORDS)
    ]
    candidates_df = materialize(
        masked_df.withColumn("size", F.size("words"))
        .select("shape_id", "size", F.posexplode("words").alias("start", "word"))
        .withColumn("head", F.xxhash64(start, "word"))
        .withColumn("tail", F.xxhash64(size - start, "word"))
        .withColumn(
            "after", F.bit_xor("tail").over(desc_window.rowsBetween(*preceding_frame))
        )
        .withColumn(
            "before", F.bit_xor("head").over(asc_window.rowsBetween(*preceding_frame))
        )
        .withColumn("endings", F.array(*suffix_hashes))
        .withColumn("width", F.explode(F.sequence(F.lit(1), F.lit(MAX_VARIABLE_WORDS))))
        .filter((start + width <= size) & (size - width >= F.greatest(width, F.lit(2))))
        .withColumn("after", F.element_at("endings", width))
        .select("shape_id", "start", "width", "before", "after")
    )
    frequent_df = (
        candidates_df.groupBy("before", "after")
        .count()
        .filter(F.col("count") >= MIN_VARIANTS)
    )
    best_match_df = first_per_key(
        lookup(candidates_df, frequent_df, ["before", "after"], "inner"),
        ["shape_id"],
        [F.desc("count"), "width", "start"],
    )
    suffix = F.slice("words", start + width + 1, F.size("words"))
    template = F.concat_ws(" ", F.slice("words", 1, start), F.lit(WILDCARD), suffix)
    return masked_df.join(best_match_df, "shape_id").select(
        "shape", template.alias("cause")
    )
