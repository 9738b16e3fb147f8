"""Intent classification for requests: category, date and zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agendario.functions.dates import MONTH_NAME_PATTERN, parse_requested_date
from agendario.functions.text import to_padded_words
from agendario.functions.times import local_day
from agendario.operators.messages import route_commands
from agendario.operators.timeline import Timeline
from agendario.operators.vocabulary import with_contained_terms

DIMENSIONS = ("categoria", "fecha", "zona")
INTENT_COLUMNS = tuple(f"intent_{dimension}" for dimension in DIMENSIONS)

# Number of previous chat turns that the assistant uses as context.
MEMORY_TURNS = 2

WEEKEND_DAYS = 2

_SLASH_DATE = r"(?<!\d)\d\d?/\d\d?(?!\d)"
_WORD_DATE = rf" \d\d? de (?:{MONTH_NAME_PATTERN}) "


def classify_intent(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Route commands, classify the three intents of non-command messages and flag ambiguity.

    A rule matches if its term's words occur consecutively in ``text``, ignoring case and accents.
    For each dimension, the matching rule with the lowest priority value sets the label. Text
    that matches no date rule but contains an explicit date gets the ``'puntual'`` date intent.
    """
    vocabulary = rules.select(
        "priority", "dimension", "label", to_padded_words("term").alias("term")
    ).filter(F.col("term") != " ")
    routed = route_commands(messages).withColumn(
        "_words", F.when(~F.col("es_comando"), to_padded_words("text"))
    )
    matched = with_contained_terms(routed, F.col("_words"), vocabulary, "_rules")

    def get_best_label(dimension: str) -> Column:
        return F.get(
            F.filter("_rules", lambda rule: rule["dimension"] == dimension), 0
        )["label"]

    intents = {
        f"intent_{dimension}": get_best_label(dimension) for dimension in DIMENSIONS
    }
    has_explicit_date = F.col("text").rlike(_SLASH_DATE) | F.col("_words").rlike(
        _WORD_DATE
    )
    explicit_date_intent = F.when(~F.col("es_comando") & has_explicit_date, "puntual")
    intents["intent_fecha"] = F.coalesce(intents["intent_fecha"], explicit_date_intent)
    return flag_ambiguous(matched.withColumns(intents).drop("_words", "_rules"))


def is_unambiguous() -> Column:
    """Check whether a request has a category or date. A zone alone is not enough to search."""
    return F.col("intent_categoria").isNotNull() | F.col("intent_fecha").isNotNull()


def flag_ambiguous(intents: DataFrame) -> DataFrame:
    """Set ``intent_ambiguo`` on the requests that need a clarifying question."""
    return intents.withColumn(
        "intent_ambiguo", ~F.col("es_comando").eqNullSafe(True) & ~is_unambiguous()
    )


def carry_forward_intent(
    turns: DataFrame,
    order_by: Sequence[str] = ("ts", "id"),
    n_turns: int = MEMORY_TURNS,
    keys: Sequence[str] = ("chat_id",),
) -> DataFrame:
    """Add ``categoria``, ``fecha`` and ``zona``, forward-filled from the last ``n_turns`` turns.

    Only explicit intents propagate, not inherited ones. ``inherited`` flags filled rows.
    """
    timeline = Timeline.of(turns, keys, order_by).with_previous(
        "_turns", INTENT_COLUMNS, n_turns
    )
    filled_intents = {
        dimension: F.coalesce(
            intent_col,
            F.try_element_at(F.array_compact(f"_turns.{intent_col}"), F.lit(-1)),
        )
        for dimension, intent_col in zip(DIMENSIONS, INTENT_COLUMNS)
    }
    return (
        timeline.rows.withColumns(filled_intents)
        .withColumn("inherited", F.struct(*DIMENSIONS) != F.struct(*INTENT_COLUMNS))
        .drop("_turns")
    )


def resolve_date_range(
    requests: DataFrame,
    intent_col: str = "intent_fecha",
    text_col: str = "mensaje_raw",
    ts_col: str = "ts",
    time_zone: str = "UTC",
    weekend_days: int = WEEKEND_DAYS,
) -> DataFrame:
    """Add the search date range, from ``date_from`` (inclusive) to ``date_to`` (exclusive).

    ``'hoy'`` is the request date, ``'finde'`` and ``'semana'`` are the remainder of its weekend
    and week, and ``'puntual'`` is the date parsed from the text. Any other intent gives an
    open-ended range that starts on the request date and has a null ``date_to``.
    """
    intent = F.col(intent_col)
    today = local_day(ts_col, time_zone)
    explicit_date = F.col("_named_day")
    next_monday = F.next_day(today, "Monday")
    weekend_start = F.greatest(today, F.date_sub(next_monday, weekend_days))
    date_from = F.when(intent == "finde", weekend_start).otherwise(
        F.coalesce(explicit_date, today)
    )
    date_to = (
        F.when(intent == "hoy", F.date_add(today, 1))
        .when(intent.isin("finde", "semana"), next_monday)
        .otherwise(F.date_add(explicit_date, 1))
    )
    return (
        requests.withColumn(
            "_named_day",
            F.when(intent == "puntual", parse_requested_date(text_col, ts_col)),
        )
        .withColumns({"date_from": date_from, "date_to": date_to})
        .drop("_named_day")
    )
