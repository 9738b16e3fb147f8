"""Parse the extractor's JSON responses into raw events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agendario.functions.columns import ColumnOrName, eval_once
from agendario.functions.strict_json import restore_number_literals, from_strict_json

EVENT_FIELDS = (
    "titulo",
    "fecha_original",
    "categoria",
    "ubicacion",
    "link",
    "descripcion",
)

_EVENT_ARRAY = f"array<struct<{', '.join(f'{name}: string' for name in EVENT_FIELDS)}>>"
_ASCII_SPACE = " \t\n\x0b\x0c\r"
_CODE_FENCES = r"(?i)\A```(?:json)?|```\z"


def response_events(response: ColumnOrName) -> Column:
    """Parse a response into events; null unless it is a JSON object or an array of only objects.

    A Markdown code fence around the JSON is accepted. Prose and truncated JSON are rejected.
    """
    json_text = F.regexp_replace(
        F.btrim(response, F.lit(_ASCII_SPACE)), _CODE_FENCES, ""
    )

    def restore_numbers(event: Column) -> Column:
        return F.struct(
            *[restore_number_literals(event[name]).alias(name) for name in EVENT_FIELDS]
        )

    def restore_if_valid(events: Column) -> Column:
        return F.when(
            F.forall(events, F.isnotnull), F.transform(events, restore_numbers)
        )

    return eval_once(
        from_strict_json(json_text, _EVENT_ARRAY, keep_digits=True), restore_if_valid
    )


def explode_events(df: DataFrame) -> DataFrame:
    """Explode the ``events`` column into one row per event, with a 1-based ``item_no``."""
    return _explode_outer(df).filter(F.col("item_no") > 0)


def parse_event_json(responses: DataFrame) -> DataFrame:
    """Return one ``'ok'`` row per parsed event and one ``'malformed'`` row per invalid response."""
    is_malformed = F.col("events").isNull()
    parsed = (
        responses.withColumn("events", response_events("response"))
        .withColumn("status", F.when(is_malformed, "malformed").otherwise("ok"))
        .withColumn("response", F.when(is_malformed, F.col("response")))
    )
    return _explode_outer(parsed).filter(
        (F.col("item_no") > 0) | (F.col("status") == "malformed")
    )


def _explode_outer(df: DataFrame) -> DataFrame:
    # An inner explode would make Spark infer a filter on the array and parse the JSON twice.
    other_columns = [name for name in df.columns if name != "events"]
    exploded = df.select(
        *other_columns, F.posexplode_outer("events").alias("_position", "_event")
    )
    item_no = F.coalesce(F.col("_position") + 1, F.lit(0)).alias("item_no")
    return exploded.select(*other_columns, item_no, "_event.*")
