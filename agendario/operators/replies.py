"""Validate the chat model's replies and check their citations against the event catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agendario.functions.columns import is_true, deterministic_uuid
from agendario.functions.markup import citations
from agendario.functions.secrets import redact
from agendario.operators.keyed import lookup, anti_join
from agendario.sources.schemas import INVALID_REPLY_ERROR_TYPE

# A valid reply must be longer than this. Invalid replies are replaced with the fallback.
MIN_REPLY_LENGTH = 20
FALLBACK_REPLY = "Tuve un problema procesando tu pedido, probá de nuevo en un rato"


def is_valid_reply(
    min_length: int = MIN_REPLY_LENGTH, markers: Sequence[str] = ()
) -> Column:
    """Check that ``output`` exceeds ``min_length`` and contains one of ``markers``, if given."""
    is_valid = F.length("output") > min_length
    if markers:
        is_valid &= F.exists(
            F.lit(list(markers)), lambda marker: F.col("output").contains(marker)
        )
    return is_true(is_valid)


def validate_responses(
    replies: DataFrame, min_length: int = MIN_REPLY_LENGTH, markers: Sequence[str] = ()
) -> DataFrame:
    """Add ``valid`` and ``sent_text``, plus the error ``tipo`` and ``detalle`` if invalid."""
    is_valid = F.col("valid")
    return replies.withColumn("valid", is_valid_reply(min_length, markers)).withColumns(
        {
            "sent_text": F.when(is_valid, F.col("output")).otherwise(FALLBACK_REPLY),
            "tipo": F.when(~is_valid, INVALID_REPLY_ERROR_TYPE),
            "detalle": F.when(~is_valid, redact("output")),
        }
    )


def build_reply_errors(validated_df: DataFrame) -> DataFrame:
    """Convert invalid rows from ``validate_responses`` to error log rows with an ``origin_key``.

    A null ``reply_id`` indicates a message that the model never answered.
    """
    is_missing = F.col("reply_id").isNull()
    origin_key = F.when(
        is_missing, F.format_string("message:%d", "message_id")
    ).otherwise(F.col("reply_id").cast("string"))
    error_message = F.when(is_missing, "El modelo no respondió").otherwise(
        "Respuesta del modelo inválida"
    )
    return validated_df.filter(~F.col("valid")).select(
        origin_key.alias("origin_key"),
        deterministic_uuid(INVALID_REPLY_ERROR_TYPE, origin_key).alias("id"),
        "ts",
        F.lit("ERROR").alias("level"),
        F.lit("Asistente").alias("workflow"),
        F.lit("Validación de respuesta").alias("nodo"),
        "tipo",
        error_message.alias("mensaje"),
        "detalle",
    )


def check_grounding(replies: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count how many ``times`` each reply cites each ``link`` that is not in the catalog."""
    cited = replies.select(
        "reply_id", F.explode(citations("output")).alias("link"), "chat_id"
    )
    return (
        anti_join(cited, catalog, ["link"])
        .groupBy("reply_id", "link", "chat_id")
        .agg(F.count("*").alias("times"))
    )


def summarize_results(replies: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each reply's count of distinct cited catalog events and its most cited source."""
    links = F.explode_outer(F.array_distinct(citations("output")))
    cited = replies.select("reply_id", "message_id", links.alias("link"))
    sort_key = F.struct(-F.col("events"), "fuente")
    return (
        lookup(cited, catalog.select("link", "fuente"), ["link"])
        .groupBy("reply_id", "message_id", "fuente")
        .agg(F.count("fuente").alias("events"))
        .groupBy("reply_id", "message_id")
        .agg(
            F.sum("events").cast("int").alias("eventos_devueltos"),
            F.sum("events").cast("int").alias("resultado_count"),
            F.min_by("fuente", sort_key).alias("fuente_resuelta"),
        )
    )
