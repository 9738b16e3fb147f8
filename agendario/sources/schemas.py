"""Explicit schemas for all input tables. Readers never use schema inference."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import Enum, auto

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Standard event categories. Not enforced by table constraints.
CATEGORIES = ("shows", "electronica", "cultura", "gastronomia", "deportes")
NO_CATEGORY = "sin_categoria"

# Error log severity levels, and the error type for each of the log's three producers.
LEVELS = ("INFO", "WARN", "ERROR")
WORKFLOW_ERROR_TYPE = "workflow_error"
INVALID_REPLY_ERROR_TYPE = "llm_respuesta_invalida"
LOW_YIELD_ERROR_TYPE = "schema_change_sospechoso"

# Labels for a missing value and for a missing source.
UNKNOWN = "desconocido"
UNKNOWN_SOURCE = "desconocida"


class GeneratedDefault(Enum):
    """Column defaults generated at load time."""

    UUID = auto()
    NOW = auto()


@dataclass(frozen=True)
class Table:
    """A table's name, schema and constraints.

    ``key`` is the primary key and ``time_column`` is the event time. ``required``, ``unique``
    and ``allowed`` are insert constraints. A ``shared`` log has multiple producers.
    """

    name: str
    ddl: str
    key: tuple[str, ...]
    time_column: str | None = None
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)
    shared: bool = False

    @property
    def types(self) -> dict[str, str]:
        """A mapping of column name to data type."""
        return dict(definition.split(maxsplit=1) for definition in self.ddl.split(", "))

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return list(self.types)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` in schema order, cast to their declared types."""
        return df.select(
            *[F.col(name).cast(dtype) for name, dtype in self.types.items()]
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this table's schema."""
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.types.items()
        ]
        return spark.range(1).selectExpr(*null_exprs).limit(0)


EVENTOS = Table(
    "eventos",
    "id string, titulo string, fecha_original string, fecha_iso timestamp, categoria string, "
    "ubicacion string, link string, fuente string, descripcion string, scraped_at timestamp, "
    "fuente_tipo string",
    key=("id",),
    required=("id", "titulo", "categoria", "link", "fuente"),
    unique=("id", "link"),
    defaults={
        "id": GeneratedDefault.UUID,
        "scraped_at": GeneratedDefault.NOW,
        "fuente_tipo": "http",
    },
)

QUERIES_LOG = Table(
    "queries_log",
    "id string, ts timestamp, chat_id string, mensaje_raw string, intent_categoria string, "
    "intent_fecha string, intent_zona string, intent_ambiguo boolean, eventos_devueltos int, "
    "latencia_ms int, fuente_resuelta string, resultado_count int, tokens_in int, "
    "tokens_out int, es_comando boolean, comando string",
    key=("id",),
    time_column="ts",
    required=("id", "chat_id"),
    unique=("id",),
    defaults={
        "id": GeneratedDefault.UUID,
        "ts": GeneratedDefault.NOW,
        "intent_ambiguo": False,
        "eventos_devueltos": 0,
        "resultado_count": 0,
        "es_comando": False,
    },
)

ERRORS_LOG = Table(
    "errors_log",
    "id string, ts timestamp, level string, workflow string, nodo string, tipo string, "
    "mensaje string, detalle string",
    key=("id",),
    time_column="ts",
    required=("id", "level"),
    unique=("id",),
    allowed={"level": LEVELS},
    defaults={"id": GeneratedDefault.UUID, "ts": GeneratedDefault.NOW},
    shared=True,
)

FETCHES = Table(
    "fetches",
    "fetch_id bigint, run_id bigint, fuente string, fuente_tipo string, categoria string, "
    "url string, fetched_at timestamp, http_status int, body string",
    key=("fetch_id",),
    time_column="fetched_at",
)

EXTRACTOR_OUTPUTS = Table(
    "extractor_outputs",
    "output_id bigint, fetch_id bigint, responded_at timestamp, response string",
    key=("output_id",),
    time_column="responded_at",
)

SCRAPED_EVENTS = Table(
    "scraped_events",
    "item_id bigint, run_id bigint, fetched_at timestamp, fuente string, fuente_tipo string, "
    "titulo string, fecha_original string, categoria string, ubicacion string, link string, "
    "descripcion string",
    key=("item_id",),
    time_column="fetched_at",
)

CHAT_MESSAGES = Table(
    "chat_messages",
    "message_id bigint, chat_id string, ts timestamp, text string",
    key=("message_id",),
    time_column="ts",
)

AGENT_REPLIES = Table(
    "agent_replies",
    "reply_id bigint, message_id bigint, chat_id string, ts timestamp, prompt_version string, "
    "output string, tokens_in int, tokens_out int",
    key=("reply_id",),
    time_column="ts",
)

INTENT_RULES = Table(
    "intent_rules",
    "priority bigint, dimension string, term string, label string",
    key=("priority",),
)

USER_PREFERENCES = Table(
    "user_preferences",
    "pref_id bigint, chat_id string, saved_at timestamp, categorias_favoritas array<string>, "
    "zona string",
    key=("pref_id",),
    time_column="saved_at",
)

ERROR_PAYLOADS = Table(
    "error_payloads",
    "delivery_id bigint, received_at timestamp, payload string",
    key=("delivery_id",),
    time_column="received_at",
)

HEALTH_PINGS = Table(
    "health_pings",
    "ping_id bigint, service string, ts timestamp, http_status int, response_ms int",
    key=("ping_id",),
    time_column="ts",
)

WEBHOOK_DELIVERIES = Table(
    "webhook_deliveries",
    "delivery_id bigint, received_at timestamp, payload string",
    key=("delivery_id",),
    time_column="received_at",
)

SITE_PAGES = Table(
    "site_pages",
    "page_id bigint, fuente string, fuente_tipo string, url string, fetched_at timestamp, "
    "body string",
    key=("page_id",),
    time_column="fetched_at",
)
