"""DuckDB SQL versions of the queries over raw webhook deliveries."""

from agendario.queries.chat_sql import (
    with_catalog_answers,
    debounced_requests,
    ranked_matches,
    with_intents,
    with_inherited_intents,
    with_date_range,
)
from agendario.queries.common_sql import SPACE, day, millis_between, words
from agendario.queries.errors_sql import ALERT_CTES

_HAS_INTEGER_FIELDS = " AND ".join(
    f"json_type(document, '$.message.{path}') IN ('BIGINT', 'UBIGINT')"
    for path in ("message_id", "chat.id", "date")
)

_PARSED_DELIVERIES = f"""(
    SELECT try_cast(document ->> '$.message.message_id' AS BIGINT) AS message_id,
        document ->> '$.message.chat.id' AS chat_id,
        to_timestamp(try_cast(document ->> '$.message.date' AS BIGINT)) AS ts,
        document ->> '$.message.text' AS text, received_at, delivery_id
    FROM (SELECT *, if(json_valid(payload), payload, NULL) AS document FROM webhook_deliveries)
    WHERE {_HAS_INTEGER_FIELDS} AND json_type(document, '$.message.text') = 'VARCHAR'
        AND regexp_matches(text, '[^{SPACE}]')
)"""

RECEIVED_MESSAGES = f"""
SELECT * FROM {_PARSED_DELIVERIES}
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at, delivery_id) = 1
"""

DAILY_DELIVERIES = f"""
WITH messages AS MATERIALIZED ({RECEIVED_MESSAGES}),
kept AS (
    SELECT delivery_id, {millis_between("ts", "received_at")} AS delay, EXISTS (
        FROM messages other
        WHERE other.chat_id = m.chat_id AND other.ts > m.ts AND other.received_at < m.received_at
    ) AS overtaken
    FROM messages m
)
SELECT {day("d.received_at")} AS dia, count(delay) AS messages,
    count(message_id) - count(delay) AS redeliveries, count(*) - count(message_id) AS set_aside,
    count(*) FILTER (overtaken) AS out_of_order,
    round(quantile_cont(delay, 0.5), 2) AS delay_p50_ms,
    round(quantile_cont(delay, 0.95), 2) AS delay_p95_ms, max(delay) AS delay_max_ms
FROM webhook_deliveries d
LEFT JOIN {_PARSED_DELIVERIES} USING (delivery_id) LEFT JOIN kept USING (delivery_id)
GROUP BY 1
"""

_TURNS = f"""(
    SELECT * REPLACE (
        if(intent_fecha IN ('finde', 'semana')
            AND regexp_matches(line, ' (proximo|proxima|que viene) '),
            'next ' || intent_fecha, intent_fecha) AS intent_fecha
    ), intent_ambiguo AND intent_zona IS NULL AND contains(line, ' mas ') AS more,
    row_number() OVER (PARTITION BY chat_id ORDER BY first_ts, message_id) AS turn
    FROM (SELECT *, ' ' || array_to_string({words("text")}, ' ') || ' ' AS line FROM requests)
    WHERE NOT es_comando
)"""

RESOLVED_REQUESTS = f"""
WITH requests AS MATERIALIZED {with_intents(debounced_requests(f"({RECEIVED_MESSAGES})"))},
turns AS MATERIALIZED (
    SELECT *, max(if(more, NULL, turn)) OVER (PARTITION BY chat_id ORDER BY turn) AS head
    FROM {with_date_range(with_inherited_intents(_TURNS, "turn"), "fecha", "text", "first_ts")}
)
SELECT r.message_id, r.chat_id,
    CASE WHEN r.es_comando THEN 'comando' WHEN s.turn IS NULL THEN 'repregunta'
        WHEN t.more THEN 'mas' ELSE 'busqueda' END AS kind,
    s.message_id AS search_id, (t.turn - s.turn + 1)::INT AS page, s.categoria, s.zona,
    CASE s.fecha WHEN 'next finde' THEN s.monday + 5 WHEN 'next semana' THEN s.monday
        ELSE s.date_from END AS date_from,
    if(s.fecha IN ('next finde', 'next semana'), s.monday + 7, s.date_to) AS date_to
FROM requests r LEFT JOIN turns t USING (message_id)
LEFT JOIN turns s ON s.chat_id = t.chat_id AND s.turn = t.head AND NOT s.intent_ambiguo
"""

_ALL_MATCHES = ranked_matches(
    "(SELECT * FROM resolved WHERE page > 0)",
    "message_id",
    "categoria",
    "zona",
    limit=None,
)

PAGINATED_REPLIES = f"""
WITH resolved AS MATERIALIZED ({RESOLVED_REQUESTS})
SELECT message_id, chat_id, page,
    coalesce(list(link ORDER BY match_rank)
        FILTER (match_rank BETWEEN 8 * page - 7 AND 8 * page), []) AS links,
    CASE WHEN page IS NULL THEN kind WHEN links = [] THEN 'sin_resultados' ELSE 'respuesta' END
        AS estado,
    count(*) FILTER (match_rank > 8 * page) AS remaining
FROM resolved LEFT JOIN ({_ALL_MATCHES}) ON request_id = message_id
GROUP BY message_id, chat_id, page, kind
"""


def _run_no(received_at: str) -> str:
    return f"""CASE WHEN {received_at} < TIMESTAMPTZ '2024-01-12 17:00:00+00' THEN 1
        WHEN {received_at} < TIMESTAMPTZ '2024-01-24 15:00:00+00' THEN 2 ELSE 3 END"""


_RUN_BURSTS = debounced_requests(
    f"(SELECT *, {_run_no('received_at')} AS run_no FROM ({RECEIVED_MESSAGES}))",
    "chat_id, run_no",
)

STORED_RECORDS_BY_RUN = f"""
{ALERT_CTES}
SELECT 'request' AS kind, message_id AS source_id, run_no, chat_id, estado, links
FROM {with_catalog_answers(_RUN_BURSTS, "run_no, first_ts, message_id")}
UNION ALL
SELECT 'alert', delivery_id, {_run_no("ts")}, NULL, NULL, NULL FROM alerts
"""

DAILY_SERVICE_HEALTH = f"""
{ALERT_CTES}
SELECT {day("ts")} AS dia, count(chat_id) AS total_queries,
    count(DISTINCT chat_id) AS usuarios_unicos,
    count(*) FILTER (eventos_devueltos > 0) AS con_resultados,
    count(*) FILTER (intent_ambiguo) AS repreguntas, count(level) AS total_errores,
    count(*) FILTER (tipo = 'workflow_error') AS workflow_crashes
FROM (
    SELECT ts, chat_id, eventos_devueltos, intent_ambiguo FROM queries_log WHERE NOT es_comando
    UNION ALL BY NAME
    SELECT first_ts AS ts, chat_id, len(links) AS eventos_devueltos, intent_ambiguo
    FROM {with_catalog_answers(debounced_requests(f"({RECEIVED_MESSAGES})"))} WHERE NOT es_comando
    UNION ALL BY NAME SELECT ts, level, tipo FROM errors_log
    UNION ALL BY NAME SELECT ts, level, tipo FROM alerts
) GROUP BY 1
"""
