"""DuckDB SQL queries for the streaming jobs' final output after all input is processed."""

from agendario.queries.catalog_sql import COMPLETE_OBSERVATIONS
from agendario.queries.chat_sql import ANSWERED_REQUESTS, with_intents
from agendario.queries.common_sql import REQUESTS, VALID_MESSAGES, day, percentage
from agendario.queries.errors_sql import HEALTH_CHECKS, HOURLY_ACTIVITY, ALERT_CTES

SERVED_REQUESTS = f"""
SELECT message_id, chat_id, first_ts, n_messages, text, comando, intent_categoria, intent_fecha,
    intent_zona, intent_ambiguo, estado, links
FROM {ANSWERED_REQUESTS}
"""

RATE_LIMIT_DECISIONS = f"""
WITH RECURSIVE messages AS MATERIALIZED (
    SELECT message_id, chat_id, ts,
        row_number() OVER (PARTITION BY chat_id ORDER BY ts, message_id) AS turn
    FROM {VALID_MESSAGES}
), walk AS (
    SELECT *, []::TIMESTAMPTZ[] AS counted FROM messages WHERE turn = 1
    UNION ALL
    SELECT m.*, list_filter(
        if(len(w.counted) < 20, list_append(w.counted, w.ts), w.counted),
        lambda earlier: earlier > m.ts - INTERVAL 1 HOUR
    )
    FROM walk w JOIN messages m ON m.chat_id = w.chat_id AND m.turn = w.turn + 1
)
SELECT message_id, chat_id, ts, len(counted)::INT AS used, used < 20 AS admitted,
    if(admitted, NULL, counted[1] + INTERVAL 1 HOUR) AS retry_at
FROM walk
"""

REPLY_TIMEOUTS = f"""
SELECT m.message_id, m.chat_id, m.ts, count(reply_id) AS unusable_replies
FROM {with_intents(VALID_MESSAGES)} m
LEFT JOIN agent_replies r
    ON r.chat_id = m.chat_id AND r.ts BETWEEN m.ts AND m.ts + INTERVAL 60 SECONDS
WHERE coalesce(intent_categoria, intent_fecha) IS NOT NULL
GROUP BY ALL HAVING count(*) FILTER (length(output) > 20) = 0
"""

LOGGED_ALERTS = f"""
{ALERT_CTES}
SELECT delivery_id, clave_error, ts, level, workflow, nodo, tipo, mensaje, detalle FROM alerts
"""

OUTAGES = f"""
WITH numbered AS (
    SELECT *, lead(ts) OVER checks AS next_ts, row_number() OVER checks
        - row_number() OVER (PARTITION BY service, ok ORDER BY ts, ping_id) AS island
    FROM {HEALTH_CHECKS} WINDOW checks AS (PARTITION BY service ORDER BY ts, ping_id)
), runs AS (
    SELECT service, list(numbered ORDER BY ts, ping_id) AS pings
    FROM numbered WHERE NOT ok GROUP BY service, island HAVING count(*) >= 3
)
SELECT pings[3].ping_id AS ping_id, service, pings[1].ts AS down_since, pings[3].ts AS alerted_at,
    len(pings) AS failures, pings[-1].next_ts AS recovered_at
FROM runs
"""

STREAMED_CATALOG = f"""
WITH sightings AS MATERIALIZED {COMPLETE_OBSERVATIONS},
updated AS (
    SELECT link, titulo, fecha_original, fecha_iso, ubicacion, descripcion, fetched_at AS scraped_at
    FROM sightings WHERE is_latest
    UNION ALL
    SELECT link, titulo, fecha_original, fecha_iso, ubicacion, descripcion, scraped_at
    FROM eventos ANTI JOIN sightings USING (link)
), kept AS (
    SELECT link, categoria, fuente, fuente_tipo FROM eventos
    UNION ALL
    SELECT link, categoria, fuente, fuente_tipo
    FROM sightings ANTI JOIN eventos USING (link) WHERE is_earliest
)
SELECT * FROM updated JOIN kept USING (link)
"""

DAILY_USAGE = f"""
SELECT {day("ts")} AS dia, count(*) AS total_queries, count(DISTINCT chat_id) AS usuarios_unicos,
    count(*) FILTER (eventos_devueltos > 0) AS con_resultados,
    count(*) FILTER (intent_ambiguo) AS repreguntas,
    round(avg(latencia_ms))::BIGINT AS latencia_promedio_ms
FROM {REQUESTS} GROUP BY 1
"""

HOURLY_ERROR_RATE = f"""
SELECT hour_start, count(level) AS errors, count(*) FILTER (level = 'ERROR') AS critical,
    count(chat_id) AS interactions, {percentage("errors", "interactions", 2)} AS error_rate_pct
FROM {HOURLY_ACTIVITY} GROUP BY 1
"""
