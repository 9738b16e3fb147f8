"""DuckDB SQL queries over crashes, the error log and health checks."""

from agendario.queries.common_sql import (
    REQUESTS,
    day,
    mask_credentials,
    percentage,
    truncate_timestamp,
)


def _json_field_or_default(path: str, default: str = "desconocido") -> str:
    field_expr = f"(document ->> '$.{path}')"
    return f"""CASE
        WHEN json_type(document, '$.{path}') <> 'VARCHAR' AND {field_expr} IN ('false', '0', '0.0')
            THEN '{default}'
        ELSE coalesce(nullif({field_expr}, ''), '{default}') END"""


FLATTENED_ERROR_PAYLOADS = f"""
SELECT delivery_id, {truncate_timestamp("millisecond", "received_at")} AS ts,
    {_json_field_or_default("workflow.name")} AS workflow,
    {_json_field_or_default("execution.error.node.name")} AS nodo,
    {_json_field_or_default("execution.error.message", "sin mensaje")} AS mensaje,
    {_json_field_or_default("execution.id")} AS execution_id
FROM (SELECT *, if(json_valid(payload), payload, NULL) AS document FROM error_payloads)
"""

REDACTED_ERRORS = f"""
SELECT id, left(new_mensaje, 300) AS mensaje, left(new_detalle, 300) AS detalle,
    (new_mensaje IS DISTINCT FROM e.mensaje) OR (new_detalle IS DISTINCT FROM e.detalle) AS masked
FROM (
    SELECT *, {mask_credentials("mensaje")} AS new_mensaje, {mask_credentials("detalle")} AS new_detalle FROM errors_log
) e
"""

_WORKFLOW_ERRORS = rf"""
SELECT *, regexp_replace(workflow || '::' || nodo, '[\t-\r\p{{Z}}\x{{FEFF}}]', '_', 'g')
        AS clave_error,
    'ERROR' AS level, 'workflow_error' AS tipo, 'execution_id:' || execution_id AS detalle,
    concat_ws(
        chr(10), '⚠️ *Falló un workflow*', '', '📋 *Workflow:* ' || workflow,
        '🔴 *Nodo:* ' || nodo, '💬 *Mensaje:* ' || mensaje,
        '🕐 *Timestamp:* ' || strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ'),
        '🆔 *Execution ID:* ' || execution_id
    ) AS texto
FROM (SELECT * REPLACE (left({mask_credentials("mensaje")}, 300) AS mensaje) FROM ({FLATTENED_ERROR_PAYLOADS}))
"""

ERROR_SIGNATURES = (
    f"SELECT delivery_id, workflow, nodo, clave_error FROM ({_WORKFLOW_ERRORS})"
)

ALERT_TEXTS = f"SELECT delivery_id, texto FROM ({_WORKFLOW_ERRORS})"

# For each error key, recursively select the first crash at least an hour after the previous alert.
ALERT_CTES = f"""
WITH RECURSIVE crashes AS MATERIALIZED ({_WORKFLOW_ERRORS}),
instants AS (SELECT clave_error, ts, min(delivery_id) AS delivery_id FROM crashes GROUP BY ALL),
jumps AS MATERIALIZED (
    SELECT here.delivery_id, later.delivery_id AS next_id
    FROM instants here ASOF JOIN instants later
        ON here.clave_error = later.clave_error AND here.ts + INTERVAL 1 HOUR <= later.ts
),
chain AS (
    SELECT arg_min(delivery_id, ts) AS delivery_id FROM instants GROUP BY clave_error
    UNION ALL SELECT next_id FROM chain JOIN jumps USING (delivery_id)
),
alerts AS (SELECT * FROM crashes SEMI JOIN chain USING (delivery_id))
"""

THROTTLED_ERRORS = f"""
{ALERT_CTES}
SELECT c.delivery_id, c.ts, c.clave_error, c.delivery_id <> a.delivery_id AS silenciado,
    if(silenciado, (epoch_ms(a.ts) + 3600000 - epoch_ms(c.ts) + 30000) // 60000, NULL)::INT
        AS minutos_restantes
FROM crashes c ASOF JOIN alerts a ON c.clave_error = a.clave_error AND c.ts >= a.ts
"""

SENT_ALERTS = f"""
{ALERT_CTES}
SELECT delivery_id, ts, level, workflow, nodo, tipo, mensaje, detalle, texto FROM alerts
"""

ALERT_OUTBOX = f"""
{ALERT_CTES}
SELECT delivery_id::VARCHAR AS message_key, ts, 'admin' AS chat_id, texto AS text,
    'Markdown' AS parse_mode
FROM alerts
"""

ALERT_LOG_ROWS = f"""
{ALERT_CTES}
SELECT ts, level, workflow, nodo, tipo, mensaje, detalle FROM alerts
"""

HOURLY_ACTIVITY = f"""(
    SELECT {truncate_timestamp("hour", "ts")} AS hour_start, level, chat_id
    FROM (SELECT ts, level FROM errors_log UNION ALL BY NAME SELECT ts, chat_id FROM {REQUESTS})
    WHERE ts IS NOT NULL
)"""

ERROR_RATE_HISTORY = f"""
SELECT hour_start + to_hours(later) AS as_of, count(level) AS errors,
    count(*) FILTER (level = 'ERROR') AS critical, count(*) FILTER (level = 'WARN') AS warnings,
    count(chat_id) AS interactions, {percentage("errors", "interactions", 2)} AS error_rate_pct
FROM (SELECT *, unnest(range(1, 25)) AS later FROM {HOURLY_ACTIVITY}) GROUP BY 1
"""

INCIDENT_IMPACT = f"""
WITH flagged AS (
    SELECT *, ts > lag(ts) OVER node + INTERVAL 1 HOUR AS starts
    FROM errors_log WHERE level = 'ERROR' AND ts IS NOT NULL
    WINDOW node AS (PARTITION BY workflow, nodo ORDER BY ts)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY workflow, nodo ORDER BY ts) AS incident
    FROM flagged
), incidents AS (
    SELECT workflow, nodo, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS errors
    FROM numbered GROUP BY workflow, nodo, incident HAVING count(*) >= 2
)
SELECT incidents.*, count(id) AS interactions,
    count(*) FILTER (eventos_devueltos = 0) AS empty_answers, avg(latencia_ms) AS mean_latency_ms
FROM incidents LEFT JOIN {REQUESTS} ON ts BETWEEN started_at AND ended_at GROUP BY ALL
"""

HEALTH_CHECKS = """(
    SELECT DISTINCT *, coalesce(http_status BETWEEN 200 AND 299, false) AS ok FROM health_pings
)"""

DAILY_UPTIME = f"""
WITH numbered AS (
    SELECT *, {day("ts")} AS dia,
        row_number() OVER (PARTITION BY service, dia ORDER BY ts, ping_id)
        - row_number() OVER (PARTITION BY service, dia, ok ORDER BY ts, ping_id) AS island
    FROM {HEALTH_CHECKS}
)
SELECT service, dia, count(*) AS pings, count(*) FILTER (NOT ok) AS failures,
    count(*) FILTER (ok) / count(*) AS uptime,
    96 - count(DISTINCT epoch_us(ts) // 900000000) AS missed_slots,
    max(if(ok, 0, island_size)) AS longest_failure_run,
    avg(response_ms) FILTER (ok) AS mean_response_ms
FROM (SELECT *, count(*) OVER (PARTITION BY service, dia, ok, island) AS island_size FROM numbered)
GROUP BY 1, 2
"""
