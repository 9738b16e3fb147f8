"""DuckDB SQL queries for the dashboard's KPI views."""

from agendario.queries.common_sql import AS_OF, REQUESTS, day, percentage

_ANSWERED_COUNT = "count(*) FILTER (eventos_devueltos > 0)"

DAILY_REQUESTS = f"""
SELECT {day("ts")} AS dia, count(*) AS total_queries, count(DISTINCT chat_id) AS usuarios_unicos
FROM {REQUESTS} GROUP BY 1
"""

CATEGORY_SHARES = f"""
SELECT coalesce(intent_categoria, 'sin_categoria') AS categoria, count(*) AS total,
    {percentage("count(*)", "sum(count(*)) OVER ()", 1)} AS porcentaje
FROM {REQUESTS} GROUP BY 1
"""

RESULT_RATE = f"""
SELECT sum(if(eventos_devueltos > 0, 1, 0))::BIGINT AS con_resultados,
    sum(if(eventos_devueltos = 0, 1, 0))::BIGINT AS sin_resultados, count(*) AS total,
    {percentage(_ANSWERED_COUNT, "count(*)", 1)} AS tasa_exito_pct
FROM {REQUESTS}
"""


def _percentile(ventile: int) -> str:
    position = f"(len(sorted) - 1) * {ventile}"
    lower = f"sorted[{position} // 20 + 1]"
    upper = f"sorted[({position} + 19) // 20 + 1]"
    return f"round_even(({lower} * 20 + ({upper} - {lower}) * ({position} % 20)) / 20, 0)::BIGINT"


DAILY_LATENCY = f"""
SELECT dia, round(list_avg(sorted))::BIGINT AS latencia_promedio_ms,
    {_percentile(10)} AS latencia_p50_ms, {_percentile(19)} AS latencia_p95_ms
FROM (
    SELECT {day("ts")} AS dia, list(latencia_ms::BIGINT ORDER BY latencia_ms) AS sorted
    FROM {REQUESTS} WHERE latencia_ms IS NOT NULL GROUP BY 1
)
"""

EVENTS_BY_SOURCE = f"""
SELECT fuente_resuelta AS fuente, count(*) AS apariciones,
    sum(eventos_devueltos)::BIGINT AS total_eventos_resueltos
FROM {REQUESTS} WHERE fuente_resuelta IS NOT NULL GROUP BY 1
"""

_SUMMARY_METRICS = f"""
    count(chat_id) AS total_queries, count(DISTINCT chat_id) AS usuarios_unicos_total,
    round(avg(latencia_ms))::BIGINT AS latencia_promedio_ms,
    {percentage(_ANSWERED_COUNT, "count(chat_id)", 1)} AS tasa_exito_pct,
    if(count(chat_id) > 0, count(*) FILTER (intent_ambiguo), NULL) AS total_repregunas
"""

KPI_SUMMARY = f"SELECT {_SUMMARY_METRICS} FROM {REQUESTS}"

KPI_SUMMARY_PER_COMMAND = f"""
SELECT command.id, command.ts, {_SUMMARY_METRICS}
FROM (
    SELECT id, ts FROM queries_log WHERE es_comando AND comando = '/metrics' AND ts IS NOT NULL
) command
LEFT JOIN {REQUESTS} request ON request.ts <= command.ts
GROUP BY 1, 2
"""

RECENT_ERROR_RATE = f"""
SELECT *, {percentage("total_errores_24h", "total_interacciones_24h", 2)} AS tasa_errores_pct
FROM (
    SELECT count(*) AS total_errores_24h,
        sum(if(level = 'ERROR', 1, 0))::BIGINT AS errores_criticos,
        sum(if(level = 'WARN', 1, 0))::BIGINT AS advertencias,
        (SELECT count(*) FROM {REQUESTS} WHERE ts >= {AS_OF} - INTERVAL 24 HOURS)
            AS total_interacciones_24h
    FROM errors_log WHERE ts >= {AS_OF} - INTERVAL 24 HOURS
)
"""

ERRORS_BY_TYPE = """
SELECT coalesce(e.tipo, 'desconocido') AS tipo, level, count(*) AS total, max(ts) AS ultimo_ocurrido
FROM errors_log e GROUP BY e.tipo, level
"""

ERRORS_BY_NODE = """
SELECT coalesce(e.nodo, 'desconocido') AS nodo, coalesce(e.workflow, 'desconocido') AS workflow,
    count(*) AS total_errores, max(ts) AS ultimo_ocurrido
FROM errors_log e GROUP BY e.nodo, e.workflow
"""

DAILY_ERRORS = f"""
SELECT {day("ts")} AS dia, count(*) AS total_errores,
    count(*) FILTER (level = 'ERROR') AS errores_criticos,
    count(*) FILTER (level = 'WARN') AS advertencias,
    count(*) FILTER (tipo = 'schema_change_sospechoso') AS schema_warnings,
    count(*) FILTER (tipo = 'llm_respuesta_invalida') AS llm_errors,
    count(*) FILTER (tipo = 'workflow_error') AS workflow_crashes
FROM errors_log GROUP BY 1
"""
