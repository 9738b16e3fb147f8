"""The audience queries in DuckDB SQL."""

from agendario.queries.common_sql import (
    AS_OF,
    REQUESTS,
    TIMED_REQUESTS,
    day,
    week,
    words,
)

_WITH_COHORT = f"""(
    SELECT chat_id, {week("ts")} AS week, min({week("ts")}) OVER (PARTITION BY chat_id) AS cohort
    FROM {TIMED_REQUESTS}
)"""

WEEKLY_REQUESTS = f"""
SELECT week AS semana, count(*) AS total_queries, count(DISTINCT chat_id) AS usuarios_unicos,
    count(DISTINCT chat_id) FILTER (week = cohort) AS usuarios_nuevos,
    count(DISTINCT chat_id) FILTER (week > cohort) AS usuarios_recurrentes
FROM {_WITH_COHORT} GROUP BY 1
"""

RETENTION = f"""
WITH activity AS (SELECT DISTINCT *, max(week) OVER () AS last_week FROM {_WITH_COHORT})
SELECT cohort, weeks_later, count(DISTINCT chat_id) AS cohort_size,
    count(*) FILTER (week - cohort = 7 * weeks_later) AS active_chats,
    active_chats / cohort_size AS retention
FROM (SELECT *, unnest(range((last_week - cohort) // 7 + 1))::INT AS weeks_later FROM activity)
GROUP BY 1, 2
"""


def _top_intent_sql(dimension: str) -> str:
    return f"""(
        SELECT chat_id, intent_{dimension} AS top_{dimension}
        FROM {TIMED_REQUESTS} WHERE intent_{dimension} IS NOT NULL GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY chat_id ORDER BY count(*) DESC, intent_{dimension}) = 1
    )"""


ACTIVITY_PROFILES = f"""
SELECT * FROM (
    SELECT chat_id, count(*) AS requests, min(ts) AS first_seen, max(ts) AS last_seen,
        count(DISTINCT {day("ts")}) AS active_days,
        1 + count(*) FILTER (ts > previous + INTERVAL 30 MINUTES) AS visits
    FROM (
        SELECT *, lag(ts) OVER (PARTITION BY chat_id ORDER BY ts) AS previous FROM {TIMED_REQUESTS}
    )
    GROUP BY 1
)
LEFT JOIN {_top_intent_sql("categoria")} USING (chat_id)
LEFT JOIN {_top_intent_sql("zona")} USING (chat_id)
"""

OUTCOME_FUNNEL = f"""
SELECT period, estado, count(*) AS interactions, count(DISTINCT chat_id) AS chats,
    count(*) / sum(count(*)) OVER (PARTITION BY period) AS share
FROM (
    SELECT chat_id, unnest(['total', {week("ts")}::VARCHAR]) AS period,
        CASE WHEN es_comando THEN 'comando' WHEN intent_ambiguo THEN 'repregunta'
            WHEN eventos_devueltos > 0 THEN 'respuesta' ELSE 'sin_resultados' END AS estado
    FROM queries_log
)
WHERE period IS NOT NULL GROUP BY 1, 2
"""

CLARIFICATION_RECOVERY = f"""
WITH turns AS (
    SELECT ts, intent_ambiguo,
        coalesce(lead(ts) OVER chat <= ts + INTERVAL 10 MINUTES, false) AS followed,
        coalesce(lead(intent_ambiguo) OVER chat, false) AS asks_again,
        lead(eventos_devueltos) OVER chat AS next_events
    FROM {TIMED_REQUESTS} WINDOW chat AS (PARTITION BY chat_id ORDER BY ts, id)
)
SELECT {day("ts")} AS dia, count(*) AS questions, count(*) FILTER (NOT followed) AS abandoned,
    count(*) FILTER (followed AND asks_again) AS still_ambiguous,
    count(*) FILTER (followed AND NOT asks_again) AS clarified,
    count(*) FILTER (followed AND NOT asks_again AND next_events > 0) AS answered
FROM turns WHERE intent_ambiguo GROUP BY 1
"""

POORLY_ANSWERED_INTENTS = f"""
SELECT *, sin_resultados / total AS empty_rate,
    rank() OVER (ORDER BY sin_resultados DESC) AS worst_rank
FROM (
    SELECT intent_categoria, intent_fecha, intent_zona, count(*) AS total,
        count(*) FILTER (eventos_devueltos > 0) AS con_resultados,
        count(*) FILTER (eventos_devueltos = 0) AS sin_resultados,
        count(DISTINCT chat_id) FILTER (eventos_devueltos = 0) AS chats_affected
    FROM {REQUESTS} WHERE intent_ambiguo IS NOT TRUE GROUP BY 1, 2, 3
)
"""

DEMAND_VS_COVERAGE = f"""
SELECT *, coalesce(requests / nullif(sum(requests) OVER (), 0), 0) AS demand_share,
    coalesce(upcoming / nullif(sum(upcoming) OVER (), 0), 0) AS supply_share,
    requests / nullif(upcoming, 0) AS requests_per_event, demand_share > supply_share AS underserved
FROM (
    SELECT categoria, count(chat_id) AS requests, count(DISTINCT chat_id) AS chats,
        count(link) AS upcoming
    FROM (
        SELECT intent_categoria AS categoria, chat_id FROM {REQUESTS}
        UNION ALL BY NAME
        SELECT categoria, link FROM eventos WHERE fecha_iso >= {AS_OF}
    )
    WHERE categoria IS NOT NULL GROUP BY 1
)
"""

UNMET_PHRASES = f"""
WITH unmet AS (
    SELECT id, {words("mensaje_raw")} AS words FROM {REQUESTS}
    WHERE intent_categoria IS NULL AND mensaje_raw IS NOT NULL
), positions AS (
    SELECT *, generate_subscripts(words, 1) AS i FROM unmet
), phrases AS (
    SELECT id, words[i] AS phrase, 1 AS n_words FROM positions
    UNION SELECT id, words[i - 1] || ' ' || words[i], 2 FROM positions WHERE i > 1
)
SELECT phrase, n_words, count(*) AS requests FROM phrases
GROUP BY 1, 2 HAVING 200 * count(*) >= (SELECT count(*) FROM unmet)
"""

EXACT_ACTIVE_USERS = f"""
WITH requests AS (SELECT chat_id, {day("ts")} AS day FROM {TIMED_REQUESTS})
SELECT dia, count(*) FILTER (day = dia) AS total_queries,
    count(DISTINCT chat_id) FILTER (day = dia) AS users_1d,
    count(DISTINCT chat_id) FILTER (day > dia - 7) AS users_7d,
    count(DISTINCT chat_id) AS users_30d
FROM (SELECT DISTINCT day AS dia FROM requests) JOIN requests ON day BETWEEN dia - 29 AND dia
GROUP BY 1
"""

SORTED_LATENCIES = f"""
SELECT dia, categoria, list(latencia_ms ORDER BY latencia_ms) AS latencies
FROM (
    SELECT {day("ts")} AS dia, coalesce(intent_categoria, 'sin_categoria') AS categoria, latencia_ms
    FROM {TIMED_REQUESTS} WHERE latencia_ms IS NOT NULL
)
GROUP BY CUBE (dia, categoria)
"""
