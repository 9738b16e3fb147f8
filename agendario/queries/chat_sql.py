"""DuckDB SQL queries for parsing and answering chat requests."""

from agendario.queries.common_sql import (
    MONTHS,
    SPACE,
    TIMED_REQUESTS,
    VALID_MESSAGES,
    day,
    fold_case_and_accents,
    infer_year,
    millis_between,
    month_number,
    normalize_text,
    trim_to_null,
    week,
    words,
)
from agendario.queries.replies_sql import REPLY_SUMMARIES

_INTENTS = "intent_categoria, intent_fecha, intent_zona"

# Expects each run of digits or letters to be wrapped in angle quotes, which mark token boundaries.
_NAMED_DAY = rf"«(\d\d?)»(?:/«(\d\d?)»(?:/«(\d{{4}})»)?| «de» «({MONTHS})»(?: «de» «(\d{{4}})»)?)"


def _with_commands(messages: str) -> str:
    return f"""(
    SELECT * EXCLUDE (token), token IN ('/start', '/help', '/metrics') AS es_comando,
        if(es_comando, token, NULL) AS comando
    FROM (SELECT *, lower(regexp_extract(text, '[^{SPACE}]+')) AS token FROM {messages})
)"""


def with_intents(messages: str) -> str:
    """Build a subquery that adds command and intent columns to the messages."""
    return rf"""(
    WITH texts AS (
        SELECT *, ' ' || array_to_string({words("text")}, ' ') || ' ' AS line
        FROM {_with_commands(messages)}
    ), terms AS (
        SELECT *, ' ' || array_to_string({words("term")}, ' ') || ' ' AS phrase
        FROM intent_rules WHERE len({words("term")}) > 0
    ), labels AS (
        SELECT message_id,
            arg_min(label, priority) FILTER (dimension = 'categoria') AS intent_categoria,
            arg_min(label, priority) FILTER (dimension = 'fecha') AS by_rule,
            arg_min(label, priority) FILTER (dimension = 'zona') AS intent_zona
        FROM texts JOIN terms ON contains(line, phrase) WHERE NOT es_comando GROUP BY 1
    )
    SELECT * EXCLUDE (line, by_rule),
        coalesce(by_rule, CASE WHEN NOT es_comando AND (
            regexp_matches(text, '(^|\D)\d\d?/\d\d?(\D|$)')
            OR regexp_matches(line, ' \d\d? de ({MONTHS}) ')
        ) THEN 'puntual' END) AS intent_fecha,
        NOT es_comando AND coalesce(intent_categoria, intent_fecha) IS NULL AS intent_ambiguo
    FROM texts LEFT JOIN labels USING (message_id)
)"""


def with_inherited_intents(turns: str, order_by: str) -> str:
    """Build a subquery that forward-fills missing intents from the chat's previous two turns."""
    filled_columns = ", ".join(
        f"coalesce(intent_{name}, lag(intent_{name}) OVER chat, lag(intent_{name}, 2) OVER chat)"
        f" AS {name}"
        for name in ("categoria", "fecha", "zona")
    )
    window = f"PARTITION BY chat_id ORDER BY {order_by}"
    return f"(SELECT *, {filled_columns} FROM {turns} WINDOW chat AS ({window}))"


def with_date_range(requests: str, intent_col: str, text_col: str, ts_col: str) -> str:
    """Build a subquery that adds each request's date range and the next ``monday``."""
    return rf"""(
    WITH matched AS (
        SELECT *, {day(ts_col)} AS today, {week(ts_col)} + 7 AS monday, regexp_extract(
            regexp_replace(coalesce({normalize_text(text_col)}, ''), '(\d+|\pL+)', '«\1»', 'g'),
            '{_NAMED_DAY}', ['day', 'month', 'year', 'month_name', 'named_year']
        ) AS said
        FROM {requests}
    ), named AS (
        SELECT *, try_cast(said.day AS INT) AS d,
            coalesce(try_cast(said.month AS INT), {month_number("said.month_name")}) AS m,
            coalesce(try_cast(said.year || said.named_year AS INT), {infer_year(ts_col, "m", "d")})
                AS y,
            if({intent_col} = 'puntual', try_cast(y || '-' || m || '-' || d AS DATE), NULL) AS named_day
        FROM matched
    )
    SELECT *,
        if({intent_col} = 'finde', greatest(today, monday - 2), coalesce(named_day, today))
            AS date_from,
        CASE WHEN {intent_col} = 'hoy' THEN today + 1 WHEN {intent_col} IN ('finde', 'semana') THEN monday
            ELSE named_day + 1 END AS date_to
    FROM named
)"""


def ranked_matches(
    requests: str, id_col: str, category_col: str, zone_col: str, limit: int | None = 10
) -> str:
    """Build a query that ranks matching events per request; unmatched requests get rank 0."""
    return f"""
    SELECT r.{id_col} AS request_id,
        count(link) OVER (PARTITION BY r.{id_col} ORDER BY fecha_iso, link)::INT AS match_rank,
        link, fecha_iso, fuente
    FROM (SELECT *, {fold_case_and_accents(zone_col)} AS zone FROM {requests}) r
    LEFT JOIN (
        SELECT *, {day("fecha_iso")} AS event_day, {fold_case_and_accents("ubicacion")} AS venue FROM eventos
    ) e ON event_day >= date_from AND event_day < coalesce(date_to, DATE '9999-12-31')
        AND (r.{category_col} IS NULL OR r.{category_col} = e.categoria)
        AND (zone IS NULL OR contains(venue, zone))
    QUALIFY match_rank <= {limit or "match_rank"}
"""


def debounced_requests(messages: str, group_keys: str = "chat_id") -> str:
    """Build a subquery that merges messages into requests per ``group_keys``.

    A gap of more than five seconds starts a new request.
    """
    return f"""(
    WITH flagged AS (
        SELECT *, ts > lag(ts) OVER (PARTITION BY {group_keys} ORDER BY ts) + INTERVAL 5 SECONDS
            AS starts
        FROM {messages}
    ), numbered AS (
        SELECT *, count(*) FILTER (starts) OVER (PARTITION BY {group_keys} ORDER BY ts) AS burst
        FROM flagged
    )
    SELECT first(m.message_id ORDER BY ts, m.message_id) AS message_id, {group_keys},
        min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_messages,
        string_agg(m.text, ' ' ORDER BY ts, m.message_id) AS text, list(m.message_id) AS parts
    FROM numbered m GROUP BY {group_keys}, burst
)"""


_DEBOUNCED_REQUESTS = debounced_requests(VALID_MESSAGES)

BUFFERED_REQUESTS = f"SELECT * EXCLUDE (parts) FROM {_DEBOUNCED_REQUESTS}"

COMMANDS = f"SELECT message_id, chat_id, es_comando, comando FROM {_with_commands(VALID_MESSAGES)}"

MESSAGE_INTENTS = f"""
SELECT message_id, {_INTENTS}, intent_ambiguo FROM {with_intents(VALID_MESSAGES)}
"""

AMBIGUITY_FLAGS = """
SELECT id,
    es_comando IS NOT TRUE AND intent_categoria IS NULL AND intent_fecha IS NULL AS intent_ambiguo,
    queries_log.intent_ambiguo AS as_logged
FROM queries_log
"""

MESSAGE_HISTORIES = f"""
SELECT id AS message_id, chat_id,
    coalesce(list({{'role': role, 'text': text}}) OVER (
        PARTITION BY chat_id ORDER BY ts, role DESC, id ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
    ), []) AS history
FROM (
    SELECT message_id AS id, chat_id, ts, 'user' AS role, text FROM {VALID_MESSAGES}
    UNION ALL
    SELECT reply_id, chat_id, ts, 'assistant', output FROM agent_replies WHERE output IS NOT NULL
)
QUALIFY role = 'user'
"""

INHERITED_INTENTS = f"""
SELECT id, chat_id, categoria, fecha, zona,
    [categoria, fecha, zona] IS DISTINCT FROM [{_INTENTS}] AS inherited
FROM {with_inherited_intents(TIMED_REQUESTS, "ts, id")}
"""

_LOGGED_RANGES = with_date_range(TIMED_REQUESTS, "intent_fecha", "mensaje_raw", "ts")

DATE_RANGES = f"SELECT id, date_from, date_to FROM {_LOGGED_RANGES}"

REQUEST_MATCHES = ranked_matches(
    f"(SELECT * FROM {_LOGGED_RANGES} WHERE coalesce(intent_categoria, intent_fecha) IS NOT NULL)",
    "id",
    "intent_categoria",
    "intent_zona",
)

WEEKEND_PICKS = f"""
SELECT chat_id, row_number() OVER (PARTITION BY chat_id ORDER BY fecha_iso, link)::INT AS pick_rank,
    link, titulo, categoria, fecha_iso
FROM (
    SELECT *, {fold_case_and_accents(trim_to_null("zona"))} AS zone FROM user_preferences
    QUALIFY row_number() OVER (PARTITION BY chat_id ORDER BY saved_at DESC, pref_id DESC) = 1
)
JOIN eventos ON list_contains(categorias_favoritas, categoria)
    AND (zone IS NULL OR contains({fold_case_and_accents("ubicacion")}, zone))
WHERE {day("fecha_iso")} IN (DATE '2024-02-03', DATE '2024-02-04')
QUALIFY pick_rank <= 8
"""


def with_catalog_answers(
    buffered_requests: str, order_by: str = "first_ts, message_id"
) -> str:
    """Build a subquery that adds intents and a catalog answer to each buffered request."""
    turns = with_inherited_intents(
        "(SELECT * FROM requests WHERE NOT es_comando)", order_by
    )
    unambiguous_turns = f"(SELECT * FROM {turns} WHERE NOT intent_ambiguo)"
    searches = with_date_range(unambiguous_turns, "fecha", "text", "first_ts")
    return f"""(
    WITH requests AS MATERIALIZED {with_intents(buffered_requests)},
    found AS (
        SELECT request_id AS message_id, list(link ORDER BY match_rank) AS matches
        FROM ({ranked_matches(searches, "message_id", "categoria", "zona")})
        WHERE match_rank > 0 GROUP BY 1
    )
    SELECT *,
        CASE WHEN es_comando THEN 'comando' WHEN intent_ambiguo THEN 'repregunta'
            WHEN matches IS NULL THEN 'sin_resultados' ELSE 'respuesta' END AS estado,
        coalesce(matches[1:8], []) AS links, greatest(len(matches) - 8, 0)::INT AS remaining
    FROM requests LEFT JOIN found USING (message_id)
)"""


ANSWERED_REQUESTS = with_catalog_answers(_DEBOUNCED_REQUESTS)

CATALOG_ANSWERS = (
    f"SELECT message_id, chat_id, estado, links, remaining FROM {ANSWERED_REQUESTS}"
)

MODEL_INTERACTIONS = f"""
WITH requests AS MATERIALIZED {with_intents(_DEBOUNCED_REQUESTS)},
last_replies AS (
    SELECT request_id AS message_id, max(reply_id) AS reply_id
    FROM (
        SELECT requests.message_id AS request_id, unnest(parts) AS message_id
        FROM requests WHERE NOT es_comando AND NOT intent_ambiguo
    ) JOIN agent_replies USING (message_id) GROUP BY 1
)
SELECT q.message_id, q.chat_id, first_ts AS ts, text AS mensaje_raw, es_comando, comando,
    {_INTENTS}, intent_ambiguo,
    CASE WHEN es_comando THEN 'comando' WHEN intent_ambiguo THEN 'repregunta'
        WHEN length(output) > 20 THEN 'respuesta' ELSE 'error_llm' END AS estado,
    if(estado = 'respuesta', s.eventos_devueltos, 0) AS eventos_devueltos,
    if(estado = 'respuesta', s.resultado_count, 0) AS resultado_count,
    if(estado = 'respuesta', s.fuente_resuelta, NULL) AS fuente_resuelta,
    {millis_between("first_ts", "r.ts")} AS latencia_ms, tokens_in, tokens_out
FROM requests q LEFT JOIN last_replies USING (message_id)
LEFT JOIN agent_replies r USING (reply_id) LEFT JOIN ({REPLY_SUMMARIES}) s USING (reply_id)
"""
