"""DuckDB SQL queries over the chat model's replies."""

from agendario.queries.common_sql import (
    VALID_MESSAGES,
    citations,
    day,
    mask_credentials,
    millis_between,
    truncate_timestamp,
)

_IS_VALID_REPLY = "coalesce(length(output) > 20, false)"

VALIDATED_REPLIES = f"""
SELECT reply_id, chat_id, {_IS_VALID_REPLY} AS valid,
    if(valid, output, 'Tuve un problema procesando tu pedido, probá de nuevo en un rato')
        AS sent_text,
    if(valid, NULL, 'llm_respuesta_invalida') AS tipo,
    if(valid, NULL, left({mask_credentials("output")}, 300)) AS detalle
FROM agent_replies
"""

_CITED_LINKS = f"(SELECT reply_id, chat_id, unnest({citations('output')}) AS link FROM agent_replies)"

UNGROUNDED_LINKS = f"""
SELECT reply_id, link, chat_id, count(*) AS times
FROM {_CITED_LINKS} WHERE link NOT IN (SELECT link FROM eventos) GROUP BY ALL
"""

REPLY_SUMMARIES = f"""
WITH by_source AS (
    SELECT reply_id, fuente, count(DISTINCT link) AS events
    FROM {_CITED_LINKS} JOIN eventos USING (link) GROUP BY ALL
)
SELECT reply_id, message_id, coalesce(sum(events), 0)::INT AS eventos_devueltos,
    eventos_devueltos AS resultado_count,
    first(fuente ORDER BY events DESC, fuente) AS fuente_resuelta
FROM agent_replies LEFT JOIN by_source USING (reply_id) GROUP BY 1, 2
"""

FORMAT_AUDIT = f"""
SELECT dia, prompt_version, count(*) AS replies, count(*) FILTER (long) AS too_long,
    count(*) FILTER (many) AS too_many, count(*) FILTER (html) AS with_html,
    count(*) FILTER (NOT (long OR many OR html)) AS compliant
FROM (
    SELECT {day("ts")} AS dia, prompt_version, length(output) > 4000 AS long,
        len({citations("output")}) > 8 AS many, regexp_matches(output, '(?s)</?[A-Za-z].*>') AS html
    FROM agent_replies WHERE output IS NOT NULL
)
GROUP BY 1, 2
"""

PROMPT_COMPARISON = f"""
SELECT prompt_version, count(*) AS replies, count(DISTINCT chat_id) AS chats,
    count(*) FILTER (NOT {_IS_VALID_REPLY}) AS invalid, count(*) FILTER (asked_again) AS reasked,
    reasked / replies AS reask_rate,
    sqrt(reask_rate * (1 - reask_rate) / replies) AS reask_std_error,
    avg(tokens_out) AS mean_tokens_out
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM {VALID_MESSAGES} m
        WHERE m.chat_id = r.chat_id AND m.ts > r.ts AND m.ts <= r.ts + INTERVAL 5 MINUTES
    ) AS asked_again
    FROM agent_replies r WHERE prompt_version IS NOT NULL
)
GROUP BY 1
"""

DAILY_MODEL_USAGE = f"""
SELECT {day("ts")} AS dia, count(reply_id) AS chat_calls, count(output_id) AS extractor_calls,
    coalesce(sum(tokens_in), 0)::BIGINT AS tokens_in,
    coalesce(sum(tokens_out), 0)::BIGINT AS tokens_out,
    max(in_minute) AS peak_per_minute, count(*) / 14400 AS quota_used
FROM (
    SELECT *, count(*) OVER (PARTITION BY {truncate_timestamp("minute", "ts")}) AS in_minute
    FROM (
        SELECT ts, reply_id, tokens_in, tokens_out FROM agent_replies
        UNION ALL BY NAME SELECT responded_at AS ts, output_id FROM extractor_outputs
    )
)
GROUP BY 1
"""

INTERACTION_TRACES = f"""
SELECT message_id, m.chat_id, m.ts AS received_at, count(reply_id) AS attempts,
    first(reply_id ORDER BY r.ts, reply_id) FILTER ({_IS_VALID_REPLY}) AS first_usable,
    {millis_between("m.ts", f"min(r.ts) FILTER ({_IS_VALID_REPLY})")} AS wait_ms,
    CASE WHEN m.ts IS NULL THEN 'orphan' WHEN attempts = 0 THEN 'no_model_call'
        WHEN first_usable IS NULL THEN 'failed'
        WHEN first_usable <> first(reply_id ORDER BY r.ts, reply_id) THEN 'recovered'
        ELSE 'answered' END AS status
FROM (SELECT DISTINCT * FROM chat_messages) m FULL JOIN agent_replies r USING (message_id)
GROUP BY 1, 2, 3
"""
