"""DuckDB SQL queries over fetched pages. Feed parsing cannot be expressed in DuckDB SQL."""

from agendario.queries.common_sql import AS_OF, REQUESTS, trim_to_null

_SCRIPT_STYLE_PATTERN = r"(?is)<script[\s/>].*?</script\s*>|<style[\s/>].*?</style\s*>"
_SOURCE = "coalesce(nullif(fuente, ''), 'desconocida')"

_PAGES = f"""(
    SELECT *, regexp_replace(body, '{_SCRIPT_STYLE_PATTERN}', '', 'g') AS cleaned,
        left(cleaned, 8000) AS clean_text
    FROM fetches WHERE fuente_tipo IN ('html', 'xhr') AND http_status = 200 AND body IS NOT NULL
)"""

CLEAN_PAGES = f"""
SELECT fetch_id, clean_text, length(cleaned) AS clean_chars, clean_chars > 8000 AS truncated
FROM {_PAGES}
"""

DUPLICATE_PAGES = f"""
SELECT fetch_id, run_id,
    first_value(fetch_id) OVER (PARTITION BY run_id, clean_text ORDER BY fetched_at, fetch_id)
        AS served_by,
    served_by = fetch_id AS needs_extraction,
    count(*) OVER (PARTITION BY run_id, clean_text) AS group_size
FROM {_PAGES}
"""


def _tag_text(tag: str) -> str:
    return trim_to_null(
        rf"regexp_extract(clean_text, '(?is)<{tag}(?:\s[^>]*)?>(.*?)</{tag}\s*>', 1)"
    )


RULE_EXTRACTIONS = f"""
SELECT fetch_id, {_tag_text("title")} AS titulo,
    if(titulo IS NULL, NULL, {_tag_text("time")}) AS fecha_original,
    if(titulo IS NULL, NULL, url) AS link, titulo IS NULL AS failed
FROM {_PAGES}
"""

SOURCE_SCORECARD = f"""
SELECT fuente, count(fetch_id) AS n_fetches,
    n_fetches - count(*) FILTER (http_status = 200) AS failed_fetches,
    failed_fetches / nullif(n_fetches, 0) AS failure_rate,
    max(fetched_at) FILTER (http_status = 200) AS last_success, count(link) AS catalog_events,
    count(*) FILTER (fecha_iso >= {AS_OF}) AS upcoming, count(link) - count(fecha_iso) AS undated,
    count(chat_id) AS answers, coalesce(sum(eventos_devueltos), 0)::BIGINT AS events_shown
FROM (
    SELECT {_SOURCE} AS fuente, fetch_id, http_status, fetched_at FROM fetches
    UNION ALL BY NAME SELECT fuente, link, fecha_iso FROM eventos
    UNION ALL BY NAME SELECT fuente_resuelta AS fuente, chat_id, eventos_devueltos FROM {REQUESTS}
)
WHERE fuente IS NOT NULL GROUP BY 1
"""
