"""The queries over scraped events and the catalog in DuckDB SQL."""

from agendario.queries.common_sql import (
    AS_OF,
    MONTHS,
    day,
    infer_year,
    month_number,
    normalize_text,
    trim_to_null,
    words,
)

_ITEMS = "(SELECT DISTINCT * FROM scraped_events)"

_ISO = r"^(\d{4}-\d\d-\d\d)(?:t(\d\d):(\d\d):(\d\d))?(?:z|([+-])(\d\d):(\d\d))?$"
_FEED = r"^[a-z]{3}, (\d\d? [a-z]{3} \d{4}) (\d\d):(\d\d):(\d\d) (?:gmt|([+-])(\d\d)(\d\d))$"
_MACHINE_PARTS = (
    "['date', 'hour', 'minute', 'second', 'sign', 'offset_hours', 'offset_minutes']"
)

# Expects text in which every sequence of digits or letters is wrapped in angle quotes.
_PROSE = (
    rf"«(\d\d?)»(?:/«(\d\d?)»/«(\d{{4}})»| «de» «({MONTHS})»(?: «de» «(\d{{4}})»)?)"
    r"(?:.*?«(\d\d?)»:«(\d\d)»)?"
)
_PROSE_PARTS = "['day', 'month', 'year', 'month_name', 'named_year', 'hour', 'minute']"


def _int_or_zero(expr: str) -> str:
    return f"coalesce(try_cast({expr} AS INT), 0)"


def with_event_dates(events: str) -> str:
    """Build a subquery that adds ``fecha_iso``, parsed from ``fecha_original``, to the events."""
    return rf"""(
    WITH texts AS (
        SELECT *, coalesce({normalize_text("fecha_original")}, '') AS text FROM {events}
    ), matched AS (
        SELECT *,
            if(
                regexp_matches(text, '{_ISO}'),
                regexp_extract(text, '{_ISO}', {_MACHINE_PARTS}),
                regexp_extract(text, '{_FEED}', {_MACHINE_PARTS})
            ) AS machine,
            regexp_extract(
                regexp_replace(text, '(\d+|\pL+)', '«\1»', 'g'), '{_PROSE}', {_PROSE_PARTS}
            ) AS prose
        FROM texts
    ), parts AS (
        SELECT *, try_cast(prose.day AS INT) AS d,
            coalesce(try_cast(prose.month AS INT), {month_number("prose.month_name")}) AS m,
            coalesce(
                try_cast(prose.year || prose.named_year AS INT),
                {infer_year("fetched_at", "m", "d")}
            ) AS y,
            {_int_or_zero("machine.hour || prose.hour")} AS h,
            {_int_or_zero("machine.minute || prose.minute")} AS mi, {_int_or_zero("machine.second")} AS s,
            if(machine.sign = '-', -1, 1)
                * ({_int_or_zero("machine.offset_hours")} * 60 + {_int_or_zero("machine.offset_minutes")})
                AS ahead
        FROM matched
    )
    SELECT * EXCLUDE (text, machine, prose, d, m, y, h, mi, s, ahead),
        CASE WHEN h < 24 AND mi < 60 AND s < 60 THEN (
            try_strptime(
                coalesce(nullif(machine.date, ''), y || '-' || m || '-' || d),
                ['%Y-%m-%d', '%d %b %Y']
            ) + to_seconds(h * 3600 + (mi - ahead) * 60 + s)
        ) AT TIME ZONE 'UTC' END AS fecha_iso
    FROM parts
)"""


_STANDARDIZED = f"""(
    SELECT * REPLACE (
            left(titulo, 200) AS titulo, left(ubicacion, 200) AS ubicacion,
            left(descripcion, 500) AS descripcion
        ),
        coalesce(
            length(titulo) > 200 OR length(ubicacion) > 200 OR length(descripcion) > 500, false
        ) AS was_cut
    FROM (
        SELECT item_id, run_id, fetched_at,
            {trim_to_null("COLUMNS(* EXCLUDE (item_id, run_id, fetched_at))")}
        FROM {_ITEMS}
    )
)"""

STANDARDIZED_EVENTS = f"SELECT * EXCLUDE (run_id, fetched_at) FROM {_STANDARDIZED}"

STANDARDIZED_DATED_EVENTS = f"SELECT * FROM {with_event_dates(_STANDARDIZED)}"

EVENT_DATES = f"SELECT item_id, fecha_iso FROM {with_event_dates(_ITEMS)}"

EVENT_VERDICTS = f"""
SELECT item_id, fecha_iso, reason IS NULL AS valid, reason
FROM (
    SELECT *, CASE
        WHEN {trim_to_null("titulo")} IS NULL THEN 'missing_titulo'
        WHEN {trim_to_null("categoria")} IS NULL THEN 'missing_categoria'
        WHEN {trim_to_null("link")} IS NULL THEN 'missing_link'
        WHEN {trim_to_null("fuente")} IS NULL THEN 'missing_fuente'
        WHEN fecha_iso < {AS_OF} THEN 'past' END AS reason
    FROM {with_event_dates(_ITEMS)}
)
"""

LATEST_PER_KEY = f"""
SELECT key_name, key_value, item_id, fetched_at, fuente, titulo, fecha_original, categoria,
    ubicacion, link, descripcion, count(*) OVER (PARTITION BY key_name, key_value) AS copies
FROM (
    SELECT *, 'link' AS key_name, {trim_to_null("link")} AS key_value FROM {_ITEMS}
    UNION ALL SELECT *, 'titulo', {trim_to_null("titulo")} FROM {_ITEMS}
)
WHERE key_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key_name, key_value ORDER BY fetched_at DESC, item_id) = 1
"""

CONSTRAINT_VIOLATIONS = f"""
SELECT item_id, len(violations) = 0 AS accepted, violations
FROM (
    SELECT item_id, list_filter([
        if(titulo IS NULL, 'null_titulo', NULL), if(categoria IS NULL, 'null_categoria', NULL),
        if(link IS NULL, 'null_link', NULL), if(fuente IS NULL, 'null_fuente', NULL),
        if(link IN (SELECT link FROM eventos), 'link_exists', NULL),
        if(
            link IS NOT NULL AND item_id > min(item_id) OVER (PARTITION BY link),
            'link_repeated', NULL
        )
    ], lambda name: name IS NOT NULL) AS violations
    FROM {_ITEMS}
)
"""

COMPLETE_OBSERVATIONS = f"""(
    SELECT *,
        row_number() OVER (PARTITION BY link ORDER BY fetched_at DESC, item_id) = 1 AS is_latest,
        row_number() OVER (PARTITION BY link ORDER BY fetched_at, item_id) = 1 AS is_earliest
    FROM {with_event_dates(_ITEMS)} WHERE titulo || categoria || link || fuente IS NOT NULL
)"""

UPSERTED_CATALOG = f"""
WITH batch AS (SELECT * FROM {COMPLETE_OBSERVATIONS} WHERE is_latest)
SELECT b.titulo, b.fecha_original, b.fecha_iso, coalesce(e.categoria, b.categoria) AS categoria,
    b.ubicacion, link, coalesce(e.fuente, b.fuente) AS fuente, b.descripcion,
    {AS_OF} AS scraped_at, if(e.id IS NULL, b.fuente_tipo, e.fuente_tipo) AS fuente_tipo,
    if(e.id IS NULL, 'inserted', 'updated') AS action
FROM batch b LEFT JOIN eventos e USING (link)
UNION ALL SELECT * EXCLUDE (id), 'untouched' FROM eventos ANTI JOIN batch USING (link)
"""

PURGE_COUNTS = f"""
SELECT count(*) FILTER (fecha_iso < {AS_OF}) AS eliminados, count(*) - eliminados AS kept,
    count(*) FILTER (fecha_iso IS NULL) AS undated,
    min(fecha_iso) FILTER (fecha_iso >= {AS_OF}) AS earliest
FROM eventos
"""

UPCOMING_EVENTS = f"""
SELECT * EXCLUDE (scraped_at, fuente_tipo) FROM eventos WHERE fecha_iso >= {AS_OF}
ORDER BY fecha_iso, link
"""

NEXT_SHOWS = f"""
SELECT titulo, fecha_original, ubicacion, link, descripcion FROM eventos
WHERE categoria = 'shows' AND fecha_iso >= {AS_OF} ORDER BY fecha_iso, link LIMIT 10
"""

EVENT_PAGES = f"""
SELECT link, categoria, fecha_iso, earlier // 8 + 1 AS page, (earlier % 8 + 1)::INT AS slot,
    greatest(count(*) OVER (PARTITION BY categoria) - 8 * page, 0) AS remaining
FROM (
    SELECT *, row_number() OVER (PARTITION BY categoria ORDER BY fecha_iso, link) - 1 AS earlier
    FROM eventos WHERE fecha_iso >= {AS_OF}
)
"""

LISTING_VERSIONS = f"""
WITH compared AS (
    SELECT *, [titulo, fecha_original, ubicacion, descripcion] AS now,
        lag(now) OVER listing AS earlier, row_number() OVER listing AS position,
        count(*) OVER (PARTITION BY link) AS total
    FROM {_STANDARDIZED} WHERE link IS NOT NULL
    WINDOW listing AS (PARTITION BY link ORDER BY fetched_at, item_id)
)
SELECT link, row_number() OVER versions AS version, titulo, fecha_original, ubicacion, descripcion,
    fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to,
    coalesce(lead(position) OVER versions, total + 1) - position AS sightings,
    list_filter(
        ['titulo', 'fecha_original', 'ubicacion', 'descripcion'],
        lambda name, i: position > 1 AND now[i] IS DISTINCT FROM earlier[i]
    ) AS changed
FROM compared WHERE now IS DISTINCT FROM earlier
WINDOW versions AS (PARTITION BY link ORDER BY position)
"""

LINK_CLUSTERS = f"""
WITH RECURSIVE forms AS MATERIALIZED (
    SELECT DISTINCT {trim_to_null("link")} AS link, nullif({words("titulo")}, []) AS form
    FROM (SELECT link, titulo FROM eventos UNION ALL SELECT link, titulo FROM scraped_events)
), reached AS (
    SELECT link, link AS other FROM forms WHERE link IS NOT NULL
    UNION
    SELECT reached.link, there.link
    FROM reached JOIN forms here ON here.link = other JOIN forms there USING (form)
    WHERE there.link IS NOT NULL
)
SELECT link, min(other) AS cluster_link, count(*) AS cluster_size FROM reached GROUP BY 1
"""

SIMILAR_PAIRS = f"""
WITH titles AS (
    SELECT link, fuente, {day("fecha_iso")} AS dia, list_distinct({words("titulo")}) AS words
    FROM eventos
)
SELECT a.link AS link_a, b.link AS link_b, dia,
    len(list_intersect(a.words, b.words)) / len(list_distinct(a.words || b.words)) AS similarity
FROM titles a JOIN titles b USING (dia)
WHERE a.link < b.link AND a.fuente <> b.fuente AND len(a.words) > 0 AND similarity >= 0.7
"""
