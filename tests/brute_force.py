"""Row-by-row reference implementations for testing Spark jobs that cannot be expressed in SQL."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from datetime import datetime, timedelta
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import duckdb
import pyarrow as pa

from agendario.queries.catalog_sql import with_event_dates

EVENT_FIELDS = (
    "titulo",
    "fecha_original",
    "categoria",
    "ubicacion",
    "link",
    "descripcion",
)
MAX_FIELD_LENGTHS = {"titulo": 200, "ubicacion": 200, "descripcion": 500}


def trim_to_none(text: str | None) -> str | None:
    return (text or "").strip() or None


def source_of(fetch: dict) -> tuple[int, str]:
    return fetch["run_id"], fetch["fuente"] or "desconocida"


def parse_feed_events(body: str | None, category: str | None) -> list[dict] | None:
    """Parse events from an RSS feed, or return None if the XML is malformed."""

    def find_children(node, name):
        return [child for child in node.childNodes if child.nodeName == name]

    def get_text_content(node):
        is_text = node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE)
        return node.data if is_text else "".join(map(get_text_content, node.childNodes))

    def get_child_text(item, name):
        return trim_to_none(
            "".join(map(get_text_content, find_children(item, name)[:1]))
        )

    try:
        document = minidom.parseString(body or "")
    except ExpatError:
        return None
    return [
        {
            "titulo": get_child_text(item, "title"),
            "fecha_original": get_child_text(item, "pubDate"),
            "categoria": category,
            "ubicacion": None,
            "link": get_child_text(item, "link"),
            "descripcion": get_child_text(item, "description"),
        }
        for rss in find_children(document, "rss")
        for channel in find_children(rss, "channel")
        for item in find_children(channel, "item")
    ]


class RawJsonNumber(float):
    """A JSON number with a fraction or exponent that preserves its original text."""

    def __init__(self, digits: str) -> None:
        self.digits = digits


def parse_strict_json(text: str):
    """Parse JSON, raising ValueError on invalid input, including NaN."""
    return json.loads(text, parse_constant=int, parse_float=RawJsonNumber)


def to_json_text(value) -> str | None:
    """Serialize all but strings and None as compact JSON; replace characters invalid in UTF-8."""
    text = value if value is None or isinstance(value, str) else compact_json(value)
    return text and text.encode(errors="replace").decode()


def compact_json(value) -> str:
    if isinstance(value, list):
        return f"[{','.join(map(compact_json, value))}]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(":".join(map(compact_json, item)) for item in value.items())
            + "}"
        )
    if isinstance(value, RawJsonNumber):
        return value.digits
    return json.dumps(value, ensure_ascii=False)


def parse_response_events(response: str | None) -> list[dict] | None:
    """Parse events from an extractor response, or return None if it is malformed."""
    text = (response or "").strip(" \t\n\r\f\v")
    try:
        value = parse_strict_json(
            re.sub("(?i)^```(json)?", "", text).removesuffix("```")
        )
    except ValueError:
        return None
    events = value if isinstance(value, list) else [value]
    if not all(isinstance(event, dict) for event in events):
        return None
    return [
        {name: to_json_text(event.get(name)) for name in EVENT_FIELDS}
        for event in events
    ]


def group_attempts_by_fetch(outputs: list[dict]) -> dict[int, list[dict]]:
    attempts = defaultdict(list)
    for output in sorted(outputs, key=lambda row: row["output_id"]):
        attempts[output["fetch_id"]].append(output)
    return attempts


def simulate_extraction_retries(attempts: list[dict]) -> dict:
    """Replay a page's attempts over up to two runs of up to three calls and return the outcome."""
    outcome = {
        "status": "pending",
        "calls": 0,
        "reason": None,
        "output_id": None,
        "n_events": 0,
    }
    attempts_iter = iter(attempts)
    for status in ("extracted", "recovered"):
        for _ in range(3):
            output = next(attempts_iter, {"response": None})
            outcome["calls"] += 1
            if output["response"] is not None:
                break
        if (events := parse_response_events(output["response"])) is not None:
            success_fields = {"output_id": output["output_id"], "n_events": len(events)}
            return outcome | success_fields | {"status": status}
        outcome["reason"] = "timeout" if output["response"] is None else "malformed"
    return outcome


def raw_events(fetches: list[dict], outputs: list[dict]) -> list[dict]:
    """Extract events from successful fetches and attach their fetch metadata."""
    attempts = group_attempts_by_fetch(outputs)
    rows = []
    for fetch in (fetch for fetch in fetches if fetch["http_status"] == 200):
        events = None
        if fetch["fuente_tipo"] == "rss":
            events = parse_feed_events(fetch["body"], fetch["categoria"])
        elif fetch["fuente_tipo"] in ("html", "xhr") and attempts[fetch["fetch_id"]]:
            events = parse_response_events(attempts[fetch["fetch_id"]][-1]["response"])
        metadata_fields = ("fetch_id", "run_id", "fetched_at", "fuente", "fuente_tipo")
        metadata = {name: fetch[name] for name in metadata_fields}
        rows += [
            metadata | {"item_no": n} | event for n, event in enumerate(events or [], 1)
        ]
    return rows


def filter_low_yield_sources(events: list[dict]) -> list[dict]:
    counts = Counter(map(source_of, events))
    return [event for event in events if counts[source_of(event)] >= 5]


def standardize_events(events: list[dict]) -> list[dict]:
    """Trim and truncate text fields, drop events missing a required field and add ``fecha_iso``."""
    text_fields = (*EVENT_FIELDS, "fuente", "fuente_tipo")
    cleaned_rows = [
        event
        | {
            name: (trim_to_none(event[name]) or "")[: MAX_FIELD_LENGTHS.get(name)]
            or None
            for name in text_fields
        }
        for event in events
    ]
    valid_rows = [
        row
        for row in cleaned_rows
        if all(map(row.get, ["titulo", "categoria", "link", "fuente"]))
    ]
    if not valid_rows:
        return []
    with duckdb.connect() as connection:
        connection.register("events", pa.Table.from_pylist(valid_rows))
        return pa.table(
            connection.sql(f"FROM {with_event_dates('events')}")
        ).to_pylist()


def is_past(event: dict, now: datetime) -> bool:
    return event["fecha_iso"] is not None and event["fecha_iso"] < now


def load(
    catalog: list[dict], events: list[dict], now: datetime, tie_breakers: list[str]
) -> list[dict]:
    """Validate and upsert events, then purge past ones. Rows have ``action`` instead of ``id``."""
    columns = (
        *EVENT_FIELDS,
        "fecha_iso",
        "fuente",
        "fuente_tipo",
        "scraped_at",
        "action",
    )
    rows_by_link = {row["link"]: row | {"action": "untouched"} for row in catalog}
    events = sorted(
        events, key=lambda row: (now - row["fetched_at"], *map(row.get, tie_breakers))
    )
    for event in (event for event in events if not is_past(event, now)):
        existing = rows_by_link.get(event["link"])
        if existing is None:
            rows_by_link[event["link"]] = event | {
                "scraped_at": now,
                "action": "inserted",
            }
        elif existing["action"] == "untouched":
            preserved = {
                name: existing[name] for name in ("categoria", "fuente", "fuente_tipo")
            }
            rows_by_link[event["link"]] = (
                event | preserved | {"scraped_at": now, "action": "updated"}
            )
    rows = [row for row in rows_by_link.values() if not is_past(row, now)]
    return [{name: row[name] for name in columns} for row in rows]


def apply_rate_limit(
    rows: Iterable[tuple], limit: int, window: timedelta
) -> list[dict]:
    """Apply a per-key sliding-window rate limit to (key, ts, id) rows in timestamp order."""
    admitted_by_key, decisions = defaultdict(list), []
    for key, ts, row_id in sorted(rows, key=lambda row: row[1:]):
        in_window = admitted_by_key[key] = [
            prev_ts for prev_ts in admitted_by_key[key] if ts - prev_ts < window
        ]
        is_admitted = len(in_window) < limit
        retry_at = None if is_admitted else in_window[0] + window
        decisions.append(
            {
                "id": row_id,
                "used": len(in_window),
                "admitted": is_admitted,
                "retry_at": retry_at,
            }
        )
        if is_admitted:
            in_window.append(ts)
    return decisions
