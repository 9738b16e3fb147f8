"""Factories for test rows with overridable defaults. All data is synthetic."""

from __future__ import annotations

import json
from datetime import datetime

from tests.support import START

RULES = [
    (1, "categoria", "electrónica", "electronica"),
    (2, "categoria", "teatro musical", "shows"),
    (3, "categoria", "música", "shows"),
    (4, "categoria", "teatro", "cultura"),
    (5, "categoria", "Pop-Up", "gastronomia"),
    (6, "categoria", "--", "deportes"),
    (7, "fecha", "hoy", "hoy"),
    (8, "fecha", "fin de semana", "finde"),
    (9, "fecha", "semana", "semana"),
    (10, "zona", "Güemes", "Güemes"),
]

VALID_OUTPUT = "Mirá estas opciones para hoy"


def make_event(link: str, **values) -> dict:
    row = {
        "id": f"id {link}",
        "titulo": "Recital",
        "categoria": "shows",
        "fuente": "Sitio",
    }
    return row | {"link": link} | values


def sighting(item_id: int, **values) -> dict:
    row = {
        "item_id": item_id,
        "run_id": 1,
        "fetched_at": START,
        "link": f"link {item_id}",
    }
    return row | {"titulo": "Recital", "categoria": "shows", "fuente": "Sitio"} | values


def make_fetch(fetch_id: int, **values) -> dict:
    row = {"fetch_id": fetch_id, "run_id": 1, "fuente": "Sitio", "fuente_tipo": "html"}
    return (
        row
        | {"url": f"url {fetch_id}", "fetched_at": START, "http_status": 200}
        | values
    )


def make_reply(reply_id: int, message_id: int, ts: datetime, **values) -> dict:
    row = {"reply_id": reply_id, "message_id": message_id, "chat_id": "chat", "ts": ts}
    return row | {"output": VALID_OUTPUT} | values


def make_error_payload(
    delivery_id: int, ts: datetime, node: str = "Nodo", message: str = "falló"
) -> tuple:
    execution = {
        "id": delivery_id,
        "error": {"message": message, "node": {"name": node}},
    }
    return (
        delivery_id,
        ts,
        json.dumps({"workflow": {"name": "Carga"}, "execution": execution}),
    )


def make_delivery(
    message_id: int, sent_at: datetime, text: str, received_at: datetime | None = None
) -> tuple:
    message = {
        "message_id": message_id,
        "chat": {"id": 7},
        "date": int(sent_at.timestamp()),
    }
    received_at = received_at or sent_at
    return (
        int(received_at.timestamp()),
        received_at,
        json.dumps({"message": message | {"text": text}}),
    )
