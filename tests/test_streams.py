"""Streaming tests for micro-batches, restarts and late data. Hand-written rows are synthetic."""

from __future__ import annotations

import json
import random
import threading
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from agendario.plans.catalog import (
    backfill_catalog,
    purge_catalog,
    refresh_catalog,
    upsert_staged_events,
)
from agendario.sources.schemas import (
    CHAT_MESSAGES,
    ERROR_PAYLOADS,
    EVENTOS,
    EXTRACTOR_OUTPUTS,
    FETCHES,
    HEALTH_PINGS,
    INTENT_RULES,
    SCRAPED_EVENTS,
    WEBHOOK_DELIVERIES,
    Table,
)
from agendario.streaming import catalog
from tests.samples import make_event, make_fetch, sighting
from tests.support import (
    START,
    add_file,
    at,
    collect_as_map,
    collect_tuples,
)

ZERO_LATENESS = timedelta(0)
IN_ORDER_OPTIONS = {"lateness": ZERO_LATENESS, "close": True}


def split_into_batches(rows: list[dict], table: Table) -> list[list[dict]]:
    """Split rows into three batches in stored order.

    The first batch includes a future-dated row, and the last includes late-arriving rows.
    """
    first, second, third = (
        rows[n * len(rows) // 3 : (n + 1) * len(rows) // 3] for n in range(3)
    )
    future_row = rows[0] | {table.key[0]: -1, table.time_column: at(days=400)}
    on_time_rows = [row for index, row in enumerate(first) if index % 7]
    redelivered_rows = second[::50] if table in (CHAT_MESSAGES, HEALTH_PINGS) else []
    return [
        [future_row, *on_time_rows],
        second,
        [*third, *first[::7], *redelivered_rows],
    ]


def count_parquet_rows(directory: Path) -> int:
    return sum(
        pq.read_metadata(path).num_rows for path in directory.rglob("part-*.parquet")
    )


@pytest.fixture
def folders(spark, tmp_path):
    """Return the Spark session and the input, output and state paths that every stream takes."""
    return spark, *(str(tmp_path / name) for name in ("in", "out", "state"))


@pytest.fixture
def give(tmp_path):
    """Return a function that writes rows to a new file in an input table."""
    return partial(add_file, tmp_path / "in")


@pytest.fixture
def outbox(spark, tmp_path):
    """Return a function that reads the sorted message keys from the outbox."""
    return lambda: sorted(
        row.message_key
        for row in spark.read.parquet(f"{tmp_path}/out/outbox").collect()
    )


def test_stale_records_do_not_overwrite_newer_ones_after_batch_jobs(folders, give):
    give(EVENTOS, [make_event("link 1"), make_event("loaded")])
    give(FETCHES, [make_fetch(1)])
    give(
        EXTRACTOR_OUTPUTS,
        [(1, 1, START, json.dumps([make_event("loaded", titulo="Nuevo")]))],
    )
    give(SCRAPED_EVENTS, [sighting(1, titulo="Nuevo")])
    catalog.follow_scraped_events(*folders)
    purge_catalog(*folders[:3], START)
    upsert_staged_events(*folders[:3], START)
    refresh_catalog(*folders[:3], START, "admin", min_yield=1)
    backfill_catalog(*folders[:3])

    stale = {"titulo": "Viejo", "fetched_at": at(days=-1)}
    give(
        SCRAPED_EVENTS,
        [sighting(2, link="link 1", **stale), sighting(3, link="loaded", **stale)],
    )
    titles = collect_as_map(catalog.follow_scraped_events(*folders), "link", "titulo")
    assert titles == {"link 1": "Nuevo", "loaded": "Nuevo"}


def test_purged_event_is_reinserted_only_by_newer_record(folders, give):
    give(EVENTOS, [])
    give(SCRAPED_EVENTS, [sighting(n, fecha_original="2024-01-01") for n in (1, 2)])
    catalog.follow_scraped_events(*folders)
    for _ in range(2):
        purge_catalog(*folders[:3], START)
    rescraped = [(3, "link 1", at(days=-1)), (4, "link 2", at(days=1))]
    give(
        SCRAPED_EVENTS,
        [sighting(n, link=link, fetched_at=ts) for n, link, ts in rescraped],
    )
    assert collect_tuples(catalog.follow_scraped_events(*folders), "link") == [
        ("link 2",)
    ]


ROW_FACTORIES = {
    "requests": lambda n: (n, f"chat {n}", at(minutes=n), "teatro"),
    "catalog": sighting,
    "usage": lambda n: {
        "id": str(n),
        "ts": START,
        "chat_id": str(n),
        "es_comando": False,
    },
}
