"""Compare queries that cannot be expressed in SQL with brute-force reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from agendario.queries import (
    AS_OF,
    catalog,
    chat,
    chat_sql,
    errors,
    errors_sql,
    ingest,
    replies_sql,
)
from agendario.sources.schemas import (
    AGENT_REPLIES,
    ERRORS_LOG,
    EVENTOS,
    EXTRACTOR_OUTPUTS,
    FETCHES,
    SCRAPED_EVENTS,
)
from tests import brute_force
from tests.brute_force import source_of
from tests.support import assert_same_rows, collect_dicts, run_sql, read_input_rows


@pytest.fixture(scope="module")
def fetches(data_dir):
    return read_input_rows(data_dir, FETCHES)


@pytest.fixture(scope="module")
def outputs(data_dir):
    return read_input_rows(data_dir, EXTRACTOR_OUTPUTS)


@pytest.fixture(scope="module")
def raw_events(fetches, outputs):
    return brute_force.raw_events(fetches, outputs)


@pytest.fixture(scope="module")
def loadable(raw_events):
    return brute_force.standardize_events(
        brute_force.filter_low_yield_sources(raw_events)
    )


@pytest.fixture(scope="module")
def yields(fetches, raw_events):
    counts = Counter(map(source_of, raw_events))
    sorted_fetches = sorted(fetches, key=lambda fetch: fetch["fetched_at"])
    latest_fetch_times = {
        source_of(fetch): fetch["fetched_at"] for fetch in sorted_fetches
    }
    warning = {"passed": 0, "level": "WARN", "tipo": "schema_change_sospechoso"}
    return [
        {"run_id": source[0], "fuente": source[1], "cantidad": counts[source], "ts": ts}
        | (
            warning
            if counts[source] < 5
            else dict.fromkeys(warning) | {"passed": counts[source]}
        )
        for source, ts in latest_fetch_times.items()
    ]


def test_parse_rss_items(spark, data_dir, raw_events):
    expected = [event for event in raw_events if event["fuente_tipo"] == "rss"]
    assert_same_rows(ingest.parse_rss_items(spark, data_dir), expected)


def test_parse_event_json(spark, data_dir, outputs):
    expected = []
    for output in outputs:
        ids = {"output_id": output["output_id"], "fetch_id": output["fetch_id"]}
        events = brute_force.parse_response_events(output["response"])
        if events is None:
            null_fields = dict.fromkeys(brute_force.EVENT_FIELDS)
            expected.append(ids | {"item_no": 0, "status": "malformed"} | null_fields)
        for item_no, event in enumerate(events or [], 1):
            expected.append(ids | {"item_no": item_no, "status": "ok"} | event)
    assert_same_rows(ingest.parse_event_json(spark, data_dir), expected)


def test_union_sources(spark, data_dir, raw_events):
    assert_same_rows(ingest.union_sources(spark, data_dir), raw_events)


def test_detect_low_yield(spark, data_dir, yields):
    assert_same_rows(ingest.detect_low_yield(spark, data_dir), yields)


def test_etl_run_report(spark, data_dir, fetches, raw_events, loadable):
    expected = []
    for run_id in {fetch["run_id"] for fetch in fetches}:
        run_fetches = [fetch for fetch in fetches if fetch["run_id"] == run_id]
        finished_at = max(fetch["fetched_at"] for fetch in run_fetches)
        events = [event for event in loadable if event["run_id"] == run_id]
        links = {
            event["link"]
            for event in events
            if not brute_force.is_past(event, finished_at)
        }
        expected.append(
            {
                "run_id": run_id,
                "finished_at": finished_at,
                "n_fetches": len(run_fetches),
                "failed_fetches": sum(
                    fetch["http_status"] != 200 for fetch in run_fetches
                ),
                "found": sum(event["run_id"] == run_id for event in raw_events),
                "eventos": len(links),
                "estado": "Completado" if links else "Sin Eventos Encontrados",
            }
        )
    assert_same_rows(ingest.etl_run_report(spark, data_dir), expected)


def test_dead_letter_replay(spark, data_dir, outputs):
    expected = []
    for fetch_id, attempts in brute_force.group_attempts_by_fetch(outputs).items():
        row = {
            "fetch_id": fetch_id,
            "failed_at": attempts[0]["responded_at"],
            "failures": 0,
        }
        row |= {"status": "pending", "recovered_by": None, "n_events": 0}
        for attempt in attempts:
            events = brute_force.parse_response_events(attempt["response"])
            if events is not None:
                row.update(
                    status="recovered",
                    recovered_by=attempt["output_id"],
                    n_events=len(events),
                )
                break
            row["failures"] += 1
        if row["failures"]:
            expected.append(row)
    assert_same_rows(ingest.dead_letter_replay(spark, data_dir), expected)


def test_extraction_grounding(spark, data_dir, fetches, raw_events):
    bodies = {fetch["fetch_id"]: fetch["body"] or "" for fetch in fetches}
    counts_by_source = defaultdict(
        lambda: Counter(without_link=0, grounded=0, invented=0)
    )
    for event in (event for event in raw_events if event["fuente_tipo"] != "rss"):
        link = brute_force.trim_to_none(event["link"])
        body = bodies[event["fetch_id"]]
        link_in_body = link and (link in body or link.replace("&", "&amp;") in body)
        status = "grounded" if link_in_body else "invented" if link else "without_link"
        counts_by_source[source_of(event)][status] += 1
    expected = []
    for (run_id, source_name), counts in counts_by_source.items():
        link_count = counts["grounded"] + counts["invented"]
        invented_rate = counts["invented"] / link_count if link_count else None
        row = {
            "run_id": run_id,
            "fuente": source_name,
            "extracted": counts.total(),
            "invented_rate": invented_rate,
        }
        expected.append(row | dict(counts))
    assert_same_rows(ingest.extraction_grounding_audit(spark, data_dir), expected)


def test_catalog_refresh(spark, data_dir, loadable):
    existing_events = read_input_rows(data_dir, EVENTOS)
    expected = brute_force.load(
        existing_events, loadable, AS_OF, ["fetch_id", "item_no"]
    )
    refreshed = collect_dicts(catalog.catalog_refresh_job(spark, data_dir))
    assert_same_rows(refreshed, expected)
    existing_ids = {row["link"]: row["id"] for row in existing_events}
    assert all(
        row["id"] == existing_ids.get(row["link"], row["id"]) for row in refreshed
    )
    assert len({row["id"] for row in refreshed} - {None}) == len(refreshed)


def test_catalog_backfill(spark, data_dir):
    staged = read_input_rows(data_dir, SCRAPED_EVENTS)
    expected = read_input_rows(data_dir, EVENTOS)
    for run_id in sorted({row["run_id"] for row in staged}):
        run_events = [row for row in staged if row["run_id"] == run_id]
        as_of = max(row["fetched_at"] for row in run_events)
        expected = brute_force.load(
            expected, brute_force.standardize_events(run_events), as_of, ["item_id"]
        )
    for row in expected:
        del row["action"]
    assert_same_rows(catalog.catalog_backfill_job(spark, data_dir), expected)


def test_error_log(spark, data_dir, yields):
    reply_times = {
        reply["reply_id"]: reply["ts"]
        for reply in read_input_rows(data_dir, AGENT_REPLIES)
    }
    alerts_sql = (
        f"SELECT delivery_id::VARCHAR AS origin_key, * FROM ({errors_sql.SENT_ALERTS})"
    )
    expected = {
        "existing": [
            row | {"origin_key": row["id"]}
            for row in read_input_rows(data_dir, ERRORS_LOG)
        ],
        "crash": run_sql(
            f"SELECT * EXCLUDE (delivery_id, texto) FROM ({alerts_sql})", data_dir
        ),
        "reply": [
            {
                "origin_key": str(row["reply_id"]),
                "ts": reply_times[row["reply_id"]],
                "level": "ERROR",
            }
            | {"tipo": row["tipo"], "detalle": row["detalle"]}
            for row in run_sql(replies_sql.VALIDATED_REPLIES, data_dir)
            if not row["valid"]
        ],
        "yield": [
            {"origin_key": f"{row['run_id']}:{row['fuente']}"}
            | {name: row[name] for name in ("ts", "level", "tipo")}
            for row in yields
            if row["level"]
        ],
    }
    log_rows = collect_dicts(errors.error_log_job(spark, data_dir))
    for origin, expected_rows in expected.items():
        assert_same_rows(
            [row for row in log_rows if row["origin"] == origin], expected_rows
        )
    assert len({row["id"] for row in log_rows} - {None}) == sum(
        map(len, expected.values())
    )


def test_render_replies(spark, data_dir):
    events_by_link = {
        event["link"]: event for event in read_input_rows(data_dir, EVENTOS)
    }
    entries_by_request = defaultdict(list)
    for match in run_sql(
        f"FROM ({chat_sql.REQUEST_MATCHES}) ORDER BY match_rank", data_dir
    ):
        entries = entries_by_request[match["request_id"]]
        if event := events_by_link.get(match["link"]):
            description = (
                "Ver en el link"
                if event["descripcion"] is None
                else event["descripcion"]
            )
            entries.append(
                f"{match['match_rank']}. [{event['titulo']}]({event['link']})\n"
                f"   📅 {event['fecha_original'] or ''}\n"
                f"   📍 {event['ubicacion'] or ''}\n"
                f"   📝 {description}"
            )

    rendered = collect_dicts(chat.render_replies(spark, data_dir))
    assert sorted(row["request_id"] for row in rendered) == sorted(entries_by_request)
    for row in rendered:
        entries, heading = (
            entries_by_request[row["request_id"]],
            row["reply"].partition("\n")[0],
        )
        candidates = [
            _format_reply(heading, entries, n) for n in range(min(len(entries), 8) + 1)
        ]
        shown_count = max(n for n, text in enumerate(candidates) if len(text) <= 4000)
        assert heading and row["reply"] == candidates[shown_count]
        assert (row["found"], row["shown"], row["remaining"]) == (
            len(entries),
            shown_count,
            len(entries) - shown_count,
        )


def _format_reply(heading: str, entries: list[str], limit: int) -> str:
    footer = (
        [f"Y hay {len(entries) - limit} eventos más."] if limit < len(entries) else []
    )
    return "\n\n".join([heading, *entries[:limit], *footer])


def test_extraction_retries(spark, data_dir, fetches, outputs):
    attempts = brute_force.group_attempts_by_fetch(outputs)
    expected = [
        {
            "fetch_id": page["fetch_id"],
            **brute_force.simulate_extraction_retries(attempts[page["fetch_id"]]),
        }
        for page in fetches
        if page["fuente_tipo"] != "rss"
        and page["http_status"] == 200
        and page["body"] is not None
    ]
    assert {row["status"] for row in expected} == {"extracted", "recovered", "pending"}
    assert_same_rows(ingest.extraction_retry_job(spark, data_dir), expected)
