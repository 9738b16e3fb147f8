"""Tests for batch job output, including reruns after an interruption. All input is synthetic."""

from __future__ import annotations

import json
from functools import partial

import pytest

from agendario import cli
from agendario.plans import (
    catalog,
    dashboard,
    dead_letters,
    extraction,
    ingest,
    service,
)
from agendario.queries import kpis_sql
from agendario.sources import schemas
from agendario.sources.dead_letters import DeadLetterQueue
from agendario.sources.logs import DailyPartitionedLog
from agendario.sources.outbox import OUTBOX
from agendario.sources.snapshots import Snapshot, SnapshotStore
from tests.samples import (
    RULES,
    make_error_payload,
    make_delivery,
    make_event,
    make_fetch,
    sighting,
)
from tests.support import (
    START,
    add_file,
    assert_same_rows,
    at,
    collect_as_map,
    frame,
    collect_dicts,
    run_sql,
    collect_tuples,
)


@pytest.fixture
def folders(spark, tmp_path):
    """Return the first three arguments of every job: session, input and output directories."""
    return spark, str(tmp_path / "in"), str(tmp_path / "out")


@pytest.fixture
def give(tmp_path):
    """Return a helper that appends rows to an input table."""
    return partial(add_file, tmp_path / "in")


@pytest.fixture
def written(spark, tmp_path):
    """Return a helper that reads an output log directly as Parquet."""
    return lambda name: spark.read.parquet(str(tmp_path / "out" / name))


def writes_outbox(log: DailyPartitionedLog, rows) -> bool:
    return log.table is OUTBOX


@pytest.fixture
def scrape(give):
    """Seed four sources: one with five events (two invalid), one with four, and two with none."""
    events = [
        {"titulo": "Nuevo", "categoria": "cultura", "link": link} for link in "abcde"
    ]
    events[3]["fecha_original"], events[4]["titulo"] = "2024-01-01", " "
    give(
        schemas.EVENTOS,
        [make_event("a"), make_event("old", fecha_iso=at(days=-1)), make_event("kept")],
    )
    give(
        schemas.FETCHES,
        [
            make_fetch(1),
            make_fetch(2, fuente="Escasa"),
            make_fetch(3, fuente="", fuente_tipo="rss", body="<rss>"),
            make_fetch(4, run_id=2, http_status=None),
        ],
    )
    responses = [
        (1, "no sé"),
        (1, json.dumps(events)),
        (2, json.dumps([make_event("z")] * 4)),
    ]
    give(
        schemas.EXTRACTOR_OUTPUTS,
        [(n, fetch_id, START, text) for n, (fetch_id, text) in enumerate(responses)],
    )


def test_yield_checks_and_run_reports_are_idempotent(folders, scrape, written):
    for _ in range(2):
        yields_df = ingest.check_yields(*folders, "admin")
        report_df = ingest.report_runs(*folders, "admin")
    assert sorted(
        collect_tuples(yields_df, "run_id", "fuente", "cantidad", "passed")
    ) == [
        (1, "Escasa", 4, 0),
        (1, "Sitio", 5, 5),
        (1, "desconocida", 0, 0),
        (2, "Sitio", 0, 0),
    ]
    assert collect_tuples(written("raw_events"), "fetch_id") == [(1,)] * 5
    assert collect_as_map(report_df, "estado", "eventos") == {
        "Completado": 3,
        "Sin Eventos Encontrados": 0,
    }
    assert written("outbox/origin=run_report").count() == 2


def test_malformed_feeds_and_responses_are_quarantined_with_raw_text(
    folders, scrape, written
):
    ingest.parse_feeds(*folders)
    ingest.parse_responses(*folders)
    assert collect_as_map(written("quarantine/fetches"), "fetch_id", "raw") == {
        3: "<rss>"
    }
    assert collect_as_map(written("quarantine/responses"), "output_id", "response") == {
        0: "no sé"
    }


def test_page_is_extracted_only_once(folders, give):
    give(schemas.FETCHES, [make_fetch(1, body="uno")])
    extraction.extract_pages(*folders, lambda text, url: f"first {text}")
    give(schemas.FETCHES, [make_fetch(2, body="dos")])
    result_df = extraction.extract_pages(*folders, lambda text, url: f"second {text}")
    assert collect_as_map(result_df, "fetch_id", "response") == {
        1: "first uno",
        2: "second dos",
    }


def test_duplicate_pages_share_one_extractor_call_and_load_into_catalog(folders, give):
    bodies = ["agenda", "agenda<script>x</script>", "otra"]
    give(schemas.FETCHES, [make_fetch(n, body=body) for n, body in enumerate(bodies)])
    give(schemas.EXTRACTOR_OUTPUTS, [(1, 2, START, json.dumps([make_event("hosted")]))])
    give(schemas.EVENTOS, [])
    template = json.dumps([make_event("%s", id=None)])
    result_df = extraction.extract_pages(
        *folders, lambda text, url: template % url, skip_equal_pages=True
    )
    expected_responses = dict(
        enumerate(template % url for url in ("url 0", "url 0", "url 2"))
    )
    assert collect_as_map(result_df, "fetch_id", "response") == expected_responses
    catalog_df = catalog.refresh_catalog(*folders, START, "admin", min_yield=1)
    assert sorted(collect_tuples(catalog_df, "link")) == [("hosted",), ("url 0",)]


def test_timed_out_page_stays_in_dead_letter_queue_until_retry_succeeds(
    spark, folders, give, stopped_at, tmp_path
):
    bodies = ["ok", "slow", "odd", "bad"]
    give(schemas.FETCHES, [make_fetch(n, body=body) for n, body in enumerate(bodies)])
    give(schemas.EXTRACTOR_OUTPUTS, [(1, 1, START, "no sé")])
    give(schemas.EVENTOS, [])
    template = json.dumps([make_event("%s", id=None)])
    call_log_path = tmp_path / "calls"

    def flaky_extractor(text: str, url: str) -> str:
        with call_log_path.open("a") as log:
            log.write(f"{text}\n")
        if text == "slow" and call_log_path.read_text().count("slow") < 5:
            raise TimeoutError
        return {"ok": template % text, "slow": template % text, "odd": "[{"}[text]

    with stopped_at(Snapshot, "commit"):
        extraction.extract_pages(*folders, flaky_extractor)
    extraction.extract_pages(*folders, flaky_extractor)
    dlq = DeadLetterQueue(spark, folders[2])
    reasons = collect_as_map(dlq.read(), "fetch_id", "reason")
    assert reasons == {1: "timeout", 2: "malformed", 3: "error"}

    status_df = extraction.retry_dead_letters(*folders, flaky_extractor)
    assert sorted(collect_tuples(status_df.drop("output_id"))) == [
        (0, "extracted", 1, None, 1),
        (1, "recovered", 5, "timeout", 1),
        (2, "pending", 2, "malformed", 0),
        (3, "pending", 2, "error", 0),
    ]
    assert len(call_log_path.read_text().split()) == 10
    assert collect_as_map(dlq.read(), "fetch_id", "failures") == {2: 2, 3: 2}
    catalog_df = catalog.refresh_catalog(*folders, START, "admin", min_yield=1)
    assert sorted(collect_tuples(catalog_df, "link")) == [("ok",), ("slow",)]


def test_recovered_records_are_removed_from_dead_letter_table(
    spark, folders, give, written, stopped_at
):
    give(
        schemas.EXTRACTOR_OUTPUTS,
        [(1, 1, START, "[{"), (2, 2, START, None), (3, 3, START, "[]")],
    )
    failures_df = dead_letters.record_failures(*folders)
    assert collect_as_map(failures_df, "reason", "response") == {
        "malformed_json": "[{",
        "empty_response": None,
    }

    retry_responses = [(1, "x"), (1, "[{}, {}]"), (1, "[{}]"), (2, "x")]
    give(
        schemas.EXTRACTOR_OUTPUTS,
        [
            (n, fetch_id, at(days=1), text)
            for n, (fetch_id, text) in enumerate(retry_responses, 4)
        ],
    )
    with stopped_at(Snapshot, "commit"):
        dead_letters.replay_failures(*folders)
    for _ in range(2):
        assert sorted(collect_tuples(dead_letters.replay_failures(*folders))) == [
            (1, START, 2, "recovered", 5, 2),
            (2, START, 2, "pending", None, 0),
        ]
        assert collect_tuples(dead_letters.record_failures(*folders), "fetch_id") == [
            (2,)
        ]
    assert written("recovered_events").count() == 2


def test_individual_catalog_steps_are_idempotent(folders, give, written):
    give(
        schemas.EVENTOS,
        [make_event("link 1"), make_event("old", fecha_iso=at(days=-1))],
    )
    give(
        schemas.SCRAPED_EVENTS,
        [sighting(1), sighting(2), sighting(2), sighting(3, titulo=None)],
    )
    catalog.screen_inserts(*folders)
    violations = collect_as_map(written("quarantine/inserts"), "item_id", "violations")
    assert violations == {1: ["link_exists"], 3: ["null_titulo"]}

    catalog.validate_staged_events(*folders, START)
    assert (
        written("valid_events").count(),
        written("quarantine/staged_events").count(),
    ) == (2, 1)
    merged_df = catalog.upsert_staged_events(*folders, START).drop("action")
    assert_same_rows(catalog.upsert_staged_events(*folders, START), merged_df)
    assert collect_tuples(catalog.purge_catalog(*folders, START)) == [(1, 2, 2, None)]
    assert collect_tuples(catalog.purge_catalog(*folders, START)) == [(0, 2, 2, None)]


@pytest.fixture
def dialogue(give):
    messages_by_second = {
        0: "/start",
        60: "en Güemes",
        120: "música",
        121: "hoy",
        180: "teatro",
        240: "pop-up",
        300: " ",
    }
    give(
        schemas.CHAT_MESSAGES,
        [
            (second, "chat", at(seconds=second), messages_by_second[second])
            for second in messages_by_second
        ],
    )
    give(schemas.INTENT_RULES, RULES)
    give(
        schemas.EVENTOS,
        [
            make_event("a", fecha_iso=START, ubicacion="Güemes"),
            make_event("b", fecha_iso=START),
        ],
    )


def test_cooldown_and_chat_state_persist_across_incremental_runs(
    spark, tmp_path, written, stopped_at
):
    first_delivery = make_delivery(1, START, "teatro")
    periods = [
        ([first_delivery], [make_error_payload(1, START)]),
        (
            [
                make_delivery(1, START, "teatro", at(hours=1)),
                make_delivery(2, at(minutes=9), "y hoy?"),
            ],
            [
                make_error_payload(2, at(minutes=5)),
                make_error_payload(3, at(minutes=60)),
            ],
        ),
    ]
    events = [
        make_event("play", categoria="cultura", fecha_iso=START),
        make_event("gig", fecha_iso=START),
    ]
    for run_no, (deliveries, error_payloads) in enumerate(periods, start=1):
        append_input = partial(add_file, tmp_path / str(run_no))
        append_input(schemas.WEBHOOK_DELIVERIES, [*deliveries, (-run_no, START, "{")])
        append_input(schemas.ERROR_PAYLOADS, error_payloads)
        append_input(schemas.INTENT_RULES, RULES)
        append_input(schemas.EVENTOS, events)
        job_dirs = str(tmp_path / str(run_no)), str(tmp_path / "out")
        with stopped_at(DailyPartitionedLog, "append_all", when=writes_outbox):
            service.serve_period(spark, *job_dirs, "admin", run_no)
        stored_df = service.serve_period(spark, *job_dirs, "admin", run_no)
    assert sorted(
        collect_tuples(stored_df, "kind", "source_id", "run_no", "links")
    ) == [
        ("alert", 1, 1, None),
        ("alert", 3, 2, None),
        ("request", 1, 1, ["play"]),
        ("request", 2, 2, ["play"]),
    ]
    logs = ("outbox", "queries_log", "errors_log", "quarantine/deliveries")
    assert [written(name).count() for name in logs] == [4, 2, 2, 2]


def test_dashboard_publish_is_atomic_and_excludes_sensitive_columns(
    spark, tiny_dir, tmp_path, stopped_at
):
    manifest = collect_dicts(
        dashboard.publish_dashboard(spark, tiny_dir, str(tmp_path), START)
    )
    assert len(manifest) == 12
    for entry in manifest:
        published_df = spark.read.parquet(entry["location"])
        assert (published_df.count(), sorted(published_df.columns)) == (
            entry["row_count"],
            entry["column_names"],
        )
        assert not {"chat_id", "mensaje_raw", "mensaje", "detalle"} & set(
            published_df.columns
        )
    assert_same_rows(
        spark.sql("SELECT * FROM kpi_resumen"), run_sql(kpis_sql.KPI_SUMMARY, tiny_dir)
    )

    with stopped_at(
        Snapshot, "write", when=lambda snapshot, name, rows: name == "kpi_latencia"
    ):
        dashboard.publish_dashboard(spark, tiny_dir, str(tmp_path), at(days=30))
    assert_same_rows(
        SnapshotStore(spark, f"{tmp_path}/dashboard").read(dashboard.MANIFEST), manifest
    )


def test_cli_runs_job(spark, folders, give, tmp_path, monkeypatch):
    give(
        schemas.EVENTOS,
        [
            make_event("a", fecha_iso=at(hours=2)),
            make_event("b", fecha_iso=at(hours=3)),
        ],
    )
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    options = {
        "input-dir": folders[1],
        "output-dir": folders[2],
        "as-of": "2024-01-31T00:00-03:00",
    }
    options["result"] = str(tmp_path / "result")
    cli.main(
        ["purge-catalog", *[f"--{name}={value}" for name, value in options.items()]]
    )
    assert collect_tuples(
        spark.read.parquet(options["result"]), "eliminados", "kept"
    ) == [(1, 1)]
