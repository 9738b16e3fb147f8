"""Tests for snapshots, logs, exports, column defaults and constraints."""

from __future__ import annotations

import random
import shutil
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from agendario.session import (
    materialize,
    run_concurrently,
    get_shared_dir,
    temporary_tables,
)
from agendario.sources import exports, files
from agendario.sources.constraints import apply_defaults, check_constraints
from agendario.sources.logs import (
    DailyPartitionedLog,
    append_error_log,
    append_query_log,
)
from agendario.sources.schemas import ERRORS_LOG, EVENTOS, QUERIES_LOG
from agendario.sources.snapshots import SnapshotStore
from tests.support import (
    START,
    assert_same_rows,
    at,
    collect_as_map,
    frame,
    collect_tuples,
)


def make_interaction(row_id: str, ts=START, text: str | None = "hola") -> dict:
    return {"id": row_id, "ts": ts, "chat_id": "chat", "mensaje_raw": text}


def test_uncommitted_snapshot_is_not_visible_to_readers(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    assert store.latest() is None
    store.publish("numbers", spark.range(3), note="first")
    store.draft().write("numbers", spark.range(5))
    assert (store.read("numbers").count(), store.current().notes) == (
        3,
        {"note": "first"},
    )
    store.publish("numbers", spark.range(0))
    assert (store.read("numbers").count(), store.current().number) == (0, 2)


def test_query_log_deduplicates_retried_and_redelivered_interactions(spark, tmp_path):
    first_batch = [
        make_interaction("b"),
        make_interaction("a"),
        make_interaction("c", None, None),
    ]
    second_batch = [
        *first_batch,
        make_interaction("0", None, None),
        make_interaction("late", at(days=-9)),
    ]
    append_query_log(frame(spark, QUERIES_LOG, first_batch), str(tmp_path))
    log_df = append_query_log(frame(spark, QUERIES_LOG, second_batch), str(tmp_path))
    assert collect_as_map(log_df, "id", "dia") == {
        "a": date(2024, 1, 31),
        "c": None,
        "late": date(2024, 1, 22),
    }
    assert (tmp_path / "queries_log" / "dia=2024-01-22").is_dir()


def test_append_is_idempotent_after_partial_write(spark, tmp_path):
    rows = [make_interaction("a"), make_interaction("b", at(days=1))]
    log = DailyPartitionedLog(spark, str(tmp_path), QUERIES_LOG)
    log.append(frame(spark, QUERIES_LOG, rows[:1]))
    # Simulate a killed job: one partition is committed, the other's task output is in _temporary.
    DailyPartitionedLog(spark, str(tmp_path / "other"), QUERIES_LOG).append(
        frame(spark, QUERIES_LOG, rows[1:])
    )
    task_dir = tmp_path / "queries_log" / "_temporary" / "0" / "task_1_0001_m_000000"
    shutil.copytree(tmp_path / "other" / "queries_log", task_dir)

    log.append(frame(spark, QUERIES_LOG, rows))
    assert sorted(collect_tuples(log.read(), "id")) == [("a",), ("b",)]


def test_append_reads_only_affected_partitions(spark, tmp_path):
    log = DailyPartitionedLog(spark, str(tmp_path), QUERIES_LOG)
    log.append(
        frame(
            spark, QUERIES_LOG, [make_interaction(str(n), at(days=n)) for n in range(4)]
        )
    )
    (file,) = log.read_days_of(
        frame(spark, QUERIES_LOG, [make_interaction("new")])
    ).inputFiles()
    assert "dia=2024-01-31" in file


def test_shared_log_separates_rows_by_origin(spark, tmp_path):
    for origin in ("crash", "reply"):
        errors_df = frame(
            spark, ERRORS_LOG, [{"id": f"{origin} 1", "ts": START, "level": "ERROR"}]
        )
        append_error_log(errors_df, str(tmp_path), origin)
    log = DailyPartitionedLog(spark, str(tmp_path), ERRORS_LOG)
    assert collect_as_map(log.read(), "id", "origin") == {
        "crash 1": "crash",
        "reply 1": "reply",
    }
    with pytest.raises(ValueError, match="origin"):
        log.append(errors_df)


@pytest.mark.parametrize("file_format", exports.FILE_FORMATS)
def test_export_round_trip_preserves_rows(spark, tmp_path, file_format):
    rng = random.Random(4)
    tokens = [
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "\\N",
        "null",
        "ñ🙂",
        "\0",
        "\x85",
    ]
    texts = [None, "", "x" * 50_000, *tokens]
    texts += ["".join(rng.choices(tokens, k=rng.randint(2, 5))) for _ in range(1500)]
    rows = [
        make_interaction(
            f"{text}{n}", at(days=n, microseconds=n) if n % 9 else None, text
        )
        | {
            "comando": text,
            "es_comando": [True, False, None][n % 3],
            "latencia_ms": -n or None,
        }
        for n, text in enumerate(texts)
    ]
    original_df = frame(spark, QUERIES_LOG, rows)
    path = str(tmp_path / "dump")
    exports.write_export(original_df, QUERIES_LOG, path, file_format)
    restored_df, rejected_df = exports.read_export(
        spark, QUERIES_LOG, path, file_format
    )
    assert_same_rows(restored_df, original_df)
    assert rejected_df.count() == 0
    exports.verify_same_rows(original_df, restored_df)
    with pytest.raises(ValueError, match="2 rows"):
        exports.verify_same_rows(original_df, restored_df.fillna("", ["comando"]))


@pytest.mark.parametrize(
    ("file_format", "lines"),
    [
        (
            "csv",
            [
                ",".join(ERRORS_LOG.columns),
                "a,,INFO,,,,,",
                "b,ayer,INFO,,,,,",
                "c,,,,,,,",
                "d",
            ],
        ),
        (
            "json",
            [
                '{"id":"a","level":"INFO"}',
                '{"id":"b","ts":"ayer"}',
                '{"id":"c"}',
                '{"id',
            ],
        ),
    ],
)
def test_invalid_records_are_quarantined(spark, tmp_path, file_format, lines):
    # The last three records are intentionally invalid.
    (tmp_path / "dump").write_text("\n".join(lines))
    valid_df = exports.import_export(
        spark, ERRORS_LOG, str(tmp_path / "dump"), file_format, str(tmp_path)
    )
    rejected_df = SnapshotStore(
        spark, f"{tmp_path}/quarantine/errors_log_{file_format}"
    ).read("rejects")
    assert collect_tuples(valid_df, "id") == [("a",)]
    assert sorted(collect_tuples(rejected_df, "reason")) == [
        ("malformed",),
        ("malformed",),
        ("null_level",),
    ]


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    input_df = frame(spark, "n int, eventos_devueltos int", [(1, None), (2, None)])
    log_df, events_df, errors_df = (
        apply_defaults(input_df, table, START, identity="n")
        for table in (
            QUERIES_LOG,
            EVENTOS,
            ERRORS_LOG,
        )
    )
    columns = [
        "ts",
        "es_comando",
        "resultado_count",
        "eventos_devueltos",
        "latencia_ms",
    ]
    assert set(collect_tuples(log_df, *columns)) == {(START, False, 0, None, None)}
    assert set(collect_tuples(events_df, "scraped_at", "fuente_tipo", "fecha_iso")) == {
        (START, "http", None)
    }
    assert set(collect_tuples(errors_df, "ts")) == {(START,)}
    assert (
        len(
            set(
                collect_tuples(log_df, "id")
                + collect_tuples(log_df.repartition(2), "id")
            )
        )
        == 2
    )


def test_log_constraints(spark):
    inserts = [
        (1, "a", "INFO"),
        (2, "a", "error"),
        (3, None, None),
        (4, "old", "WARN"),
        (5, None, "WARN"),
    ]
    checked_df = check_constraints(
        frame(spark, "n int, id string, level string", inserts),
        ERRORS_LOG,
        frame(spark, ERRORS_LOG, [{"id": "old"}]),
        position="n",
    )
    assert collect_as_map(checked_df, "n", "violations") == {
        1: [],
        2: ["invalid_level", "id_repeated"],
        3: ["null_id", "null_level"],
        4: ["id_exists"],
        5: ["null_id"],
    }
    null_chat_id_df = frame(spark, "n int, id string, chat_id string", [(1, "a", None)])
    checked_df = check_constraints(
        null_chat_id_df, QUERIES_LOG, QUERIES_LOG.empty(spark), "n"
    )
    assert collect_tuples(checked_df, "violations", "accepted") == [
        (["null_chat_id"], False)
    ]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            lambda: 1 / 0,
            lambda: results.append(spark.range(4).agg(F.sum("id")).first()[0]),
        )
    assert results == [6]


def test_shared_dir_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert get_shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_temporary_tables_cleans_up_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with temporary_tables(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
    assert outer_df.count() == 3
    assert not any(files.exists(spark, path) for path in scoped_df.inputFiles())


def test_writer_expires_only_its_own_old_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("agendario.sources.snapshots.KEPT_VERSIONS", 2)
    SnapshotStore(spark, str(tmp_path)).draft().commit()
    writer = SnapshotStore(spark, str(tmp_path))
    for _ in range(6):
        writer.draft().commit()
    assert sorted(int(path.name[1:11]) for path in tmp_path.iterdir()) == [1, 5, 6, 7]
