"""Tests for report rounding, ordering, empty input and approximation error bounds."""

from __future__ import annotations

import math
from datetime import date

import pytest

from agendario.analytics import audience, reliability, usage
from agendario.queries import audience as audience_queries
from agendario.queries import audience_sql
from agendario.sources.schemas import ERROR_PAYLOADS, ERRORS_LOG, QUERIES_LOG
from agendario.sources.tables import read_table
from tests.support import (
    START,
    at,
    collect_as_map,
    frame,
    collect_dicts,
    run_sql,
    collect_tuples,
)


def make_query_log(spark, *rows: dict):
    defaults = {"ts": START, "chat_id": "chat", "es_comando": False}
    return frame(
        spark,
        QUERIES_LOG,
        [defaults | {"id": str(n)} | row for n, row in enumerate(rows)],
    )


def test_summary_views_return_one_row_for_empty_input(spark):
    log_df = make_query_log(spark, {"es_comando": None})
    errors_df = ERRORS_LOG.empty(spark)
    assert collect_tuples(usage.kpi_tasa_resultados(log_df)) == [(None, None, 0, None)]
    assert collect_tuples(usage.kpi_resumen(log_df)) == [(0, 0, None, None, None)]
    assert collect_tuples(reliability.kpi_errores_24h(errors_df, log_df, START)) == [
        (0, None, None, 0, None)
    ]


@pytest.mark.parametrize("kept", ["true", "es_comando"])
def test_views_from_shared_aggregates_match_standalone_views(spark, tiny_dir, kept):
    log_df = read_table(spark, tiny_dir, QUERIES_LOG).filter(kept)
    for name, view_df in usage.build_usage_views(log_df).items():
        expected_df = getattr(usage, name)(log_df)
        assert (view_df.dtypes, collect_tuples(view_df)) == (
            expected_df.dtypes,
            collect_tuples(expected_df),
        )


def test_null_and_negative_counts_contribute_only_to_total(spark):
    log_df = make_query_log(
        spark, *[{"eventos_devueltos": count} for count in (3, 0, None, -1, 0, 0)]
    )
    assert collect_tuples(usage.kpi_tasa_resultados(log_df)) == [(1, 3, 6, 16.7)]


def test_mean_rounds_half_away_from_zero_and_percentiles_half_to_even(spark):
    latencies = {
        None: [0, 10],
        at(days=1): [100, 101],
        START: [-101, -100],
        at(days=-1): [2**31 - 1] * 2,
    }
    log_df = make_query_log(
        spark,
        *[{"ts": ts, "latencia_ms": ms} for ts in latencies for ms in latencies[ts]],
    )
    assert collect_tuples(usage.kpi_latencia(log_df)) == [
        (None, 5, 5, 10),
        (date(2024, 2, 1), 101, 100, 101),
        (date(2024, 1, 31), -101, -100, -100),
        (date(2024, 1, 30), *[2**31 - 1] * 3),
    ]


def test_daily_counts_support_local_time_zone(spark):
    daily_df = usage.kpi_queries_por_dia(
        make_query_log(spark, {}, {"ts": at(hours=3)}), "America/Argentina/Cordoba"
    )
    assert collect_tuples(daily_df) == [
        (date(2024, 1, 31), 1, 1),
        (date(2024, 1, 30), 1, 1),
    ]


def test_source_with_null_counts_sorts_first(spark):
    counts = {"few": 1, "none": None, "many": 9}
    log_df = make_query_log(
        spark,
        *[
            {"fuente_resuelta": name, "eventos_devueltos": n}
            for name, n in counts.items()
        ],
    )
    assert collect_tuples(usage.kpi_fuentes(log_df), "fuente") == [
        ("none",),
        ("many",),
        ("few",),
    ]


def test_nulls_group_with_default_label_for_category_but_not_error_type(spark):
    log_df = make_query_log(
        spark, {}, {"intent_categoria": "sin_categoria"}, {"intent_categoria": ""}
    )
    assert collect_tuples(usage.kpi_top_categorias(log_df)) == [
        ("sin_categoria", 2, 66.7),
        ("", 1, 33.3),
    ]
    errors_df = frame(
        spark,
        ERRORS_LOG,
        [{"level": "INFO", "tipo": t} for t in (None, None, "desconocido")],
    )
    by_type_df = reliability.kpi_errores_por_tipo(errors_df)
    assert collect_tuples(by_type_df, "tipo", "total") == [
        ("desconocido", 2),
        ("desconocido", 1),
    ]


def test_24h_window_has_inclusive_start_and_no_upper_bound(spark):
    timestamps = [at(hours=-24, microseconds=-1), at(hours=-24), at(hours=5), None]
    errors_df = frame(
        spark, ERRORS_LOG, [{"level": "INFO", "ts": ts} for ts in timestamps]
    )
    result_df = reliability.kpi_errores_24h(errors_df, make_query_log(spark, {}), START)
    assert collect_tuples(result_df) == [(2, 0, 0, 1, 200.0)]


def test_digest_includes_requests_at_or_before_its_timestamp(spark):
    command = {"es_comando": True, "comando": "/metrics"}
    log_df = make_query_log(
        spark,
        command | {"ts": at(days=-1)},
        command,
        {"latencia_ms": 1234},
        {"ts": at(days=1)},
    )
    first, second = collect_dicts(usage.metrics_digest(log_df).orderBy("ts"))
    assert list(first.values())[2:-1] == [0, 0, None, None, None]
    assert list(second.values())[2:-1] == [1, 1, 1234, 0.0, 0]
    assert (
        "Latencia" not in first["digest"]
        and "Latencia promedio (ms): 1234" in second["digest"]
    )


def test_retention_includes_weeks_with_no_returning_users(spark):
    log_df = make_query_log(spark, {}, {"chat_id": "once"}, {"ts": at(days=14)})
    retention_df = audience.retention_cohorts(log_df)
    assert collect_as_map(retention_df, "weeks_later", "retention") == {
        0: 1.0,
        1: 0.0,
        2: 0.5,
    }


def test_active_user_estimates_are_within_five_percent(spark, large_dir):
    exact_rows = run_sql(f"{audience_sql.EXACT_ACTIVE_USERS} ORDER BY dia", large_dir)
    approx_rows = collect_dicts(
        audience_queries.active_users_approx(spark, large_dir).orderBy("dia")
    )
    for exact, approx in zip(exact_rows, approx_rows, strict=True):
        assert (exact["dia"], exact["total_queries"]) == (
            approx["dia"],
            approx["total_queries"],
        )
        for column in ("users_1d", "users_7d", "users_30d"):
            assert abs(approx[column] - exact[column]) <= max(2, 0.05 * exact[column])


def test_percentile_rank_error_is_within_half_a_percent(spark, large_dir):
    exact_rows = run_sql(audience_sql.SORTED_LATENCIES, large_dir)
    latencies_by_group = {
        (row["dia"], row["categoria"]): row["latencies"] for row in exact_rows
    }
    grains = {
        (False, False): "day_category",
        (False, True): "day",
        (True, False): "category",
    }
    for row in collect_dicts(
        audience_queries.latency_percentiles_approx(spark, large_dir)
    ):
        latencies = latencies_by_group.pop((row["dia"], row["categoria"]))
        assert row["n"] == len(latencies)
        assert row["grain"] == grains.get(
            (row["dia"] is None, row["categoria"] is None), "all"
        )
        for column, quantile in {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}.items():
            min_rank = max(math.floor((quantile - 0.005) * len(latencies)), 1)
            max_rank = min(
                math.ceil((quantile + 0.005) * len(latencies)) + 1, len(latencies)
            )
            assert latencies[min_rank - 1] <= row[column] <= latencies[max_rank - 1]
    assert not latencies_by_group
