"""Tests for physical plan properties that affect performance on a cluster."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agendario.operators.catalog import upsert_events
from agendario.operators.keyed import first_per_key, lookup
from agendario.operators.timeline import MIN_SLICE_SETTING, Timeline
from agendario.queries import AS_OF, catalog, chat, errors, ingest, kpis, replies
from agendario.sources.schemas import EVENTOS
from agendario.sources.tables import read_table


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def settings(spark):
    """Yield a helper that overrides Spark session configuration for one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf[name] = spark.conf.get(name, None)
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name)
        if value is not None:
            spark.conf.set(name, value)


def test_search_pushes_down_filters_and_avoids_global_sort(spark, tiny_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(catalog.search_events(spark, tiny_dir))
    assert "EqualTo(categoria,shows)" in plan and "GreaterThanOrEqual(fecha_iso" in plan
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_recent_error_view_pushes_down_filters_and_prunes_columns(
    spark, tiny_dir, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(kpis.kpi_errores_24h(spark, tiny_dir))
    assert plan.count("GreaterThanOrEqual(ts") == 2
    assert "mensaje" not in plan and "Join" not in plan


def test_each_feed_is_parsed_once(spark, tiny_dir):
    assert (
        get_executed_plan(ingest.union_sources(spark, tiny_dir)).count(
            "ArrowEvalPython"
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        catalog.parse_event_dates,
        catalog.similar_event_pairs,
        chat.classify_intent,
        chat.render_replies,
        errors.parse_error_events,
        errors.error_incident_impact,
        kpis.metrics_digest,
        replies.prompt_ab_comparison,
    ],
)
def test_plan_has_no_python_udfs_or_cartesian_joins(spark, tiny_dir, query):
    plan = get_executed_plan(query(spark, tiny_dir))
    assert not any(
        node in plan for node in ("Python", "CartesianProduct", "NestedLoopJoin")
    )


def test_first_per_key_applies_window_group_limit_before_shuffle(spark):
    plan = get_executed_plan(
        first_per_key(spark.range(9).withColumn("key", F.hex("id")), ["key"], ["id"])
    )
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_lookup_against_aggregate_splits_skewed_partition(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    df = spark.range(100_000, numPartitions=8).withColumn(
        "key", F.least("id", F.lit(999))
    )
    joined_df = lookup(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 100_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_thousands_of_slices_are_planned_quickly(spark, settings):
    settings({"spark.sql.shuffle.partitions": "20000", MIN_SLICE_SETTING: "1"})
    df = spark.range(200_000).withColumn("key", F.least("id", F.lit(9)))
    timeline = Timeline.of(df, ["key"], ["id"]).with_previous("previous", ["id"])
    totals_df = timeline.with_running_sums(total=F.size("previous")).rows
    start_time = time.monotonic()
    assert "Join" in get_executed_plan(totals_df)
    assert time.monotonic() - start_time < 30


def test_slices_are_joined_without_broadcast_or_reshuffling_rows(spark, settings):
    settings({MIN_SLICE_SETTING: "1", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(9000).withColumns(
        {"key": F.least("id", F.lit(9)), "wide": F.hex("id")}
    )
    plan = get_executed_plan(
        Timeline.of(df, ["key"], ["id"]).with_previous("previous", ["wide"]).rows
    )
    left_subplan = plan.partition("Join")[2].partition("Window")[0]
    assert "Broadcast" not in plan and "Exchange" not in left_subplan


def test_small_batch_upsert_does_not_shuffle_catalog(spark, tiny_dir):
    events_df = read_table(spark, tiny_dir, EVENTOS)
    plan = get_executed_plan(upsert_events(events_df, events_df.limit(3), AS_OF))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
