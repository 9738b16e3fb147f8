"""Tests that skew-resistant operators match naive implementations and split hot keys."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from agendario.functions.times import HOUR, MINUTE
from agendario.operators.components import connected_components
from agendario.operators.intervals import sessionize, sum_over_intervals
from agendario.operators.quota import BUCKETS_PER_WINDOW, RateLimiter
from agendario.operators.timeline import Timeline
from agendario.operators.vocabulary import with_contained_terms
from tests.brute_force import apply_rate_limit
from tests.support import assert_same_rows, at, collect_as_map, frame, collect_tuples

EVENT_SCHEMA = "key string, ts timestamp, id bigint"


@pytest.fixture(params=["plain", "scaled out"])
def either_plan(request):
    if request.param == "scaled out":
        request.getfixturevalue("scaled_out")


def make_skewed_events(num_rows: int, seed: int = 1) -> list[tuple]:
    """Generate rows in rough thirds: a hot key, a null key at one timestamp, and uniform keys."""
    rng = random.Random(seed)
    row_factories = (
        lambda: ("hot", at(seconds=rng.uniform(0, 30_000))),
        lambda: (None, at(hours=1)),
        lambda: (f"key {rng.randrange(60)}", at(minutes=rng.randrange(600))),
    )
    return [
        (*rng.choice(row_factories)(), row_id)
        for row_id in rng.sample(range(num_rows), num_rows)
    ]


@pytest.mark.parametrize("descending", [False, True])
def test_timeline_computes_previous_rows_and_running_sums_across_slices(
    spark, either_plan, descending
):
    rows = make_skewed_events(3000)
    ids_by_key = defaultdict(list)
    expected = []
    for key, _, row_id in sorted(rows, key=lambda row: row[1:], reverse=descending):
        previous = [{"id": previous_id} for previous_id in ids_by_key[key][-200:]]
        ids_by_key[key].append(row_id)
        expected.append(
            {
                "id": row_id,
                "near": previous[-2:],
                "far": previous,
                "sum": sum(ids_by_key[key]),
            }
        )

    timeline = Timeline.of(frame(spark, EVENT_SCHEMA, rows), ["key"], ["ts", "id"])
    timeline = timeline.reversed() if descending else timeline
    timeline = timeline.with_previous("near", ["id"], 2).with_previous(
        "far", ["id"], 200
    )
    assert_same_rows(timeline.with_running_sums(sum=F.col("id")).rows, expected)


def test_timeline_computes_sessions_and_running_maxima_across_slices(
    spark, either_plan
):
    rows = make_skewed_events(3000)
    state = {}
    expected = []
    for key, ts, row_id in sorted(rows, key=lambda row: row[1:]):
        previous_ts, session_id, max_id = state.get(key, (ts, row_id, row_id))
        state[key] = (
            ts,
            session_id if ts - previous_ts <= 3 * MINUTE else row_id,
            max(max_id, row_id),
        )
        expected.append({"id": row_id, "opener": state[key][1], "most": state[key][2]})
    timeline = Timeline.of(frame(spark, EVENT_SCHEMA, rows), ["key"], ["ts", "id"])
    timeline = timeline.with_sessions("opener", "id", 3 * MINUTE)
    assert_same_rows(timeline.with_running_maxima(most=F.col("id")).rows, expected)


def test_timeline_splits_hot_keys_even_with_identical_timestamps(spark, scaled_out):
    timeline = Timeline.of(
        frame(spark, EVENT_SCHEMA, make_skewed_events(9000)), ["key"], ["ts", "id"]
    )
    slice_keys_df = timeline.frame.drop("ts", "id")
    assert timeline.is_sliced
    assert (
        slice_keys_df.groupBy(*slice_keys_df.columns)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 9000 / 12
    )


def test_timeline_does_not_split_small_keys(spark):
    df = frame(spark, EVENT_SCHEMA, make_skewed_events(300))
    assert not Timeline.of(df, ["key"], ["ts", "id"]).is_sliced


@pytest.mark.parametrize(
    ("limit", "window"),
    [(1, HOUR), (20, HOUR), (3, timedelta(seconds=100, microseconds=7))],
)
def test_rate_limiter_matches_row_by_row_reference(spark, either_plan, limit, window):
    rows = make_skewed_events(6000, seed=limit)
    decisions_df = RateLimiter("key", "id", limit, window).decide(
        frame(spark, EVENT_SCHEMA, rows)
    )
    assert_same_rows(decisions_df, apply_rate_limit(rows, limit, window))


@pytest.mark.parametrize("limit", [1, 20])
def test_rate_limiter_prunes_hot_key_candidates_without_changing_admitted_rows(
    spark, scaled_out, limit
):
    rng = random.Random(limit)
    rows = [
        ("storm", at(seconds=rng.uniform(0, 20_000)), row_id)
        for row_id in range(60_000)
    ]
    limiter = RateLimiter("key", "id", limit, HOUR)
    hot_key_df = frame(spark, EVENT_SCHEMA, rows)
    admitted = [
        {"id": row["id"]}
        for row in apply_rate_limit(rows, limit, HOUR)
        if row["admitted"]
    ]
    assert_same_rows(limiter.admitted(hot_key_df), admitted)
    candidates_df = hot_key_df.select("key", F.unix_micros("ts").alias("at"), "id")
    assert limiter._thin(candidates_df, BUCKETS_PER_WINDOW).count() < 2 * len(admitted)


def test_rate_limiter_rejects_zero_limit():
    with pytest.raises(ValueError):
        RateLimiter("key", "id", 0, HOUR)


def test_session_continues_when_gap_equals_timeout(spark):
    minutes = [0, 30, 30, 59, 89.001, 200]
    df = frame(
        spark, EVENT_SCHEMA, [(None, at(minutes=minute), 0) for minute in minutes]
    )
    sessions_df = sessionize(df, ["key"], 30 * MINUTE)
    assert sorted(collect_tuples(sessions_df, "started_at", "ended_at", "size")) == [
        (at(minutes=0), at(minutes=59), 4),
        (at(minutes=89.001), at(minutes=89.001), 1),
        (at(minutes=200), at(minutes=200), 1),
    ]


def test_sum_over_intervals_includes_both_bounds(spark, either_plan):
    facts = make_skewed_events(3000)
    intervals = [*facts[:300], ("unused key", at(), -1)]
    totals_df = sum_over_intervals(
        frame(spark, EVENT_SCHEMA, intervals),
        frame(spark, EVENT_SCHEMA, [*facts, ("hot", None, -2)]),
        {"inside": F.lit(1)},
        start=F.col("ts"),
        end=F.col("ts") + F.expr("INTERVAL 1 HOUR"),
        fact_id="id",
        keys=["key"],
    )
    assert collect_as_map(totals_df, "id", "inside") == {
        interval_id: sum(
            key == interval_key and start <= ts <= start + HOUR for key, ts, _ in facts
        )
        for interval_key, start, interval_id in intervals
    }


def test_contained_terms(spark, either_plan):
    terms = ["", "a", "centro", "entro", "ñu 🙂", "centro cultural"]
    texts = ["el centro", "centro cultural", "", "un ñu 🙂", "xyz", None]
    result_df = with_contained_terms(
        frame(spark, "text string", zip(texts)),
        F.col("text"),
        frame(spark, "term string", zip(terms)),
        "found",
    )
    assert collect_as_map(result_df, "text", "found.term") == {
        text: sorted(term for term in terms if text is not None and term in text)
        for text in texts
    }


def test_connected_components_of_long_chain_star_and_ring(spark):
    nodes = [f"n{number}" for number in random.Random(2).sample(range(2000), 2000)]
    chain = nodes[:1200]
    star = nodes[1200:1990]
    ring = nodes[1990:]
    edges = [*zip(chain, chain[1:]), *zip(ring, ring[1:] + ring[:1])]
    edges += [(leaf, star[0]) for leaf in star] * 2
    members = defaultdict(set)
    for node, component in collect_tuples(
        connected_components(frame(spark, "a string, b string", edges))
    ):
        members[component].add(node)
    assert sorted(members.values(), key=len) == [set(ring), set(star), set(chain)]


def test_connected_components_ignores_self_loops(spark):
    assert (
        connected_components(frame(spark, "a string, b string", [("x", "x")])).count()
        == 0
    )
