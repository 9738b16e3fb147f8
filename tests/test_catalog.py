"""Tests for event and catalog operators on small synthetic datasets."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from agendario.functions.times import instant
from agendario.operators import catalog, duplicates, events
from agendario.operators.pages import clean_html_pages, extract_events
from agendario.sources.schemas import EVENTOS, FETCHES, SCRAPED_EVENTS
from tests.samples import make_event, make_fetch, sighting
from tests.support import (
    START,
    assert_same_rows,
    at,
    collect_as_map,
    frame,
    collect_dicts,
    collect_tuples,
)


def test_trims_values_only_before_truncation(spark):
    title = "🙂" * 199 + " x"
    rows = [
        sighting(1, titulo=f"\xa0{title}"),
        sighting(2, titulo="t" * 200 + " ", ubicacion="\t"),
    ]
    cleaned_df = events.standardize_events(frame(spark, SCRAPED_EVENTS, rows))
    assert collect_tuples(cleaned_df, "titulo", "ubicacion", "was_cut") == [
        (title[:200], None, True),
        ("t" * 200, None, False),
    ]


def test_validation_reports_first_rejection_reason(spark):
    rows = [
        sighting(1, titulo=" ", link=None),
        sighting(2, fuente=None, fecha_original="2024-01-01"),
        sighting(3, fecha_original="2024-01-30T23:59:59"),
        sighting(4, fecha_original="2024-01-31"),
        sighting(5, fecha_original="a confirmar"),
    ]
    validated_df = events.prepare_events(
        frame(spark, SCRAPED_EVENTS, rows), instant(START)
    )
    expected_reasons = {
        1: "missing_titulo",
        2: "missing_fuente",
        3: "past",
        4: None,
        5: None,
    }
    assert collect_as_map(validated_df, "item_id", "reason") == expected_reasons


def test_upsert_overwrites_with_null_and_preserves_immutable_columns(spark):
    catalog_df = frame(
        spark, EVENTOS, [make_event("a", ubicacion="Club"), make_event("b")]
    )
    changed_event = make_event(
        "a", id=None, titulo="Nuevo", categoria="cultura", fuente_tipo="xhr"
    )
    batch_df = frame(spark, EVENTOS, [changed_event, make_event("c", id=None)])
    merged_df = catalog.upsert_events(catalog_df, batch_df, START)
    assert collect_as_map(merged_df, "link", "action") == {
        "a": "updated",
        "b": "untouched",
        "c": "inserted",
    }
    expected = make_event(
        "a", titulo="Nuevo", ubicacion=None, fuente_tipo=None, scraped_at=START
    )
    assert_same_rows(merged_df.filter("link = 'a'"), [expected])
    assert_same_rows(
        catalog.upsert_events(merged_df, batch_df, START), merged_df.drop("action")
    )


def test_upsert_supports_title_as_merge_key(spark):
    catalog_df, batch_df = (
        frame(spark, EVENTOS, [make_event(link, titulo="Igual")]) for link in "ab"
    )
    merged_df = catalog.upsert_events(catalog_df, batch_df, START, key="titulo")
    assert collect_tuples(merged_df, "link", "action") == [("a", "updated")]


def test_undated_events_are_neither_purged_nor_upcoming(spark):
    dates = {
        "past": at(microseconds=-1),
        "later": at(days=1),
        "now": START,
        "undated": None,
    }
    catalog_df = frame(
        spark, EVENTOS, [make_event(link, fecha_iso=ts) for link, ts in dates.items()]
    )
    assert collect_tuples(catalog.eventos_futuros(catalog_df, START), "link") == [
        ("now",),
        ("later",),
    ]
    assert catalog.purge_past_events(catalog_df, START).count() == 3


def test_search_applies_requested_columns_order_and_limit(spark):
    rows = [make_event(str(day), fecha_iso=at(days=day)) for day in range(-1, 5)]
    catalog_df = frame(
        spark,
        EVENTOS,
        [*rows, make_event("x", categoria="Shows", fecha_iso=at(days=9))],
    )
    result_df = catalog.search_events(
        catalog_df, "shows", START, ["link"], [F.desc("fecha_iso")], limit=2
    )
    assert collect_tuples(result_df) == [("4",), ("3",)]


def test_replay_reinserts_purged_events_and_updates_rescheduled_events(spark):
    existing_rows = [
        make_event(link, fecha_iso=at(days=1))
        for link in ("rescheduled", "purged", "gone")
    ]
    batches = [("rescheduled", 2), ("purged", 3)]
    batch_rows = [
        make_event(link, categoria="cultura", fecha_iso=at(days=9), step=n)
        for link, n in batches
    ]
    # The third run's timestamp is earlier than the second run's.
    states_df = catalog.replay_runs(
        frame(spark, EVENTOS, existing_rows),
        frame(spark, f"{EVENTOS.ddl}, step int", batch_rows),
        [at(days=0), at(days=2), at(hours=1)],
    )
    assert sorted(
        collect_tuples(states_df.filter("is_current"), "link", "categoria", "action")
    ) == [
        ("purged", "cultura", "inserted"),
        ("rescheduled", "shows", "updated"),
    ]
    purged_df = states_df.dropna(subset="purged_in")
    assert collect_as_map(purged_df, "link", "purged_in") == {"purged": 2, "gone": 2}


def test_reverting_to_earlier_values_creates_new_version(spark):
    venues = ["Club", " Club ", None, "Club"]
    rows = [
        sighting(n, link="a", ubicacion=v, fetched_at=at(days=n))
        for n, v in enumerate(venues)
    ]
    history_df = events.listing_change_history(frame(spark, SCRAPED_EVENTS, rows * 2))
    assert sorted(
        collect_tuples(
            history_df, "version", "valid_from", "valid_to", "sightings", "changed"
        )
    ) == [
        (1, at(days=0), at(days=2), 2, []),
        (2, at(days=2), at(days=3), 1, ["ubicacion"]),
        (3, at(days=3), None, 1, ["ubicacion"]),
    ]


def test_clusters_across_title_changes_but_not_on_empty_normalized_titles(spark):
    listings = [
        ("c", "Peña 1"),
        (" b", "¡PENA  1!"),
        ("b", "Otro"),
        ("a", "otro"),
        ("", "otro"),
    ]
    listings += [("x", "..."), ("y", "!"), ("z", None)]
    clusters_df = duplicates.duplicate_event_clusters(
        frame(spark, "link string, titulo string", listings)
    )
    assert sorted(collect_tuples(clusters_df)) == [(link, "a", 3) for link in "abc"] + [
        (x, x, 1) for x in "xyz"
    ]


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(11, 20), Fraction(1)])
def test_similar_pairs_match_brute_force_for_short_and_long_titles(spark, threshold):
    rng = random.Random(6)
    title_specs = [(12, n_words) for n_words in range(12)] * 20 + [
        (90, n_words) for n_words in range(50, 90)
    ] * 2
    titles = {
        f"{n:03}": set(rng.sample(range(vocab_size), n_words))
        for n, (vocab_size, n_words) in enumerate(title_specs)
    }
    rows = [
        make_event(
            link, titulo=" ".join(map(str, words)), fuente=link[-1], fecha_iso=START
        )
        for link, words in titles.items()
    ]
    expected = [
        {"link_a": a, "link_b": b, "similarity": len(x & y) / len(x | y)}
        for (a, x), (b, y) in combinations(titles.items(), 2)
        if a[-1] != b[-1] and x and len(x & y) >= threshold * len(x | y)
    ]
    assert_same_rows(
        duplicates.similar_event_pairs(frame(spark, EVENTOS, rows), threshold), expected
    )


def test_extractor_failures_are_isolated_per_page(spark):
    def fake_extractor(text: str, url: str) -> str | None:
        if text == "bad":
            # The API key is a dummy test value.
            raise TimeoutError("no answer from /v1?key=abc123")
        return None if text == "none" else f'["{text}"]'

    fetches = [
        make_fetch(n, body=body)
        for n, body in enumerate(["<style>x</style>ok", "bad", "none"])
    ]
    results = collect_dicts(
        extract_events(clean_html_pages(frame(spark, FETCHES, fetches)), fake_extractor)
    )
    assert [row["response"] for row in results] == ['["ok"]', None, None]
    assert results[0]["error"] is None and "key=***" in results[1]["error"]
    assert "NoneType" in results[2]["error"]


def test_similar_pairs_distribute_skewed_titles_across_tasks(spark):
    rows = [
        make_event(f"{n:04}", fuente=f"site {n}", fecha_iso=START) for n in range(2000)
    ]
    rows += [
        make_event(f"own {n}", titulo="Feria", fecha_iso=START) for n in range(60_000)
    ]
    rows += [make_event("guest", titulo="Feria", fuente="Otro", fecha_iso=START)]
    pairs_df = duplicates.similar_event_pairs(frame(spark, EVENTOS, rows))
    pairs_per_task = collect_as_map(
        pairs_df.groupBy(F.spark_partition_id().alias("task")).count(), "task", "count"
    )
    assert (
        sum(pairs_per_task.values())
        == pairs_df.distinct().count()
        == 2000 * 1999 // 2 + 60_000
    )
    assert max(pairs_per_task.values()) < sum(pairs_per_task.values()) / 2
