"""Parsing tests for feeds and extractor responses, using synthetic and often malformed input."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F
from agendario.operators.event_json import response_events
from agendario.operators.feeds import feed_events
from agendario.sources.schemas import ERROR_PAYLOADS, WEBHOOK_DELIVERIES
from tests import brute_force
from tests.support import assert_same_rows, at, collect_as_map, frame

EDGE_CASE_VALUES = [
    None,
    False,
    True,
    0,
    0.0,
    7,
    2.5,
    12345678.9,
    0.0001,
    -1e-07,
    "0.0",
    [98765432.1, {"1.50": 0.0002}],
    "",
    " ",
    "0",
    "false",
    'a "b"\n🙂',
    [],
    {"z": 1, "a": [2]},
]


def fuzz_texts(texts: list[str], num_mutations: int) -> list[str]:
    """Return the texts plus random mutations that delete, insert or replace one substring."""
    rng = random.Random(5)
    fragments = [
        "",
        "",
        "[",
        "]",
        "{",
        "}",
        ",",
        ":",
        '"',
        "'",
        " ",
        "\n",
        "null",
        "NaN",
        "```",
        "\\",
    ]
    results = set(texts)
    for text in rng.choices(texts, k=num_mutations):
        start = rng.choice([0, len(text), rng.randrange(len(text) + 1)])
        results.add(
            text[:start]
            + rng.choice(fragments)
            + text[start + rng.choice([0, 1, 9, 999]) :]
        )
    return sorted(results)


def test_feed_parsing_matches_reference(spark):
    items = (
        "<item><m:title>no</m:title><title> a &amp;amp; &#233; </title><title>second</title></item>"
        "<item/><item><description><![CDATA[<b>&amp;</b>]]> x<i>y</i>\r\nz<!-- c --></description>"
        "<link>\xa0</link><pubDate>hoy</pubDate></item>"
        "<group><item><title>no</title></item></group>"
    )
    feed = f'<rss xmlns:m="urn:m"><channel><title>site</title>{items}</channel></rss>'
    with_prolog = '<?xml version="1.0" encoding="ISO-8859-1"?>' + feed.replace(
        "hoy", "mañana"
    )
    bodies = [
        feed,
        with_prolog,
        " " + with_prolog,
        feed[:-6],
        feed + "x",
        feed.replace("hoy", "&nbsp;"),
    ]
    bodies += [f"<feed>{feed}</feed>", "<rss/>", "", None]
    parsed_df = frame(spark, "body string", zip(bodies)).withColumn(
        "events", feed_events("body", F.lit("shows"))
    )
    events = collect_as_map(parsed_df, "body", "events")
    assert events == {
        body: brute_force.parse_feed_events(body, "shows") for body in bodies
    }
    assert [event["titulo"] for event in events[feed]] == ["a &amp; é", None, None]
    assert events[feed][2]["descripcion"] == "<b>&amp;</b> xy\nz"


def test_feed_parsing_blocks_xxe_and_entity_expansion_attacks(spark, tmp_path):
    (tmp_path / "private").write_text("private")
    feed = "<rss><channel><item><title>a&e9;</title></item></channel></rss>"
    nested_entities = "".join(
        f'<!ENTITY e{n + 1} "{f"&e{n};" * 10}">' for n in range(9)
    )
    xxe_payload = (
        f'<!DOCTYPE rss [<!ENTITY e9 SYSTEM "file://{tmp_path}/private">]>{feed}'
    )
    xml_bomb = f'<!DOCTYPE rss [<!ENTITY e0 "ha">{nested_entities}]>{feed}'
    titles = feed_events("body", F.lit("shows"))["titulo"]
    parsed_df = frame(spark, "body string", zip([xxe_payload, xml_bomb])).withColumn(
        "titles", titles
    )
    assert collect_as_map(parsed_df, "body", "titles") == {
        xxe_payload: ["a"],
        xml_bomb: None,
    }


def test_extractor_response_parsing_matches_reference(spark):
    events = [
        {"titulo": value, "Link": "no", "link": "l"} for value in EDGE_CASE_VALUES
    ]
    responses = [
        json.dumps(value)
        for value in [events, *events, *EDGE_CASE_VALUES, {"eventos": events}]
    ]
    responses += [json.dumps([{}, value]) for value in EDGE_CASE_VALUES]
    responses += [
        "```JSON\n[{}]\n```",
        " ```{}",
        "[]```\n",
        "```",
        "{},{}",
        "[{}] fin",
        "[{},]",
        "",
    ]
    responses = [*fuzz_texts(responses, 3000), None]
    parsed_df = frame(spark, "text string", zip(responses)).withColumn(
        "events", response_events("text")
    )
    expected = [
        {"text": text, "events": brute_force.parse_response_events(text)}
        for text in responses
    ]
    assert_same_rows(parsed_df, expected)
