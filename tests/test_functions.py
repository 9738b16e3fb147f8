"""Edge case tests for column expressions."""

from __future__ import annotations

import random
import re
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from agendario.functions import dates, markup, numbers, secrets, text, times
from agendario.functions.columns import deterministic_uuid
from tests.support import START, collect_as_map, frame, collect_tuples


@pytest.fixture
def check(spark):
    """Return a helper that asserts a string column function maps each input to its expected value."""

    def assert_cases(function, cases: dict) -> None:
        df = frame(spark, "text string", zip(cases))
        assert (
            collect_as_map(df.withColumn("result", function("text")), "text", "result")
            == cases
        )

    return assert_cases


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def test_parse_event_time(check):
    cases = {
        "Sábado 10 de Febrero, 21:00 hs": utc(2024, 2, 10, 21),
        " 9  DE\xa0MARZO de 2025 - 9:30 a 23:59 ": utc(2025, 3, 9, 9, 30),
        "a las 20:00 del 10/2/2024": utc(2024, 2, 10),
        "5 de mayo o 1/2/2024 18:15": utc(2024, 5, 5, 18, 15),
        "3 de abril de 20245, 123:45 y 7:05": utc(2024, 4, 3, 7, 5),
        "29 de febrero": utc(2024, 2, 29),
        "2024-02-10": utc(2024, 2, 10),
        "2024-02-10t18:00:00z": utc(2024, 2, 10, 18),
        "2024-02-10T18:00:00-03:30": utc(2024, 2, 10, 21, 30),
        "Mon, 10 Feb 2024 21:00:00 GMT": utc(2024, 2, 10, 21),
        "Sat, 10 Feb 2024 21:00:00 +0100": utc(2024, 2, 10, 20),
    }
    unparseable = [
        None,
        "",
        "Próximamente",
        "10/02",
        "110/02/2024",
        "3 de mayores",
        "31 de Febrero o 1 de marzo",
        "14 de Marzo, 25:00 hs",
        "2024-02-30",
        "2024-02-10T18:00:60",
        "el 2024-02-10",
        "1/13/2024",
        "1/1/0000",
    ]
    cases |= dict.fromkeys(unparseable)
    check(lambda column: dates.parse_event_time(column, times.instant(START)), cases)


def test_missing_year_is_inferred_with_thirty_day_lookback(check):
    reference_ts = times.instant(utc(2024, 1, 15, 23, 59))
    cases = {"16 de diciembre": utc(2023, 12, 16), "15 de diciembre": utc(2024, 12, 15)}
    check(lambda column: dates.parse_event_time(column, reference_ts), cases)


def test_time_zone_applies_only_to_times_without_offset(check):
    cases = {
        "Sábado 16 de Noviembre, 21:00 hs": utc(2024, 11, 17),
        "2024-11-16T21:00:00Z": utc(2024, 11, 16, 21),
    }
    zone = "America/Argentina/Cordoba"
    check(
        lambda column: dates.parse_event_time(column, times.instant(START), zone), cases
    )


def test_parse_requested_date(check):
    cases = {
        "el 12/2 a las 25:00": date(2024, 2, 12),
        "el 12/2/24": date(2024, 2, 12),
        "12/2/2023 o 1/3": date(2023, 2, 12),
        "el 3   de\nABRIL": date(2024, 4, 3),
        "31/2": None,
        "1/123": None,
    }
    check(
        lambda column: dates.parse_requested_date(column, times.instant(START)), cases
    )


def test_trim_to_null_strips_only_unicode_whitespace(check):
    cases = {"\xa0\t a  b\x85\N{IDEOGRAPHIC SPACE}": "a  b", " \r\n": None, None: None}
    check(text.trim_to_null, cases | {"\N{ZERO WIDTH SPACE}": "\N{ZERO WIDTH SPACE}"})


def test_tokenization_normalizes_case_and_precomposed_and_combining_accents(check):
    cases = {
        "¡MÚSICA electro\N{COMBINING ACUTE ACCENT}nica!": ["musica", "electronica"],
        "pop-up_Güemes 🙂 2024 Ñandú": ["pop", "up", "guemes", "2024", "nandu"],
        "...": [],
    }
    check(text.words, cases)
    check(
        lambda column: text.word_bigrams(text.words(column)),
        {"a b c": ["a b", "b c"], "a": [], "": []},
    )


def test_redaction(check):
    # These credentials are fake test values.
    cases = {
        "GET /a?token=abc&x=1": "GET /a?token=***&x=1",
        "APIKEY=abc": "apikey=***",
        "Password=p\xa0w": "password=***\xa0w",
        "hockey=1": "hockey=***",
        "token=": "token=***",
        'Bearer abc {"token":"abc"}': 'Bearer abc {"token":"abc"}',
        "key=" + "s" * 400 + " fin": "key=*** fin",
        "🙂" * 298 + "key=secret": "🙂" * 298 + "ke",
        None: None,
    }
    check(secrets.redact, cases)


def test_removes_script_and_style_blocks(check):
    cases = {
        'a<SCRIPT x>\n"</p><style>"</script >b<style/>c</STYLE>d': "abd",
        "<style-guide>a</style>": "<style-guide>a</style>",
        "a<script>b<style>c</style>d": "a<script>bd",
        "<scr<script></script>ipt>a</script>": "<script>a</script>",
    }
    check(markup.without_scripts, cases)


def test_block_removal_matches_single_pass_regex(check):
    rng = random.Random(7)
    fragments = [
        "<script>",
        "</script>",
        "<STYLE ",
        "</style\n>",
        "</sty",
        "le>",
        "<scr",
        "ipt>",
        "ñ",
    ]
    pages = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    pattern = re.compile(r"(?is)<(script|style)[\s/>].*?</\1\s*>")
    check(
        markup.without_scripts,
        {page: pattern.sub("", page) for page in pages} | {None: None},
    )


def test_many_unclosed_tags_and_links_take_linear_time(spark):
    tags = F.repeat("text", 300_000)
    links = F.repeat(F.concat("text", F.lit("](")), 300_000)
    df = frame(spark, "text string", [("<script><style>",)])
    result_df = df.select(
        F.length(markup.without_scripts(tags)), markup.citations(links)
    )
    assert collect_tuples(result_df) == [(4_500_000, [])]


def test_citation_extraction_and_html_detection(check):
    cases = {
        "[a](x) [b]() ](y](z) w)": ["x", "y](z"],
        "https://a.example": [],
        None: [],
    }
    check(markup.citations, cases)
    check(
        markup.has_html,
        {"<3 >": False, "> <b": False, "a </b\n c >": True, "<3 <i>": True},
    )


def test_exact_halves_round_away_from_zero(spark):
    df = frame(spark, "a bigint, b bigint", [(201, 20_000), (-201, 2), (5, 2), (1, 0)])
    result_df = df.select(
        numbers.divide_half_up("a", "b"), numbers.percentage("a", "b", 2)
    )
    assert collect_tuples(result_df) == [
        (0, 1.01),
        (-101, -10050.0),
        (3, 250.0),
        (None, None),
    ]


def test_calendar_functions_use_utc_before_and_after_epoch(spark):
    df = frame(
        spark,
        "ts timestamp",
        zip([utc(2024, 2, 4, 23, 59, 59, 999_999), utc(1969, 12, 31, 1)]),
    )
    result_df = df.select(
        times.utc_day("ts"), times.utc_week("ts"), times.format_iso_millis("ts")
    )
    assert collect_tuples(result_df) == [
        (date(2024, 2, 4), date(2024, 1, 29), "2024-02-04T23:59:59.999Z"),
        (date(1969, 12, 31), date(1969, 12, 29), "1969-12-31T01:00:00.000Z"),
    ]


def test_deterministic_uuid_distinguishes_column_boundaries_and_null_positions(spark):
    df = frame(
        spark,
        "a string, b string",
        [("x", "yz"), ("xy", "z"), ("x", None), (None, "x")],
    )
    ids_df = df.select(deterministic_uuid("test", "a", "b").alias("id"))
    pattern = "^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"
    assert ids_df.filter(F.col("id").rlike(pattern)).distinct().count() == 4


def test_character_references_are_decoded_once(check):
    unchanged = [
        "a & b",
        "&nada;",
        "&#0;",
        "&#xD800;",
        "&#99999999;",
        "&;",
        "&amp",
        "",
        None,
    ]
    decoded = {
        "M&uacute;sica &#243;&#x1F642;": "Música ó🙂",
        "&amp;lt;&Ntilde;&apos;": "&lt;Ñ'",
    }
    check(markup.decode_entities, decoded | dict(zip(unchanged, unchanged)))


def test_json_as_markup_converts_leaves_to_elements(check):
    leaves = '<json class="ab">1.50</json><json class="c"><json class="">&lt;é:</json></json>'
    json_text = r'{"a-b": 1.50, "c": ["<\u00e9:", null]}'
    check(markup.json_as_markup, {json_text: f'<json class="">{leaves}</json>'})
