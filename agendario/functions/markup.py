"""Regex-based helpers for the HTML of fetched pages and the Markdown of replies."""

from __future__ import annotations

import uuid
from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from agendario.functions.columns import ColumnOrName, eval_once, to_column
from agendario.functions.text import trim_to_null

# Random marker that will not collide with page content.
_SENTINEL = uuid.uuid4().hex

# HTML 4 and XML named entities and their code points, concatenated into a lookup string.
_HTML_ENTITY_CODES = "".join(
    f"&{name};{code}" for name, code in {**name2codepoint, "apos": 39}.items()
)

# A JSON token is an optional object key followed by a scalar or a bracket.
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_JSON_TOKEN_PATTERN = rf"(?:({_JSON_STRING_PATTERN})\s*+:\s*+)?({_JSON_STRING_PATTERN}|[\w.+-]++|[\[\]{{}}])"


def without_scripts(html: ColumnOrName) -> Column:
    """Remove script and style blocks from the HTML, leaving unclosed blocks in place.

    After an unclosed block, no later block with the same tag can close either, and trying each
    would take quadratic time. The page is split there, and only blocks with the other tag are
    removed from the remainder.
    """

    def strip_remaining_blocks(marked: Column) -> Column:
        head, tail = (F.substring_index(marked, _SENTINEL, side) for side in (1, -1))
        no_styles, no_scripts = (
            F.regexp_replace(tail, _tag_block_pattern(tag), "$2")
            for tag in ("style", "script")
        )
        return F.concat(
            head, F.when(tail.rlike("(?i)^<script"), no_styles).otherwise(no_scripts)
        )

    # The sentinel is appended to the page, then moved in front of the first unclosed block, if any.
    pattern = f"{_tag_block_pattern('script|style')}({_SENTINEL})"
    return eval_once(
        F.regexp_replace(F.concat(html, F.lit(_SENTINEL)), pattern, "$3$2"),
        strip_remaining_blocks,
    )


def _tag_block_pattern(tags: str) -> str:
    """Build a regex matching a closed block, or an unclosed one and all that follows as group 2."""
    return rf"(?is)<({tags})[\s/>].*?</\1\s*>|(<(?:{tags})[\s/>].*)"


def decode_entities(text: ColumnOrName) -> Column:
    """Decode named, decimal and hexadecimal HTML entities in a single, non-recursive pass."""

    def decode_segment(segment: Column) -> Column:
        def replace_entity(entity: Column) -> Column:
            after_name = F.split_part(F.lit(_HTML_ENTITY_CODES), entity, F.lit(2))
            digits = F.regexp_extract(entity, r"(?i)^&#x?(\w+)", 1)
            code_point = (
                F.when(entity.ilike("&#x%"), F.conv(digits, 16, 10))
                .when(entity.startswith("&#"), digits)
                .otherwise(F.substring_index(after_name, "&", 1))
                .try_cast("int")
            )
            is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(
                0xD800, 0xDFFF
            )
            character = F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
            suffix = F.substr(segment, F.length(entity) + 1)
            return F.when(is_valid, F.concat(character, suffix)).otherwise(segment)

        return eval_once(F.regexp_extract(segment, r"^&#?\w{1,8};", 0), replace_entity)

    def decode_if_needed(value: Column) -> Column:
        decoded = F.array_join(F.transform(F.split(value, "(?=&)"), decode_segment), "")
        return F.when(value.contains("&"), decoded).otherwise(value)

    return eval_once(text, decode_if_needed)


def json_as_markup(json: ColumnOrName) -> Column:
    """Convert JSON to HTML with the same nesting, using each key as its element's class."""

    def token_to_html(token: Column) -> Column:
        key, value = (
            F.regexp_extract(token, _JSON_TOKEN_PATTERN, group) for group in (1, 2)
        )
        decoded = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<string>")[
            0
        ]
        escaped = F.regexp_replace(F.regexp_replace(decoded, "&", "&amp;"), "<", "&lt;")
        content = F.when(value.startswith('"'), escaped).otherwise(
            F.nullif(value, F.lit("null"))
        )
        opening_tag = F.format_string(
            '<json class="%s">', F.regexp_replace(key, r"\W+", "")
        )
        return (
            F.when(value.isin("{", "["), opening_tag)
            .when(value.isin("}", "]"), "</json>")
            .otherwise(F.concat(opening_tag, content, F.lit("</json>")))
        )

    return F.array_join(
        F.transform(
            F.regexp_extract_all(json, F.lit(_JSON_TOKEN_PATTERN), 0), token_to_html
        ),
        "",
    )


def extract_first_tag_text(html: ColumnOrName, tag: str) -> Column:
    """Return the first ``tag`` element's trimmed content, or null if missing, unclosed or blank."""
    return trim_to_null(
        F.regexp_extract(html, rf"(?is)<{tag}(?:\s[^>]*)?>(.*?)</{tag}\s*>", 1)
    )


def has_html(text: ColumnOrName) -> Column:
    """Check whether the text contains an HTML-like tag; ``<3`` does not count."""
    return to_column(text).rlike(r"(?s)^(?>.*?</?[A-Za-z])[^>]*+>")


def citations(markdown: ColumnOrName) -> Column:
    """Extract the targets of ``[title](link)`` links, preserving order and duplicates."""
    # An unclosed link consumes the rest of the text to avoid rescanning it.
    pattern = F.lit(r"\]\((?:([^)]*+)\)|[^)]*+)")
    return F.array_remove(
        F.regexp_extract_all(F.coalesce(markdown, F.lit("")), pattern), ""
    )
