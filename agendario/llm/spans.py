"""Find, format and mask text spans using only built-in Spark functions.

A span is a struct with ``kind``, ``start`` and ``end``. Offsets are zero-based, end-exclusive and
measured in code points. All operations are row-local and run in near-linear time in text length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from agendario.functions.columns import ColumnOrName, eval_once, to_column, or_empty

CONTEXT_CHARACTERS = 40

# Spark locates an offset by scanning from the start of the string, so slice texts in blocks.
_TEXT_BLOCK_SIZE = 1024


def find_matches(
    text: ColumnOrName, pattern: str, required_substring: str | None = None
) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``.

    Each match has ``start``, ``end``, ``value`` and ``before`` (the preceding context). The pattern
    must not match an empty string. ``required_substring`` must occur in every match; texts without
    it are skipped. A null text has no matches.
    """
    text = to_column(text)

    def build_matches(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(lengths, lambda left, right: left + right),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.substring(gaps[i], -CONTEXT_CHARACTERS, CONTEXT_CHARACTERS).alias(
                    "before"
                ),
            ),
        )

    matches = eval_once(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda values: F.when(
            F.size(values) > 0,
            eval_once(F.split(text, pattern), lambda gaps: build_matches(values, gaps)),
        ),
    )
    return or_empty(
        F.when(text.contains(required_substring), matches)
        if required_substring
        else matches
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-empty array, doubling the stride at each step."""

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_element(element: Column, i: Column) -> Column:
            return F.when(i < stride, element).otherwise(
                combine(acc[i - stride], element)
            )

        return F.transform(acc, combine_element)

    def scan(items: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.floor(F.log2(F.size(items))))
        strides = F.transform(
            exponents, lambda exponent: F.pow(F.lit(2), exponent).cast("int")
        )
        return F.aggregate(strides, items, scan_step)

    return eval_once(values, scan)


def format_spans(spans: ColumnOrName) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(entries, ",")


def mask_spans(text: ColumnOrName, spans: ColumnOrName, mask: str) -> Column:
    """Replace each group of overlapping or adjacent spans in the text with a single ``mask``."""
    text = to_column(text)
    ranges = F.sort_array(
        F.transform(
            spans,
            lambda span: F.struct(span.start.alias("start"), span.end.alias("end")),
        )
    )

    def build_masked_text(
        sorted_spans: Column, max_ends: Column, blocks: Column
    ) -> Column:
        def get_preceding_text(span: Column, i: Column) -> Column:
            start = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when(
                (i == 0) | (span.start > start),
                _substring_from_blocks(blocks, start, span.start),
            )

        tail = _substring_from_blocks(
            blocks, F.element_at(max_ends, -1), F.length(text)
        )
        return F.concat_ws(mask, F.transform(sorted_spans, get_preceding_text), tail)

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_TEXT_BLOCK_SIZE}}}+"), 0)
    masked = eval_once(
        ranges,
        lambda sorted_spans: eval_once(
            prefix_scan(sorted_spans.end, lambda left, right: F.greatest(left, right)),
            lambda max_ends: eval_once(
                blocks, lambda parts: build_masked_text(sorted_spans, max_ends, parts)
            ),
        ),
    )
    return F.when(text.isNotNull() & (F.size(spans) > 0), masked).otherwise(text)


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    first_block, last_block = (
        F.floor(offset / _TEXT_BLOCK_SIZE).cast("int") for offset in (start, end)
    )
    joined_blocks = F.array_join(
        F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
    )
    return F.substring(joined_blocks, start % _TEXT_BLOCK_SIZE + 1, end - start)
