"""Group a page's labelled fragments into event records based on HTML nesting."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

# HTML elements that have no closing tag.
VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
}

# Thresholds for a high-confidence field and for the summed confidence of a page's events.
HIGH_CONFIDENCE = 0.8
MIN_EVIDENCE = 2.6

Record = dict[str, dict]


def find_records(tags: Sequence[str], fields: Sequence[dict]) -> list[Record]:
    """Group a page's fields into event records, keeping the most confident field per label.

    Each field has a ``piece`` index into ``tags``, a ``predicted`` label and a ``confidence``.
    A record needs a title and at least two high-confidence fields. Only records whose title tag
    and depth have the highest total confidence are kept, which excludes headings, ads and menus.
    """
    depths = _compute_tag_depths(tags)
    by_markup = defaultdict(list)
    scores = Counter()
    for record in _split_records(depths, fields):
        confidences = [
            field["confidence"]
            for field in record.values()
            if field["confidence"] >= HIGH_CONFIDENCE
        ]
        if "titulo" in record and len(confidences) > 1:
            markup = tags[record["titulo"]["piece"]], depths[record["titulo"]["piece"]]
            by_markup[markup].append(record)
            scores[markup] += sum(confidences)
    best_markup = max(scores, key=scores.get, default=None)
    return by_markup[best_markup] if scores[best_markup] >= MIN_EVIDENCE else []


def _compute_tag_depths(tags: Sequence[str]) -> list[int]:
    """Return the nesting depth after each tag. A closing tag also closes unclosed descendants."""
    stack, open_counts, depths = [], Counter(), []
    for name in (tag.partition(".")[0] for tag in tags):
        if name.startswith("/"):
            initial_count = open_counts[name[1:]]
            while initial_count and open_counts[name[1:]] == initial_count:
                open_counts[stack.pop()] -= 1
        elif name and name not in VOID_TAGS:
            stack.append(name)
            open_counts[name] += 1
        depths.append(len(stack))
    return depths


def _split_records(depths: Sequence[int], fields: Sequence[dict]) -> Iterator[Record]:
    """Split fields into records at the list depth, merging adjacent non-conflicting siblings."""
    gap_depths = [0] + [
        min(depths[a["piece"] : b["piece"] + 1]) for a, b in pairwise(fields)
    ]
    list_depth = _infer_list_depth(fields, gap_depths)
    blocks = []
    for field, gap_depth in zip(fields, gap_depths):
        if not blocks or gap_depth <= list_depth:
            blocks.append((gap_depth, {}))
        _add_field(blocks[-1][1], field)

    record: Record = {}
    for gap_depth, block in blocks:
        confident = {
            label: field
            for label, field in block.items()
            if field["confidence"] >= HIGH_CONFIDENCE
        }
        conflicts = (
            record[label]["text"] != confident[label]["text"]
            for label in confident.keys() & record
        )
        if gap_depth < list_depth or any(conflicts):
            yield record
            record = {}
        for field in block.values():
            _add_field(record, field)
    yield record


def _infer_list_depth(fields: Sequence[dict], gap_depths: Sequence[int]) -> int:
    """Return the most common minimum depth between high-confidence fields with the same label."""
    min_depths, depth_counts = {}, Counter({0: 0})
    for field, gap_depth in zip(fields, gap_depths):
        min_depths = {
            label: min(depth, gap_depth) for label, depth in min_depths.items()
        }
        if field["confidence"] >= HIGH_CONFIDENCE:
            if field["predicted"] in min_depths:
                depth_counts[min_depths[field["predicted"]]] += 1
            min_depths[field["predicted"]] = float("inf")
    return max(depth_counts, key=lambda depth: (depth_counts[depth], depth))


def _add_field(record: Record, field: dict) -> None:
    existing = record.get(field["predicted"], field)
    record[field["predicted"]] = max(existing, field, key=lambda x: x["confidence"])
