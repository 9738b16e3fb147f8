"""Parse RSS feeds into raw events."""

from __future__ import annotations

from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from agendario.functions.columns import ColumnOrName, to_column
from agendario.functions.text import trim_to_null

_ITEM_TAGS = ("title", "pubDate", "link", "description")


def feed_events(body: ColumnOrName, category: ColumnOrName) -> Column:
    """Parse a feed into an array of raw events, one per ``rss/channel/item``.

    Returns null unless the body is well-formed XML. Spark's built-in XML functions either fail
    the task or return partial results on a malformed feed, so this uses expat in an Arrow UDF.
    """
    items = F.arrow_udf(_parse_feeds, "array<array<string>>")(body)

    def to_event(item: Column) -> Column:
        fields = {
            tag: trim_to_null(item[index]) for index, tag in enumerate(_ITEM_TAGS)
        }
        return F.struct(
            fields["title"].alias("titulo"),
            fields["pubDate"].alias("fecha_original"),
            to_column(category).alias("categoria"),
            F.lit(None).cast("string").alias("ubicacion"),
            fields["link"].alias("link"),
            fields["description"].alias("descripcion"),
        )

    return F.transform(items, to_event)


def _parse_feeds(bodies: pa.Array) -> pa.Array:
    feeds = [
        None if body is None else _parse_items(body) for body in bodies.to_pylist()
    ]
    return pa.array(feeds, pa.list_(pa.list_(pa.string())))


def _parse_items(body: str) -> list[list[str | None]] | None:
    # Namespace processing is off, so a prefixed name such as media:title is a literal tag name.
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    parser.buffer_text = True
    try:
        parser.Parse(body, True)
    except expat.ExpatError:
        return None
    root = builder.close()
    items = root.findall("channel/item") if root.tag == "rss" else []
    return [[_element_text(item.find(tag)) for tag in _ITEM_TAGS] for item in items]


def _element_text(element: Element | None) -> str | None:
    return None if element is None else "".join(element.itertext())
