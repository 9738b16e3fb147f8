"""An event extractor trained on a hosted extractor's past responses.

Each page is split into fragments: text nodes, link targets and JSON leaves. Past responses label
the fragments as title, date and so on, and a classifier learns those labels from word, shape and
markup features. Every example is also included without markup features, to generalize to unseen
layouts. On a new page, the labelled fragments are grouped into events by their nesting. Pages are
not truncated, so events beyond the hosted extractor's input limit are also found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from agendario.functions.columns import eval_once, first_matching_label
from agendario.functions.markup import decode_entities, json_as_markup, without_scripts
from agendario.functions.text import trim, words
from agendario.models.categories import categorize_events, train_event_classifier
from agendario.models.records import find_records
from agendario.models.text_classifier import TokenClassifier
from agendario.operators.event_json import EVENT_FIELDS, explode_events, response_events
from agendario.operators.harvest import get_latest_responses
from agendario.operators.pages import is_page
from agendario.session import materialize, run_concurrently

# Fields that appear on the page. The category does not, so it is predicted from the others.
PAGE_FIELDS = ("link", "titulo", "fecha_original", "ubicacion", "descripcion")
OTHER = "other"
_LABELS = (*PAGE_FIELDS, OTHER)

_TAG_START = r"(?=<[A-Za-z/!])"

_EVENT = pa.schema(
    {
        "item_no": pa.int32(),
        **dict.fromkeys(PAGE_FIELDS, pa.string()),
        "certainty": pa.float64(),
    }
)
_EVENTS_PER_BATCH = 1024


@dataclass(frozen=True)
class PageExtractor:
    """Extracts events using a page fragment classifier and an event category classifier."""

    fields: TokenClassifier
    categories: TokenClassifier

    @classmethod
    def train(cls, fetches_df: DataFrame, responses_df: DataFrame) -> PageExtractor:
        """Train on the pages whose latest extractor response is well formed."""
        annotated_df = materialize(
            _with_fragments(fetches_df)
            .join(get_latest_responses(responses_df), "fetch_id")
            .select("fragments", response_events("response").alias("events"))
        )
        feature_sets = eval_once(
            _content_tokens(),
            lambda tokens: F.array(tokens, F.concat(tokens, _markup_tokens())),
        )
        training_df = _label_fragments(annotated_df).select(
            "label", F.explode(feature_sets).alias("tokens")
        )
        field_model, category_model = run_concurrently(
            fetches_df.sparkSession,
            lambda: TokenClassifier.train(
                training_df, F.col("tokens"), F.col("label"), _LABELS
            ),
            lambda: train_event_classifier(
                explode_events(annotated_df.select("events"))
            ),
        )
        return cls(field_model, category_model)

    def extract(self, fetches_df: DataFrame) -> DataFrame:
        """Return one row per titled event, with the minimum ``confidence`` of its fragments."""
        predictions_df = self.fields.predict(
            _explode_fragments(fetches_df),
            F.concat(_content_tokens(), _markup_tokens()),
        )
        field = F.struct(
            "position", "fragment.piece", "fragment.text", "predicted", "confidence"
        )
        is_field = F.col("predicted") != OTHER
        row = F.array(F.struct("tags", F.when(is_field, field).alias("field")))
        # A filter on the prediction would make Spark classify every fragment twice.
        relevant_rows = F.inline(F.when(is_field | F.col("tags").isNotNull(), row))
        events_df = (
            predictions_df.select("fetch_id", relevant_rows)
            .repartition("fetch_id")
            .sortWithinPartitions("fetch_id", "field")
            .mapInArrow(
                _assemble_events,
                from_arrow_schema(_EVENT).add(predictions_df.schema["fetch_id"]),
            )
        )
        return (
            categorize_events(self.categories, events_df)
            .withColumns(
                {"categoria": F.col("predicted"), "confidence": F.col("certainty")}
            )
            .select("fetch_id", "item_no", *EVENT_FIELDS, "confidence")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save both classifiers under ``path``."""
        run_concurrently(
            spark,
            lambda: self.fields.save(spark, f"{path}/fields"),
            lambda: self.categories.save(spark, f"{path}/categories"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PageExtractor:
        """Load the latest classifiers saved under ``path``."""
        names = ("fields", "categories")
        return cls(*[TokenClassifier.load(spark, f"{path}/{name}") for name in names])


def _with_fragments(fetches_df: DataFrame) -> DataFrame:
    """Parse each page into ``tags`` and ``fragments``.

    Each fragment has its ``text``, its ``kind`` and the surrounding tags (``around``).
    """
    is_json = F.col("body").rlike(r"^\s*[\[{]")
    markup = F.when(is_json, json_as_markup("body")).otherwise(without_scripts("body"))
    pieces = F.split(markup, _TAG_START)
    tags = F.transform("pieces", _tag_label)

    def extract_fragments(piece: Column, index: Column) -> Column:
        context_tags = F.array(
            *[F.get("tags", index + offset) for offset in (0, -1, -2, 1, 2)]
        )
        text_by_kind = {
            "href": F.regexp_extract(piece, r"""(?i)^<[^>]*?\shref=["']([^"']*)""", 1),
            "text": F.regexp_replace(piece, r"^<[^>]*>?", ""),
        }
        return F.array(
            *[
                F.struct(
                    trim(decode_entities(text)).alias("text"),
                    F.lit(kind).alias("kind"),
                    context_tags.alias("around"),
                    index.alias("piece"),
                )
                for kind, text in text_by_kind.items()
            ]
        )

    fragments = F.flatten(F.transform("pieces", extract_fragments))
    # Pages cost far more to process than their compressed size suggests, so repartition across all
    # cores. The downstream join or grouping on fetch_id reuses this shuffle.
    pages_df = fetches_df.where(is_page()).select("fetch_id", "body")
    n_partitions = max(
        pages_df.rdd.getNumPartitions(),
        pages_df.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        pages_df.repartition(n_partitions, "fetch_id")
        .withColumn("pieces", pieces)
        .withColumn("tags", tags)
        .withColumn("fragments", F.filter(fragments, lambda x: x["text"] != ""))
        .select("fetch_id", "tags", "fragments")
    )


def _explode_fragments(fetches_df: DataFrame) -> DataFrame:
    """Return each ``fragment`` with its ``position``. Only a page's first row has its ``tags``."""

    # Doing this after the explode would copy all tags into each row buffered for the classifier.
    def to_row(fragment: Column, position: Column) -> Column:
        tags = F.when(position == 0, F.col("tags")).alias("tags")
        return F.struct(tags, position.alias("position"), fragment.alias("fragment"))

    exploded_df = _with_fragments(fetches_df).select(
        "fetch_id", F.inline_outer(F.transform("fragments", to_row))
    )
    return exploded_df.dropna(subset=["fetch_id", "fragment"])


def _tag_label(piece: Column) -> Column:
    tag_name = F.lower(F.regexp_extract(piece, r"^<(/?[\w-]+)", 1))
    return F.concat_ws(
        ".", tag_name, F.regexp_extract(piece, r"""^<[^>]*?\sclass=["']([^"']*)""", 1)
    )


def _markup_tokens() -> Column:
    return F.transform(
        "fragment.around",
        lambda tag, index: F.format_string("%s:%d:%s", "fragment.kind", index, tag),
    )


def _content_tokens() -> Column:
    """Build a fragment's features: words, length bucket, word shape, shape prefix and suffix."""
    text = shape = F.col("fragment.text")
    for pattern, symbol in (
        (r"\p{Ll}+", "a"),
        (r"\p{Lu}+", "A"),
        (r"\d+", "0"),
        (r"(?:a[ -])++", "a"),
    ):
        shape = F.regexp_replace(shape, pattern, symbol)

    def build_shape_features(word_shape: Column) -> Column:
        features = {
            "size": F.floor(F.log2(F.length(text))),
            "shape": word_shape,
            "start": F.substring(word_shape, 1, 5),
            "end": F.substring(word_shape, -2, 2),
        }
        return F.array(
            *[F.concat(F.lit(f"{name}:"), value) for name, value in features.items()]
        )

    return F.array_union(
        eval_once(shape, build_shape_features),
        words(F.regexp_replace(text, r"\d", "0")),
    )


def _label_fragments(annotated_df: DataFrame) -> DataFrame:
    """Label each fragment with the field of the extractor response that matches its text, if any.

    A response may omit events, so an unmatched fragment is labelled "other" only if no fragment
    with the same markup on its page is matched.
    """

    def with_label(fragment: Column) -> Column:
        matches = {
            name: F.array_contains(name, fragment["text"]) for name in PAGE_FIELDS
        }
        markup = F.concat_ws(" ", fragment["kind"], F.slice(fragment["around"], 1, 2))
        label = first_matching_label(matches, OTHER)
        return F.struct(
            fragment.alias("fragment"), markup.alias("markup"), label.alias("label")
        )

    def drop_ambiguous_negatives(labelled: Column) -> Column:
        matched_markups = F.array_distinct(
            F.filter(labelled, lambda x: x["label"] != OTHER)["markup"]
        )
        return eval_once(
            matched_markups,
            lambda markups: F.filter(
                labelled,
                lambda x: (x["label"] != OTHER)
                | ~F.array_contains(markups, x["markup"]),
            ),
        )

    field_values = {name: F.transform(f"events.{name}", trim) for name in PAGE_FIELDS}
    has_title = F.arrays_overlap("titulo", "fragments.text")
    pages_df = annotated_df.withColumns(field_values).where(has_title)
    return pages_df.select(
        F.inline(
            eval_once(F.transform("fragments", with_label), drop_ambiguous_negatives)
        )
    )


def _assemble_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assemble events from a sorted stream of fields, buffering one page at a time."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["fetch_id"], batch["tags"], batch["field"].to_pylist())
    )
    pages = groupby(rows, itemgetter(0))
    keyed_events = (
        (fetch_id, event)
        for fetch_id, page in pages
        for event in _extract_page_events(page)
    )
    while chunk := list(islice(keyed_events, _EVENTS_PER_BATCH)):
        fetch_ids, events = zip(*chunk)
        yield pa.RecordBatch.from_pylist(events, _EVENT).append_column(
            "fetch_id", pa.array(fetch_ids)
        )


def _extract_page_events(rows: Iterable[tuple]) -> Iterator[dict]:
    """Yield a page's events, with ``certainty`` set to each event's minimum field confidence."""
    _, tag_lists, fields = zip(*rows)
    tags = next(tags for tags in tag_lists if tags.is_valid).as_py()
    for item_no, record in enumerate(
        find_records(tags, list(filter(None, fields))), start=1
    ):
        min_confidence = min(field["confidence"] for field in record.values())
        field_values = {name: field["text"] for name, field in record.items()}
        yield {"item_no": item_no, **field_values, "certainty": min_confidence}
