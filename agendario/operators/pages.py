"""Preprocess fetched HTML and XHR pages and extract events from them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agendario.functions.markup import extract_first_tag_text, without_scripts
from agendario.functions.secrets import redact
from agendario.operators.keyed import lookup
from agendario.session import materialize

# Maximum number of characters passed to the extractor per page.
EXTRACTOR_INPUT_CHARS = 8000

# Takes a page's cleaned text and URL; returns a JSON array of events, or raises.
# TimeoutError indicates a retryable failure.
Extractor = Callable[[str, str], str]

_EXTRACTION_RESULT_TYPE = pa.struct(
    {"response": pa.string(), "error": pa.string(), "timed_out": pa.bool_()}
)


def fetch_succeeded() -> Column:
    """Check whether a fetch returned HTTP 200. False if it timed out."""
    return F.col("http_status").eqNullSafe(200)


def is_page() -> Column:
    """Check whether a fetch successfully downloaded an HTML page or an XHR response."""
    return F.col("fuente_tipo").isin("html", "xhr") & fetch_succeeded()


def clean_html_pages(
    fetches: DataFrame, max_chars: int = EXTRACTOR_INPUT_CHARS
) -> DataFrame:
    """Replace each page's ``body`` with ``clean_text``, ``clean_chars`` and ``truncated``.

    Scripts and styles are stripped before truncation, so they do not count toward the
    extractor's ``max_chars`` limit.
    """
    return (
        fetches.filter(is_page() & F.col("body").isNotNull())
        .withColumn("body", without_scripts("body"))
        .withColumn("clean_text", F.substring("body", 1, max_chars))
        .withColumn("clean_chars", F.length("body").cast("bigint"))
        .withColumn("truncated", F.col("clean_chars") > max_chars)
        .drop("body")
    )


def group_duplicate_pages(pages: DataFrame) -> DataFrame:
    """Map each cleaned page to the earliest page with identical text in the same run.

    Only that canonical page (``served_by``) needs a model call. Grouping by content hash avoids
    shuffling the full text.
    """
    group_keys = ["run_id", "digest"]
    digests = materialize(
        pages.select(
            "fetch_id",
            "run_id",
            "fetched_at",
            F.sha2("clean_text", 256).alias("digest"),
        )
    )
    groups = digests.groupBy(*group_keys).agg(
        F.min_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("served_by"),
        F.count("*").alias("group_size"),
    )
    needs_extraction = (F.col("fetch_id") == F.col("served_by")).alias(
        "needs_extraction"
    )
    return lookup(digests, groups, group_keys).select(
        "fetch_id", "run_id", "served_by", needs_extraction, "group_size"
    )


def extract_events(pages: DataFrame, extractor: Extractor | None = None) -> DataFrame:
    """Replace each page's ``clean_text`` with the extractor's ``response`` or an ``error``.

    Errors are captured per page, and ``timed_out`` flags timeouts. Without an extractor, a
    rule-based fallback parses one event per page from its ``title`` and ``time`` tags, with no
    model call or Python UDF.
    """
    if extractor is None:
        return _extract_by_rule(pages)

    def try_extract(text: str, url: str) -> tuple[str | None, str | None, bool]:
        try:
            response = extractor(text, url)
            if not isinstance(response, str):
                raise TypeError(
                    f"the extractor returned {type(response).__name__}, not text"
                )
            return response, None, False
        except Exception as error:
            return None, repr(error), isinstance(error, TimeoutError)

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = list(
                map(
                    try_extract,
                    batch["clean_text"].to_pylist(),
                    batch["url"].to_pylist(),
                )
            )
            batch = batch.drop_columns("clean_text")
            for field, values in zip(
                _EXTRACTION_RESULT_TYPE,
                pa.array(results, _EXTRACTION_RESULT_TYPE).flatten(),
            ):
                batch = batch.append_column(field, values)
            yield batch

    passthrough_ddl = pages.drop("clean_text").schema.toDDL()
    output_schema = (
        f"{passthrough_ddl}, response string, error string, timed_out boolean"
    )
    return pages.mapInArrow(extract_batches, output_schema).withColumn(
        "error", redact("error")
    )


def extract_distinct_pages(
    pages: DataFrame, extractor: Extractor | None = None
) -> DataFrame:
    """Run ``extract_events``, reusing the earliest page's result for duplicates within a run."""
    groups = materialize(group_duplicate_pages(pages))
    canonical_pages = pages.join(
        groups.filter(F.col("needs_extraction")), "fetch_id", "left_semi"
    )
    results = extract_events(canonical_pages, extractor).select(
        F.col("fetch_id").alias("served_by"), "response", "error", "timed_out"
    )
    mapped_pages = pages.drop("clean_text").join(
        groups.select("fetch_id", "served_by"), "fetch_id"
    )
    return lookup(mapped_pages, materialize(results), ["served_by"]).drop("served_by")


def _extract_by_rule(pages: DataFrame) -> DataFrame:
    event = F.struct(
        extract_first_tag_text("clean_text", "title").alias("titulo"),
        extract_first_tag_text("clean_text", "time").alias("fecha_original"),
        F.col("url").alias("link"),
    )
    has_title = F.col("_event.titulo").isNotNull()
    response = F.to_json(F.array("_event"), {"ignoreNullFields": "false"})
    return (
        pages.withColumn("_event", event)
        .withColumn("response", F.when(has_title, response))
        .withColumn("error", F.when(~has_title, "the page has no title"))
        .withColumn("timed_out", F.lit(False))
        .drop("_event", "clean_text")
    )
