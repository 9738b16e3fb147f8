"""Jobs that run an extractor over fetched pages, retry timeouts and reprocess dead letters."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendario.functions.columns import first_matching_label, or_empty
from agendario.operators.event_json import response_events
from agendario.operators.keyed import first_per_key, top_per_key, semi_join, anti_join
from agendario.operators.pages import (
    Extractor,
    clean_html_pages,
    extract_distinct_pages,
    extract_events,
)
from agendario.session import materialize
from agendario.sources.dead_letters import (
    EXTRACTIONS,
    DeadLetterQueue,
    read_accepted_extractions,
)
from agendario.sources.logs import DailyPartitionedLog
from agendario.sources.schemas import FETCHES
from agendario.sources.tables import read_table

CALLS_PER_RUN = 3


class ReplayExtractor:
    """Replays recorded extractor outputs, to rerun a scrape without calling a model.

    A page's n-th call returns its n-th recorded output. The call times out if that output is
    missing or has a null response.
    """

    def __init__(self, outputs: DataFrame) -> None:
        self._outputs = outputs.select("fetch_id", "output_id", "response")

    def call(self, pages: DataFrame) -> DataFrame:
        """Return each page's recorded result for the attempt number in ``calls``."""
        max_attempt = pages.agg(F.max("calls")).first()[0] or 1
        ranked_outputs = top_per_key(
            self._outputs, ["fetch_id"], ["output_id"], max_attempt, "calls"
        )
        timed_out = F.col("response").isNull()
        results = pages.drop("clean_text").join(
            ranked_outputs, ["fetch_id", "calls"], "left"
        )
        return results.withColumns(
            {"timed_out": timed_out, "error": F.when(timed_out, "no response")}
        )


def extract_pages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    extractor: Extractor | ReplayExtractor | None = None,
    skip_equal_pages: bool = False,
    max_calls: int = CALLS_PER_RUN,
) -> DataFrame:
    """Run an extractor over unprocessed pages and return the latest result for every page.

    Timeouts are retried, up to ``max_calls`` attempts per page. Pages that end without a
    well-formed response go to the dead-letter queue. With ``skip_equal_pages``, extractor calls
    are deduplicated across pages with the same scrape run and clean text.
    """
    log = DailyPartitionedLog(spark, output_dir, EXTRACTIONS)
    pages = log.unseen(_read_pages(spark, input_dir), ["fetch_id"]).withColumn(
        "calls", F.lit(0)
    )
    return _extract_with_retries(
        pages, _make_extraction_fn(extractor, skip_equal_pages), max_calls, output_dir
    )


def retry_dead_letters(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    extractor: Extractor | ReplayExtractor | None = None,
    max_calls: int = CALLS_PER_RUN,
) -> DataFrame:
    """Retry the pages in the dead-letter queue and return the extraction status of every page.

    ``status`` is ``'extracted'``, ``'recovered'`` after a failed run, or ``'pending'``. ``reason``
    comes from the last failed run; ``output_id`` and ``n_events`` come from the accepted response.
    """
    log = DailyPartitionedLog(spark, output_dir, EXTRACTIONS)
    dead_letters = DeadLetterQueue(spark, output_dir).read()
    pending = anti_join(
        dead_letters, read_accepted_extractions(spark, output_dir), ["fetch_id"]
    )
    call_counts = log.read().groupBy("fetch_id").agg(F.max("calls").alias("calls"))
    pages = semi_join(_read_pages(spark, input_dir), pending, ["fetch_id"]).join(
        call_counts, "fetch_id", "left"
    )
    _extract_with_retries(
        materialize(pages.fillna(0, ["calls"])),
        _make_extraction_fn(extractor),
        max_calls,
        output_dir,
    )

    is_accepted = F.col("reason").isNull()
    status_conditions = {
        "extracted": F.every(is_accepted),
        "recovered": F.some(is_accepted),
    }
    return (
        log.read()
        .groupBy("fetch_id")
        .agg(
            first_matching_label(status_conditions, "pending").alias("status"),
            F.max("calls").alias("calls"),
            F.max_by("reason", F.when(~is_accepted, F.col("calls"))).alias("reason"),
            F.max(F.when(is_accepted, F.col("output_id"))).alias("output_id"),
            F.max("n_events").alias("n_events"),
        )
    )


def _read_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    pages = clean_html_pages(read_table(spark, input_dir, FETCHES))
    return pages.select("fetch_id", "run_id", "fetched_at", "url", "clean_text")


def _make_extraction_fn(
    extractor: Extractor | ReplayExtractor | None, skip_equal_pages: bool = False
) -> Callable[[DataFrame], DataFrame]:
    if isinstance(extractor, ReplayExtractor):
        return extractor.call
    extract_fn = extract_distinct_pages if skip_equal_pages else extract_events
    return lambda pages: extract_fn(pages, extractor).withColumn(
        "output_id", F.lit(None)
    )


def _extract_with_retries(
    pages: DataFrame,
    extract_fn: Callable[[DataFrame], DataFrame],
    max_calls: int,
    output_dir: str,
) -> DataFrame:
    """Retry timeouts for up to ``max_calls`` attempts, storing each result once it is final."""
    spark = pages.sparkSession
    log = DailyPartitionedLog(spark, output_dir, EXTRACTIONS)
    failure_conditions = {
        "timeout": F.col("timed_out"),
        "error": F.col("error").isNotNull(),
        "malformed": F.col("events").isNull(),
    }
    for retries_left in reversed(range(max_calls)):
        pages = pages.withColumn("calls", F.col("calls") + 1)
        results = materialize(
            EXTRACTIONS.conform(
                extract_fn(pages)
                .withColumn("events", response_events("response"))
                .withColumn("reason", first_matching_label(failure_conditions))
                .withColumn("n_events", F.size(or_empty("events")))
            )
        )
        should_retry = F.col("reason").eqNullSafe("timeout") & F.lit(retries_left > 0)
        log.append_all(results.filter(~should_retry))
        if results.filter(should_retry).isEmpty():
            break
        pages = materialize(
            semi_join(pages, results.filter(should_retry), ["fetch_id"])
        )

    latest_results = first_per_key(log.read(), ["fetch_id"], [F.desc("calls")])
    failed = latest_results.filter(F.col("reason").isNotNull())
    column_mapping = {"fetched_at": "failed_at", "calls": "failures"}
    DeadLetterQueue(spark, output_dir).update(failed.withColumnsRenamed(column_mapping))
    return latest_results
