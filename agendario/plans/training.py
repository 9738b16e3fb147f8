"""Jobs that train and save models, and jobs that score new rows with the saved models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendario.analytics.usage import filter_timestamped_requests
from agendario.functions.times import instant
from agendario.models import categories
from agendario.models.page_extractor import PageExtractor
from agendario.models.text_classifier import TokenClassifier
from agendario.operators.keyed import lookup
from agendario.operators.messages import valid_messages
from agendario.sources.catalog_store import CatalogStore
from agendario.sources.schemas import (
    CHAT_MESSAGES,
    EXTRACTOR_OUTPUTS,
    FETCHES,
    QUERIES_LOG,
    SCRAPED_EVENTS,
    SITE_PAGES,
)
from agendario.sources.tables import read_table, read_tables

REQUEST_MODEL = "models/request_category"
EVENT_MODEL = "models/event_category"
PAGE_MODEL = "models/page_extractor"

PAGE_FOLDS = 5


def train_request_model(
    spark: SparkSession, input_dir: str, output_dir: str, cutoff: datetime
) -> DataFrame:
    """Train a category classifier on requests before ``cutoff``; return predictions on the rest."""
    log = read_table(spark, input_dir, QUERIES_LOG)
    requests = filter_timestamped_requests(log).filter(F.col("mensaje_raw").isNotNull())
    is_before_cutoff = F.col("ts") < instant(cutoff)
    model = categories.train_request_classifier(requests.filter(is_before_cutoff))
    model.save(spark, f"{output_dir}/{REQUEST_MODEL}")
    predictions = categories.categorize_requests(
        model, requests.filter(~is_before_cutoff), "mensaje_raw"
    )
    actual = categories.request_label().alias("actual")
    return predictions.select("id", actual, "predicted", "confidence")


def categorize_messages(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Predict the category of every valid chat message with the saved request model."""
    model = TokenClassifier.load(spark, f"{output_dir}/{REQUEST_MODEL}")
    messages = valid_messages(read_table(spark, input_dir, CHAT_MESSAGES))
    return categories.categorize_requests(model, messages, "text")


def train_event_model(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Train a category classifier on the catalog; return a prediction for every staged event."""
    model = categories.train_event_classifier(
        CatalogStore(spark, input_dir, output_dir).read()
    )
    model.save(spark, f"{output_dir}/{EVENT_MODEL}")
    return _suggest_categories(spark, input_dir, output_dir, model)


def categorize_staged_events(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Predict the category of every staged event with the saved event model."""
    model = TokenClassifier.load(spark, f"{output_dir}/{EVENT_MODEL}")
    return _suggest_categories(spark, input_dir, output_dir, model)


def train_page_model(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Train the page model on past extractor responses; return the events of all pages.

    About one page in ``PAGE_FOLDS`` is held out for evaluation and flagged ``held_out``.
    """
    fetches, outputs = read_tables(spark, input_dir, FETCHES, EXTRACTOR_OUTPUTS)
    is_held_out = F.pmod(F.xxhash64("fetch_id"), F.lit(PAGE_FOLDS)) == 0
    model = PageExtractor.train(fetches.filter(~is_held_out), outputs)
    model.save(spark, f"{output_dir}/{PAGE_MODEL}")
    return model.extract(fetches).withColumn("held_out", is_held_out)


def extract_with_page_model(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Extract events from all fetched pages with the saved page model."""
    model = PageExtractor.load(spark, f"{output_dir}/{PAGE_MODEL}")
    return model.extract(read_table(spark, input_dir, FETCHES))


def extract_site_pages(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Extract events from previously unseen site pages with the saved page model."""
    model = PageExtractor.load(spark, f"{output_dir}/{PAGE_MODEL}")
    fetch_columns = {"fetch_id": F.col("page_id"), "http_status": F.lit(200)}
    pages = read_table(spark, input_dir, SITE_PAGES).withColumns(fetch_columns)
    return model.extract(pages).withColumnRenamed("fetch_id", "page_id")


def _suggest_categories(
    spark: SparkSession, input_dir: str, output_dir: str, model: TokenClassifier
) -> DataFrame:
    catalog = CatalogStore(spark, input_dir, output_dir).read()
    staged = read_table(spark, input_dir, SCRAPED_EVENTS)
    events = staged.select(
        "item_id", "link", "categoria", "titulo", "descripcion"
    ).distinct()
    catalog_links = catalog.select("link", F.lit(True).alias("listed"))
    return lookup(
        categories.categorize_events(model, events), catalog_links, ["link"]
    ).select(
        "item_id",
        categories.known_category("categoria").alias("given"),
        (F.col("link").isNotNull() & F.col("listed").isNull()).alias("is_new"),
        "predicted",
        "confidence",
    )
