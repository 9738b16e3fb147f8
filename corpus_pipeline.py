"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the input directory. All but the
last return the ``documents`` schema and drop any extra columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendario.llm.language import fit_language_model, filter_by_language
from agendario.llm.near_duplicates import drop_near_duplicates
from agendario.llm.packing import pack_documents
from agendario.llm.secrets import BlobScanCache
from agendario.llm.tables import (
    DOCUMENT_COLUMNS,
    read_documents,
    read_labels,
    create_scratch_dir,
    repartition_if_small,
)
from agendario.llm.token_ids import token_ids
from agendario.llm.toxicity import drop_toxic, learn_lexicon
from agendario.llm.vocabularies import (
    MULTILINGUAL_RANKS,
    TRAINING_TOKENIZER,
    vocabulary_path,
)
from agendario.session import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from ``labels``. Keep null and empty texts."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return drop_toxic(
        repartition_if_small(docs), learn_lexicon(docs, read_labels(spark, sf_dir))
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters or do not confidently match a corpus language.

    The model is trained on documents with a ``lang`` label and applied to unlabeled ones as well.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = fit_language_model(docs, vocabulary_path(MULTILINGUAL_RANKS))
    return filter_by_language(repartition_if_small(docs), model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per group and one row per id."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows, adjusting ``n_chars`` by the change in text length."""
    with_length_df = docs.select(
        *DOCUMENT_COLUMNS, F.length("text").alias("length_before")
    )
    redacted_df = BlobScanCache(spark, create_scratch_dir(spark, "blob-ledger")).redact(
        with_length_df
    )
    length_delta = F.zeroifnull(F.length("text") - F.col("length_before"))
    return redacted_df.withColumn("n_chars", F.col("n_chars") + length_delta).select(
        *DOCUMENT_COLUMNS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each chunk with its token ``ids``."""
    ids = token_ids(spark, vocabulary_path(TRAINING_TOKENIZER), end_id=1)
    return pack_documents(repartition_if_small(docs), ids).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", keep_known_languages),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
