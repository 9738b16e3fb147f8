"""Queries that run each operator on a full table in an input folder, hashing large outputs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agendario.llm import bpe, language, permutation_index, pii, toxicity
from agendario.llm.embedding_duplicates import embedding_duplicate_groups
from agendario.llm.near_duplicates import near_duplicate_groups
from agendario.llm.packing import pack_documents
from agendario.llm.pii_kinds import PII_KINDS
from agendario.llm.secrets import BASE_RULES, BlobScanCache
from agendario.llm.spans import format_spans
from agendario.llm.tables import (
    in_fold,
    read_documents,
    read_embeddings,
    read_labels,
    create_scratch_dir,
    repartition_if_small,
)
from agendario.llm.token_files import read_token_files, write_token_files
from agendario.llm.token_ids import token_encoder, token_ids
from agendario.llm.vocabularies import (
    MULTILINGUAL_RANKS,
    TRAINING_TOKENIZER,
    vocabulary_path,
)


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 embeddings by inner product for each embedding with an id divisible by 20."""
    embeddings_df = read_embeddings(spark, folder)
    index = permutation_index.build_index(embeddings_df)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    search_params = permutation_index.calibrate(index, queries_df, k=20)
    hits_df = permutation_index.search(index, queries_df, 20, search_params)
    return hits_df.withColumn("sample_recall", F.lit(search_params.recall))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using a model trained with 25% of the data held out."""
    docs_df = read_documents(spark, folder)
    is_held_out = in_fold(2, 4)
    model = language.fit_language_model(
        docs_df.filter(~is_held_out), vocabulary_path(MULTILINGUAL_RANKS)
    )
    predictions_df = language.identify_languages(repartition_if_small(docs_df), model)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group same-label embeddings connected by a cosine similarity of at least 0.98."""
    return embedding_duplicate_groups(read_embeddings(spark, folder), threshold=0.98)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each segment's position and checksum."""
    ids = token_ids(spark, vocabulary_path(TRAINING_TOKENIZER), end_id=1)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_documents(
        repartition_if_small(read_documents(spark, folder)), ids, payload=checksum
    )


def text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents connected by a 75% overlap of five-word shingles."""
    return near_duplicate_groups(read_documents(spark, folder))


def byte_pair_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return SHA-256 digests of each document's byte-level BPE ids and their decoded bytes."""
    docs_df = repartition_if_small(read_documents(spark, folder))
    return bpe.encode_and_decode(docs_df, vocabulary_path(MULTILINGUAL_RANKS)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    encoder = token_encoder(spark, vocabulary_path(TRAINING_TOKENIZER), end_id=0)
    corpus_dir = create_scratch_dir(spark, "token-files")
    write_token_files(read_documents(spark, folder), corpus_dir, encoder)
    stored_df = read_token_files(spark, corpus_dir)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document: counts and a digest of the base spans, plus all spans."""
    docs_df = repartition_if_small(read_documents(spark, folder))
    spans_df = pii.detect_pii(docs_df, pii.fit_span_models(docs_df))
    return _build_span_report(
        spans_df, [kind.name for kind in PII_KINDS if kind.certain]
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report secrets per document: counts and a digest of the base spans, plus all spans."""
    scan_cache = BlobScanCache(spark, create_scratch_dir(spark, "blob-ledger"))
    spans_df = scan_cache.scan(read_documents(spark, folder))
    return _build_span_report(spans_df, [rule.kind for rule in BASE_RULES])


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained with 20% of the data held out."""
    docs_df = read_documents(spark, folder)
    is_held_out = in_fold(0, 5)
    lexicon = toxicity.learn_lexicon(
        docs_df, read_labels(spark, folder).filter(~is_held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return toxicity.score_toxicity(repartition_if_small(docs_df), lexicon).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _build_span_report(spans_df: DataFrame, base_kinds: list[str]) -> DataFrame:
    def filter_spans(kinds: Iterable[str]) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return spans_df.select(
        "doc_id",
        *[
            F.size(filter_spans([kind])).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(base_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
