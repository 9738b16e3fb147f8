"""Read and write a tokenized corpus as plane-compressed files ordered by a manifest."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agendario.llm.batches import (
    flatten,
    limit_arrow_batch_size,
    iter_slices,
    split_at_offsets,
    to_valid_utf8,
)
from agendario.llm.plane_format import PLANE_BITS, PlaneReader, PlaneWriter
from agendario.llm.token_ids import ID_DTYPE, TokenEncoder

IDS_PER_BLOCK = 1 << 16
IDS_PER_FILE = 1 << 26

# Approximate number of ids that a read task decodes per batch.
_IDS_PER_READ = 1 << 21


def write_token_files(
    docs_df: DataFrame,
    corpus_dir: str,
    encoder: TokenEncoder | None = None,
    *,
    plane_bits: int = 8,
    block_ids: int = IDS_PER_BLOCK,
    file_ids: int = IDS_PER_FILE,
    level: int = 1,
) -> DataFrame:
    """Write the packed ``ids`` of all documents in ``doc_id`` order and return the manifest.

    If an ``encoder`` is given, the write tasks tokenize ``text`` to produce the ids. Each task
    rolls over to a new file once it has written ``file_ids`` ids. Every task attempt uses unique
    file names, and a file is only part of the corpus if it is listed in the manifest, which Spark
    commits last. Orphan files from a lost executor are therefore never read. The write fails if
    ``corpus_dir`` already has a manifest.

    Rows with a null ``doc_id`` sort first, and rows with the same ``doc_id`` are adjacent in
    unspecified order. Null ``ids`` are written as an empty document. Empty input produces an
    empty manifest.
    """
    if plane_bits not in PLANE_BITS:
        raise ValueError(f"plane_bits must be one of {PLANE_BITS}.")
    uri = _qualify_path(docs_df.sparkSession, corpus_dir)
    limit_arrow_batch_size(docs_df.sparkSession)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_filesystem(uri)
        partition_id = TaskContext.get().partitionId()
        batches = (
            _encode_batch(chunk, encoder)
            for batch in batches
            for chunk in iter_slices(batch)
        )
        for file_index, first_batch in enumerate(batches):
            file_name = (
                f"ids-{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.planes"
            )
            file_system.create_dir(path)
            with file_system.open_output_stream(f"{path}/{file_name}") as stream:
                writer = PlaneWriter(stream, block_ids, plane_bits, level)
                _write_batches(writer, chain([first_batch], batches), file_ids)
                counts = {"n_docs": len(writer.doc_ids), "n_ids": writer.n_ids}
                entry = {
                    "part": partition_id,
                    "number": file_index,
                    "file": file_name,
                    **counts,
                }
                entry["n_bytes"] = stream.tell()
            yield pa.RecordBatch.from_pylist([entry])

    content_col = to_valid_utf8("text").alias("text") if encoder else "ids"
    sorted_df = docs_df.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files_df = sorted_df.select("doc_id", content_col).mapInArrow(
        write_partition,
        "part long, number long, file string, n_docs long, n_ids long, n_bytes long",
    )
    # This unpartitioned window runs in a single task, but over one row per file, not per document.
    start_offset = F.sum("n_ids").over(Window.orderBy("part", "number")) - F.col(
        "n_ids"
    )
    manifest_df = files_df.select(
        "file", start_offset.alias("start"), "n_docs", "n_ids", "n_bytes"
    )
    manifest_df.write.parquet(f"{corpus_dir}/manifest")
    return read_manifest(docs_df.sparkSession, corpus_dir)


def read_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the manifest: one row per ``file``, with its ``start`` token offset and its sizes."""
    return spark.read.parquet(f"{corpus_dir}/manifest")


def read_token_files(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus offset ``start``, ``n_tokens`` and packed ``ids``."""
    uri = _qualify_path(spark, corpus_dir)
    manifest_df = read_manifest(spark, corpus_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_filesystem(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{path}/{entry['file']}") as file:
                yield from _iter_document_batches(PlaneReader(file), entry["start"])

    return manifest_df.repartition(max(1, manifest_df.count())).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _encode_batch(
    batch: pa.RecordBatch, encoder: TokenEncoder | None
) -> pa.RecordBatch:
    return batch.append_column("ids", encoder(batch["text"])) if encoder else batch


def _write_batches(
    writer: PlaneWriter, batches: Iterator[pa.RecordBatch], file_ids: int
) -> None:
    for batch in batches:
        data, offsets = flatten(batch["ids"])
        lengths = np.diff(offsets) // ID_DTYPE.itemsize
        writer.add(batch["doc_id"].to_pylist(), lengths.tolist(), data.view(ID_DTYPE))
        if writer.n_ids >= file_ids:
            break
    writer.finish()


def _iter_document_batches(
    reader: PlaneReader, file_start: int
) -> Iterator[pa.RecordBatch]:
    batch_starts = np.unique(
        reader.doc_bounds[:-1] // _IDS_PER_READ, return_index=True
    )[1]
    for start, stop in zip(batch_starts, [*batch_starts[1:], len(reader.doc_ids)]):
        offsets = reader.doc_bounds[start : stop + 1]
        ids = reader.ids(offsets[0], offsets[-1])
        yield pa.record_batch(
            {
                "doc_id": pa.array(reader.doc_ids[start:stop], pa.int64()),
                "start": offsets[:-1] + file_start,
                "n_tokens": np.diff(offsets),
                "ids": split_at_offsets(
                    ids, (offsets - offsets[0]) * ID_DTYPE.itemsize
                ).cast(pa.binary()),
            }
        )


def _qualify_path(spark: SparkSession, directory: str) -> str:
    """Return the fully qualified path, with the scheme and root that Spark's writers would use."""
    path = spark._jvm.org.apache.hadoop.fs.Path(directory)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
