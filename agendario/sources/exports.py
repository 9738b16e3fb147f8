"""Lossless export and import of stored tables as CSV, JSON Lines or Parquet."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendario.functions.columns import first_matching_label
from agendario.functions.strict_json import STRICT_JSON_OPTIONS
from agendario.session import materialize
from agendario.sources.schemas import Table
from agendario.sources.snapshots import SnapshotStore

FILE_FORMATS = ("csv", "json", "parquet")

_RAW_RECORD_COLUMN = "_raw_record"
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Database-style CSV: quotes are doubled, null is an empty field and an empty string is "".
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    "csv": _CSV_OPTIONS | _TIMESTAMP_OPTIONS,
    "json": _TIMESTAMP_OPTIONS,
    "parquet": {},
}
_READ_OPTIONS = {
    "csv": _CSV_OPTIONS
    | {"multiLine": "true", "enforceSchema": "false", "timeZone": "UTC"},
    "json": STRICT_JSON_OPTIONS | {"timeZone": "UTC"},
}


class ExportReadResult(NamedTuple):
    """An export's valid rows, and its rejects as ``record`` and ``reason`` columns."""

    rows: DataFrame
    rejects: DataFrame


def write_export(df: DataFrame, table: Table, path: str, file_format: str) -> None:
    """Export the table to ``path``, which must not already exist."""
    _check_format(file_format)
    table.conform(df).write.options(**_WRITE_OPTIONS[file_format]).save(
        path, file_format
    )


def read_export(
    spark: SparkSession, table: Table, path: str, file_format: str
) -> ExportReadResult:
    """Read an export with the table's declared schema. Nulls are not replaced by defaults."""
    _check_format(file_format)
    if file_format == "parquet":
        records = spark.read.schema(table.ddl).parquet(path)
        records = records.withColumn(_RAW_RECORD_COLUMN, F.lit(None).cast("string"))
    else:
        reader = spark.read.schema(f"{table.ddl}, {_RAW_RECORD_COLUMN} string").options(
            columnNameOfCorruptRecord=_RAW_RECORD_COLUMN,
            # CSV strings equal to the null marker are read as null, so use a unique marker.
            nullValue=uuid.uuid4().hex,
            **_READ_OPTIONS[file_format],
        )
        # Parse all columns once: column pruning would hide malformed values in skipped columns.
        records = materialize(reader.load(path, file_format))

    reject_rules = {"malformed": F.col(_RAW_RECORD_COLUMN).isNotNull()}
    reject_rules |= {f"null_{name}": F.col(name).isNull() for name in table.required}
    reason = first_matching_label(reject_rules)
    record = F.coalesce(
        _RAW_RECORD_COLUMN, F.to_json(F.struct(*table.columns), _TIMESTAMP_OPTIONS)
    )
    return ExportReadResult(
        records.filter(reason.isNull()).drop(_RAW_RECORD_COLUMN),
        records.filter(reason.isNotNull()).select(
            record.alias("record"), reason.alias("reason")
        ),
    )


def import_export(
    spark: SparkSession, table: Table, path: str, file_format: str, output_dir: str
) -> DataFrame:
    """Read an export, quarantine invalid records and return the valid ones."""
    valid_rows, rejects = read_export(spark, table, path, file_format)
    draft = SnapshotStore(
        spark, f"{output_dir}/quarantine/{table.name}_{file_format}"
    ).draft()
    draft.write("rejects", rejects)
    draft.commit(source=path)
    return valid_rows


def verify_same_rows(original: DataFrame, copy: DataFrame) -> None:
    """Raise unless both DataFrames have the same multiset of rows. Only hashes are shuffled."""

    def hash_rows(df: DataFrame, weight: int) -> DataFrame:
        record = F.to_json(F.struct(*original.columns), _TIMESTAMP_OPTIONS)
        return df.select(
            F.sha2(record, 256).alias("digest"), F.lit(weight).alias("weight")
        )

    hashes = hash_rows(original, 1).union(hash_rows(copy, -1))
    count_diffs = hashes.groupBy("digest").agg(F.abs(F.sum("weight")).alias("rows"))
    mismatch_count = count_diffs.agg(F.sum("rows")).first()[0]
    if mismatch_count:
        raise ValueError(
            f"{mismatch_count} rows are in only one of the table and its copy."
        )


def _check_format(file_format: str) -> None:
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"Unknown file format {file_format!r}; use one of {FILE_FORMATS}."
        )
