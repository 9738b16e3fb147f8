"""Helpers to build small tables and to compare results."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from agendario.sources.schemas import Table

START = datetime(2024, 1, 31, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def at(**offset: float) -> datetime:
    """Return ``START`` (midnight UTC on Wednesday, 31 January 2024) plus the given offset."""
    return START + timedelta(**offset)


def make_arrow_table(table: Table, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(
    spark: SparkSession, schema: Table | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame using a table definition or DDL string as its schema."""
    table = schema if isinstance(schema, Table) else Table("rows", schema, key=())
    return spark.createDataFrame(make_arrow_table(table, rows))


def add_file(folder: Path | str, table: Table, rows: Iterable[Mapping | tuple]) -> None:
    """Append rows to a table in an input folder as a new Parquet file."""
    table_dir = Path(folder) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def read_input_rows(folder: Path | str, table: Table) -> list[dict]:
    """Read a table's rows from an input folder without Spark."""
    return pq.read_table(Path(folder) / f"{table.name}.parquet").to_pylist()


def collect_dicts(rows: DataFrame) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps."""
    return rows.toArrow().to_pylist()


def collect_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [
        tuple(row.values()) for row in collect_dicts(rows.select(*columns or ["*"]))
    ]


def collect_as_map(rows: DataFrame, key: str, value: str) -> dict:
    """Collect the ``key`` and ``value`` columns into a dict, asserting that keys are unique."""
    pairs = collect_tuples(rows, key, value)
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def run_sql(sql: str, folder: Path | str) -> list[dict]:
    """Run DuckDB SQL over the tables of an input folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql)).to_pylist()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows match in any order, comparing only the columns in ``expected``."""
    actual, expected = (
        collect_dicts(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    columns = list(expected[0]) if expected else []
    actual_counts, expected_counts = (
        Counter(
            tuple(_to_comparable(row[column]) for column in columns) for row in rows
        )
        for rows in (actual, expected)
    )
    extra, missing = (
        sorted(rows, key=repr)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert (
        not extra and not missing
    ), f"{columns}\n{len(extra)} unexpected: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_comparable, value)) if isinstance(value, list) else value
