"""Column defaults and insert constraints, which Parquet files do not enforce themselves."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agendario.functions.columns import all_matching_labels, deterministic_uuid
from agendario.functions.times import instant
from agendario.operators.keyed import lookup
from agendario.sources.schemas import GeneratedDefault, Table


def apply_defaults(
    df: DataFrame, table: Table, as_of: datetime, identity: str
) -> DataFrame:
    """Conform ``df`` to the table schema, filling missing columns with their defaults.

    Existing columns keep their values, including nulls. Extra columns are passed through and
    placed first. Generated ids are derived from ``identity``, a column that uniquely identifies
    each row, so they are stable across reruns.
    """

    def get_default(name: str) -> Column:
        value = table.defaults.get(name)
        if value is GeneratedDefault.UUID:
            return deterministic_uuid(table.name, identity)
        return instant(as_of) if value is GeneratedDefault.NOW else F.lit(value)

    extra_cols = [name for name in df.columns if name not in table.columns]
    schema_cols = [
        (F.col(name) if name in df.columns else get_default(name))
        .cast(dtype)
        .alias(name)
        for name, dtype in table.types.items()
    ]
    return df.select(*extra_cols, *schema_cols)


def check_constraints(
    inserts: DataFrame, table: Table, existing: DataFrame, position: str
) -> DataFrame:
    """Add a ``violations`` array to each insert, and an ``accepted`` flag set when it is empty.

    Possible violations are ``null_COLUMN``, ``invalid_COLUMN``, ``COLUMN_exists`` for a unique
    value already in ``existing``, and ``COLUMN_repeated`` for one that duplicates an insert with
    a lower ``position``. Missing columns with a default are skipped, as the default is valid.
    """
    defaulted_cols = set(table.defaults) - set(inserts.columns)
    rules = {
        f"null_{name}": F.col(name).isNull()
        for name in table.required
        if name not in defaulted_cols
    }
    for name, values in table.allowed.items():
        rules[f"invalid_{name}"] = ~F.col(name).isin(*values)

    joined = inserts
    for name in [name for name in table.unique if name not in defaulted_cols]:
        min_position_col = f"_first_{name}"
        exists_col = f"_taken_{name}"
        all_keys = inserts.select(name, position).unionByName(
            existing.select(name, F.lit(True).alias(exists_col)),
            allowMissingColumns=True,
        )
        key_stats = (
            all_keys.filter(F.col(name).isNotNull())
            .groupBy(name)
            .agg(
                F.min(position).alias(min_position_col),
                F.max(exists_col).alias(exists_col),
            )
        )
        joined = lookup(joined, key_stats, [name])
        rules[f"{name}_exists"] = F.col(exists_col)
        rules[f"{name}_repeated"] = F.col(min_position_col) < F.col(position)

    validated = joined.select(
        *inserts.columns, all_matching_labels(rules).alias("violations")
    )
    return validated.withColumn("accepted", F.size("violations") == 0)
