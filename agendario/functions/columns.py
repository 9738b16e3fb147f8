"""General helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning Column inputs unchanged."""
    return F.col(value) if isinstance(value, str) else value


def eval_once(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often ``func`` uses it.

    An intermediate column gives no such guarantee: its expression is inlined into every filter
    and lambda that references it.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none match."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(default))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the labels of all true conditions, in the order given."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.array_compact(F.array(*labels))


def is_true(condition: ColumnOrName) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def or_empty(array: ColumnOrName) -> Column:
    """Coalesce a null array to an empty array."""
    return F.coalesce(array, F.array())


def deterministic_uuid(namespace: str, *parts: ColumnOrName) -> Column:
    """Generate a deterministic UUID from the arguments, stable across retries and reruns."""
    hash_input = F.to_json(
        F.array(F.lit(namespace), *[to_column(part).cast("string") for part in parts])
    )
    return F.regexp_replace(
        F.sha2(hash_input, 256),
        r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "$1-$2-8$3-8$4-$5",
    )
