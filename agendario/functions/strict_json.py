"""Strict JSON parsing that accepts exactly one complete value."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from agendario.functions.columns import ColumnOrName, eval_once

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Random sentinels that will not collide with payload content.
_OPEN, _CLOSE = uuid.uuid4().hex, uuid.uuid4().hex

# Captures everything before the next number with a fraction or exponent, then the number itself.
_FLOAT_LITERAL_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)(-?\d[\d.eE+-]*+)'
)


def from_strict_json(
    text: ColumnOrName, schema: str, keep_digits: bool = False
) -> Column:
    """Parse like ``from_json``, but return null unless the text is exactly one standard JSON value.

    When read as a string, 12345678.9 round-trips through a double and becomes 1.23456789E7. With
    ``keep_digits``, such numbers are wrapped in sentinels before parsing; use
    ``restore_number_literals`` to unwrap them.
    """

    def parse(raw_json: Column) -> Column:
        wrapped = F.regexp_replace(
            raw_json, _FLOAT_LITERAL_PATTERN, f'$1"{_OPEN} $2 {_CLOSE}"'
        )
        parsed = F.from_json(
            wrapped if keep_digits else raw_json, schema, STRICT_JSON_OPTIONS
        )
        return F.when(_is_single_json_value(raw_json), parsed)

    return eval_once(text, parse)


def restore_number_literals(value: Column) -> Column:
    """Restore the original number literals in a string parsed with ``keep_digits``."""
    unwrapped = F.regexp_replace(value, f'"?{_OPEN} | {_CLOSE}"?', "")
    return F.when(value.contains(_OPEN), unwrapped).otherwise(value)


def is_float_zero(value: Column) -> Column:
    """Check whether a string parsed with ``keep_digits`` was a float zero, such as 0.0 or -0e5."""
    return value.rlike(rf"^{_OPEN} -?0(?:\.0++)?[ eE]")


def _is_single_json_value(text: Column) -> Column:
    # from_json ignores trailing content. To detect it, wrap the text in an array, append a sentinel
    # that the text cannot contain (its own hash), and check that it parses as the second element.
    sentinel = F.md5(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    return (
        F.get(F.from_json(wrapped, "array<string>", STRICT_JSON_OPTIONS), 1) == sentinel
    )
