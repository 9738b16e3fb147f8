"""Counting and rounding helpers that use integer arithmetic so that ties round consistently."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from agendario.functions.columns import ColumnOrName, to_column


def indicator(condition: ColumnOrName) -> Column:
    """Return 1 if the condition is true, else 0. Unlike ``count_if``, its sum over no rows is null."""
    return F.when(to_column(condition), 1).otherwise(0)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide and round down to an integer; return null if the divisor is 0."""
    divisor = (
        F.lit(divisor) if isinstance(divisor, int) else F.nullif(divisor, F.lit(0))
    )
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def divide_half_up(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide and round to the nearest integer, ties away from zero; null if the divisor is 0."""
    dividend = to_column(dividend)
    divisor = to_column(divisor)
    magnitude = floor_div(2 * F.abs(dividend) + divisor, 2 * divisor)
    return F.when(dividend < 0, -magnitude).otherwise(magnitude)


def percentage(part: ColumnOrName, total: ColumnOrName, decimals: int) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up, or null if ``total`` is 0."""
    scale = 10**decimals
    return divide_half_up(to_column(part) * (100 * scale), total) / scale
