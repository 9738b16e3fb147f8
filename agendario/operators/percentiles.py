"""Compute exact percentiles from a histogram, without collecting a group's values in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_cumulative_counts(
    histogram: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Add each key's cumulative count in value order (``up_to``) and total count (``size``)."""
    cumulative_window = Window.partitionBy(key_col).orderBy(value_col)
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "up_to": F.sum("count").over(cumulative_window),
            "size": F.sum("count").over(full_window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate expression for a linearly interpolated percentile of integer values.

    Requires the columns added by ``with_cumulative_counts``. Positions are scaled by 100 so that
    exact halves are not affected by floating-point error.
    """
    target_position = (F.col("size") - 1) * percent
    last_position = (F.col("up_to") - 1) * 100
    int_value = F.col(value_col).cast("bigint")
    lower = F.min(F.when(last_position + 100 > target_position, int_value))
    upper = F.min(F.when(last_position >= target_position, int_value))
    return (lower * 100 + (upper - lower) * F.max(target_position % 100)) / 100
