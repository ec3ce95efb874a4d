"""Ratio expressions that guard against division by zero, and threshold-based labels."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise 0."""
    return when(denominator > 0, numerator / denominator).otherwise(0.0)


def percent(value: Column, total: Column) -> Column:
    """Return ``value`` as a percentage of ``total`` if the total is positive, otherwise 0."""
    return safe_divide(value * 100.0, total)


def growth_pct(previous: Column, current: Column) -> Column:
    """Return the percentage change if ``previous`` is positive, otherwise 0."""
    return percent(current - previous, previous)


def share_pct(column: str) -> Column:
    """Return each row's percentage of the column total. Uses an unpartitioned window; for small summaries only."""
    return percent(col(column), F.sum(column).over(Window.partitionBy()))


def coalesce_zero(value: Column) -> Column:
    """Replace null, such as an aggregate over no rows, with 0 of the same type."""
    return coalesce(value, lit(0))


def label_by_threshold(
    value: Column, thresholds: dict[str, float], default: str
) -> Column:
    """Return the first label whose threshold the value meets or exceeds, otherwise ``default``."""
    return coalesce(
        *[when(value >= threshold, label) for label, threshold in thresholds.items()],
        lit(default)
    )
