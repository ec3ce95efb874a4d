"""Calendar and elapsed-time helpers for ``timestamp_ntz`` values.

All results are independent of the session time zone.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    lit,
    month,
    pmod,
    quarter,
    substring,
    timestamp_diff,
    trunc,
    year,
)

_MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC to match the stored timestamps."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    """Return the current time as naive UTC, for run summaries and CLI defaults."""
    return to_naive_utc(datetime.now(timezone.utc))


def timestamp_ntz_lit(dt: datetime) -> Column:
    """Convert a Python datetime to a ``timestamp_ntz`` literal."""
    return lit(to_naive_utc(dt).isoformat(sep=" ")).cast("timestamp_ntz")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month, which is a cheaper grouping key than a string label."""
    return trunc(timestamp.cast("date"), "month")


def month_label(timestamp: Column) -> Column:
    """Format a timestamp as a month label, e.g. ``2025-07``."""
    return substring(timestamp.cast("date").cast("string"), 1, 7)


def format_month_label(dt: datetime) -> str:
    """Format a Python datetime the same way as ``month_label``."""
    return to_naive_utc(dt).isoformat()[:7]


def month_name(timestamp: Column) -> Column:
    """Return the English month name, e.g. ``July``."""
    return date_format(timestamp.cast("date"), "MMMM")


def quarter_label(timestamp: Column) -> Column:
    """Format a timestamp as a quarter label, e.g. ``2025Q3``."""
    return concat(
        substring(month_label(timestamp), 1, 4),
        lit("Q"),
        quarter(timestamp).cast("string"),
    )


def month_index(timestamp: Column) -> Column:
    """Return an index that increments by one each calendar month."""
    return year(timestamp) * 12 + month(timestamp) - 1


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the number of 24-hour days from ``start`` to ``end``, rounded down. Negative if ``end`` is earlier."""
    micros = timestamp_diff("MICROSECOND", start, end)
    return ((micros - pmod(micros, lit(_MICROS_PER_DAY))) / _MICROS_PER_DAY).cast(
        "bigint"
    )
