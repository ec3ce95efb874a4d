"""Deduplicate records by key, using arrival order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct


def arrival_order(df: DataFrame) -> Column:
    """Return a unique sort key for arrival order: ``record_id`` for a feed, otherwise ``(file_id, record_id)``."""
    return (
        struct("file_id", "record_id") if "file_id" in df.columns else col("record_id")
    )


def get_latest_records(
    df: DataFrame,
    key: str | Sequence[str],
    columns: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Return the latest record per key, limited to ``columns`` if given, plus any ``aggregates`` over the key's records.

    Partial aggregation means each task shuffles one record per key, however often a key repeats.
    """
    keys, columns = [key] if isinstance(key, str) else key, columns or df.columns
    latest_record = max_by(
        struct(*[name for name in columns if name not in keys]), arrival_order(df)
    ).alias("last")
    grouped_df = df.groupBy(*keys).agg(
        latest_record, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return grouped_df.select(
        *[name if name in keys else f"last.{name}" for name in columns], *aggregates
    )
