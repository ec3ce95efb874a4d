"""Ranks and running totals that never sort a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    least,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from tillsight.operators.skew import find_hot_keys
from tillsight.runtime.workspace import stage

SortOrder = Sequence[Column | str]


def rank_top_n(
    rows: DataFrame, order_by: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1 in ``rank_col``. Each task emits only its local top ``n``."""
    return (
        rows.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )


def with_global_row_number(
    rows: DataFrame, order_by: SortOrder, rank_col: str
) -> DataFrame:
    """Add a global row number, starting at 1, in ``rank_col``.

    Each task numbers its own range partition, which is then offset by the row counts of the preceding
    partitions. When ordering by a sum, it must be exact: a retried task could round a floating-point sum
    differently and move a row across a partition boundary.
    """
    sorted_df = _range_partition_and_sort(rows, order_by)
    preceding_row_count = F.sum("size").over(Window.orderBy("_slice")) - col("size")
    offsets_df = (
        sorted_df.groupBy("_slice")
        .agg(count("*").alias("size"), F.min("_position").alias("start"))
        .select("_slice", (preceding_row_count + 1 - col("start")).alias("_shift"))
    )
    # Safe to broadcast: one row per sort partition.
    joined_df = sorted_df.join(broadcast(offsets_df), "_slice")
    return joined_df.select(
        *rows.columns, (col("_position") + col("_shift")).alias(rank_col)
    )


def with_running_totals(
    rows: DataFrame, key: str, time: str, tie_breaker: str, **totals: str
) -> DataFrame:
    """Add per-key running ``totals`` (output name to input column) in time order, and the earliest time, ``started_at``.

    A non-skewed key uses a single window. A hot key is range-partitioned, and each partition is summed
    separately and offset by the total of the preceding partitions.
    """

    def with_cumulative_sums(df: DataFrame, *partition_cols: str) -> DataFrame:
        running_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(time, tie_breaker)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        running_sums = {
            name: F.sum(input_col).over(running_window)
            for name, input_col in totals.items()
        }
        return df.withColumns(
            {**running_sums, "started_at": F.min(time).over(running_window)}
        )

    hot_keys = find_hot_keys(rows, key)
    if not hot_keys:
        return with_cumulative_sums(rows, key)
    is_hot_key = col(key).isin(*hot_keys).eqNullSafe(True)
    sorted_hot_df = _range_partition_and_sort(
        rows.filter(is_hot_key), [key, time, tie_breaker]
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        sorted_hot_df.groupBy(key, "_slice")
        .agg(
            *[F.sum(input_col).alias(f"_{name}") for name, input_col in totals.items()],
            F.min(time).alias("_start"),
        )
        .withColumns(
            {f"_{name}": F.sum(f"_{name}").over(preceding_window) for name in totals}
        )
        .withColumn("_start", F.min("_start").over(preceding_window))
    )
    # Safe to broadcast: at most one row per sort partition plus one per hot key.
    hot_totals_df = with_cumulative_sums(sorted_hot_df, key, "_slice").join(
        broadcast(offsets_df), [key, "_slice"]
    )
    return with_cumulative_sums(rows.filter(~is_hot_key), key).unionByName(
        hot_totals_df.select(
            *rows.columns,
            *[
                (zeroifnull(f"_{name}") + zeroifnull(name)).alias(name)
                for name in totals
            ],
            least("_start", "started_at").alias("started_at"),
        )
    )


def _range_partition_and_sort(rows: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort into range partitions, adding the partition ID, ``_slice``, and a ``_position`` consecutive within each."""
    position_cols = {
        "_slice": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    return stage(rows.orderBy(*order_by).withColumns(position_cols))
