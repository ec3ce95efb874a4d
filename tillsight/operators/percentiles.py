"""Exact percentiles for datasets of any size.

Spark's exact ``percentile`` collects every distinct value in one task. Here the values stay distributed:
each pass builds a histogram and keeps only the bin containing each target rank, until that bin holds
a single value. Monetary amounts take two or three passes regardless of data size.

The input is scanned once per pass and must be deterministic, so pass a staged DataFrame.
"""

import math
from collections.abc import Collection, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    floor,
    lit,
    log1p,
    signum,
    struct,
    when,
)

# Number of bins per value range. A range with at most this many values gets one bin per distinct value.
_BINS_PER_RANGE = 16_384
# The value range is unknown on the first pass, so it uses log-scale bins: this many per factor of e.
_BINS_PER_LOG_STEP = 1024


class _Bin(NamedTuple):
    """A histogram bin covering the values ``[low, high]`` and the ranks ``[start, end)``."""

    low: float
    high: float
    start: int
    end: int


def percentiles(
    df: DataFrame, column: str, levels: Sequence[int], weight: str | None = None
) -> dict[int, float]:
    """Return linearly interpolated percentiles at integer ``levels``, or an empty dict if there are no values.

    Nulls are ignored. ``weight`` names a column holding the frequency of each value.
    """
    values_df = _weighted_values(df, column, weight)
    count = values_df.agg(F.sum("weight")).first()[0]
    if not count:
        return {}
    ranks = {level: Fraction(level * (count - 1), 100) for level in levels}
    adjacent_ranks = {
        round_fn(rank)
        for rank in ranks.values()
        for round_fn in (math.floor, math.ceil)
    }
    value_by_rank = _values_at_ranks(values_df, count, adjacent_ranks)

    def interpolate(rank: Fraction) -> float:
        lower = value_by_rank[math.floor(rank)]
        upper = value_by_rank[math.ceil(rank)]
        return lower if lower == upper else lower + (upper - lower) * (rank % 1)

    return {level: interpolate(rank) for level, rank in ranks.items()}


def value_at_rank(df: DataFrame, column: str, rank: int, count: int) -> float:
    """Return the value at a zero-based ascending ``rank`` among the column's ``count`` values."""
    return _values_at_ranks(_weighted_values(df, column, None), count, {rank})[rank]


def _weighted_values(df: DataFrame, column: str, weight: str | None) -> DataFrame:
    frequency = col(weight) if weight else lit(1)
    return df.select(
        col(column).cast("double").alias("value"), frequency.alias("weight")
    ).dropna()


def _values_at_ranks(
    values_df: DataFrame, count: int, ranks: Collection[int]
) -> dict[int, float]:
    """Return the value at each zero-based rank."""
    value = col("value")
    log_bin = floor(signum(value) * log1p(F.abs(value)) * _BINS_PER_LOG_STEP)
    bin_expr = _bin_id(0, log_bin, count)
    value_by_rank = {}
    while pending := set(ranks) - value_by_rank.keys():
        bins = _collect_bins_containing(values_df, bin_expr, pending)
        if not bins:
            raise IndexError(f"There are no values at the positions {sorted(pending)}.")
        value_by_rank |= {
            rank: low
            for low, high, start, end in bins
            for rank in pending
            if low == high and start <= rank < end
        }
        bin_expr = coalesce(
            lit(None),
            *[_subdivide_bin(parent) for parent in bins if parent.low < parent.high],
        )
    return value_by_rank


def _subdivide_bin(parent: _Bin) -> Column:
    """Split a bin into equal-width sub-bins. Its minimum and maximum always fall in different sub-bins."""
    value = col("value")
    index = floor((value - parent.low) / (parent.high - parent.low) * _BINS_PER_RANGE)
    return when(
        value.between(parent.low, parent.high),
        _bin_id(parent.start, index, parent.end - parent.start),
    )


def _bin_id(offset: int, index: Column, count: int) -> Column:
    """Build a value's bin ID within a range of ``count`` values starting at rank ``offset``."""
    bin_index = index.cast("double") if count > _BINS_PER_RANGE else col("value")
    return struct(lit(offset).cast("bigint").alias("offset"), bin_index.alias("index"))


def _collect_bins_containing(
    values_df: DataFrame, bin_expr: Column, ranks: Collection[int]
) -> list[_Bin]:
    """Build a histogram and collect the bins containing the given ranks, at most one bin per rank."""
    end = col("offset") + F.sum("size").over(
        Window.partitionBy("offset").orderBy("index")
    )
    bins_df = (
        values_df.withColumn("place", bin_expr)
        .filter(col("place").isNotNull())
        .groupBy("place.offset", "place.index")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("weight").alias("size"),
        )
        .select("low", "high", (end - col("size")).alias("start"), end.alias("end"))
    )
    contains_rank = exists(
        lit(sorted(ranks)), lambda rank: (col("start") <= rank) & (rank < col("end"))
    )
    return [_Bin(*row) for row in bins_df.filter(contains_rank).collect()]
