"""Detect and salt skewed join keys, such as the placeholder mobile number used at the shop counter."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from tillsight.runtime.sizes import fits_broadcast

# Keys with fewer rows are not worth salting, regardless of their share of the data.
MIN_HOT_ROWS = 20_000
# Any key beyond this limit holds under 0.1% of the rows and is joined without salting.
MAX_HOT_KEYS = 1000

_SAMPLE_FRACTION = 0.01
# Salt buckets are hash-partitioned, so keep them smaller than a partition to even out collisions.
_SALT_BUCKETS_PER_TASK = 32


def find_hot_keys(df: DataFrame, key: str) -> dict[object, int]:
    """Return the salt bucket count for each key that exceeds half an average shuffle partition.

    Row counts are estimated from a sample of the key column. They only affect partitioning, never
    the results.
    """
    sample_df = df.select(key).dropna().sample(_SAMPLE_FRACTION, seed=0)
    counts_df = (
        sample_df.rollup(key)
        .count()
        .filter(col("count") >= MIN_HOT_ROWS * _SAMPLE_FRACTION)
    )
    key_counts = dict(
        counts_df.orderBy(desc("count")).limit(MAX_HOT_KEYS + 1).collect()
    )
    rows_per_task = key_counts.pop(None, 0) / int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return {
        value: math.ceil(_SALT_BUCKETS_PER_TASK * count / rows_per_task)
        for value, count in key_counts.items()
        if count > rows_per_task / 2
    }


def skew_aware_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: Column | str
) -> DataFrame:
    """Left-join a potentially skewed DataFrame with ``lookup_df``, which has one row per key.

    A small enough lookup table is broadcast to avoid a shuffle. Otherwise, rows with a hot key are salted
    by ``spread_by``, which should vary within the key, and only the lookup rows for hot keys are
    replicated. The salt is a hash, so partitioning is deterministic across task retries.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key, "left")
    hot_keys = find_hot_keys(df, key)
    if not hot_keys:
        return df.join(lookup_df, key, "left")
    buckets_by_key = create_map(
        *[lit(item) for entry in hot_keys.items() for item in entry]
    )
    num_buckets = when(col(key).isin(*hot_keys), buckets_by_key[col(key)]).otherwise(1)
    salted_df = df.withColumn("_salt", pmod(F.hash(spread_by), num_buckets))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")
