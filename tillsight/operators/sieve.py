"""Filter a large table against a much smaller set of join keys without shuffling the table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tillsight.runtime.sizes import is_much_larger, fits_broadcast

# Maximum size of the broadcast Bloom filter, in 64-bit words. Too many keys cause a high false positive rate.
_BLOOM_FILTER_WORDS = 2**21
_BITS_PER_KEY = 3


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches against the single-column ``keys_df``."""
    word_index, mask = _bloom_index_and_mask(keys_df[0])
    bloom_df = keys_df.groupBy(word_index.alias("_sieve_word")).agg(
        bit_or(mask).alias("_sieve_bits")
    )
    word_index, mask = _bloom_index_and_mask(key)
    probed_df = df.join(broadcast(bloom_df), word_index == col("_sieve_word"), "left")
    might_match = col("_sieve_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.filter(might_match).drop(*bloom_df.columns), probed_df.filter(
        ~might_match
    ).drop(*bloom_df.columns)


def prefilter_for_join(df: DataFrame, records_df: DataFrame, key: str) -> DataFrame:
    """Prefilter a large table by the join keys of staged records. Non-matching rows may remain.

    An outer join cannot broadcast its preserved side, so it would shuffle the whole table for a few records.
    """
    if fits_broadcast(df):
        return df
    if fits_broadcast(records_df):
        return df.join(broadcast(records_df.select(key).distinct()), key, "left_semi")
    return (
        split_by_bloom_filter(df, col(key), records_df.select(key))[0]
        if is_much_larger(df, records_df)
        else df
    )


def anti_join(
    df: DataFrame, records_df: DataFrame, key: str, condition: Column | None = None
) -> DataFrame:
    """Drop the rows that match a staged record on both ``key`` and the optional ``condition``."""
    exclusions_df = records_df.withColumnRenamed(key, "_unwanted")
    join_condition = col(key) == col("_unwanted")
    join_condition = join_condition if condition is None else join_condition & condition
    if fits_broadcast(records_df) or not is_much_larger(df, records_df):
        return df.join(exclusions_df, join_condition, "left_anti")
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, col(key), records_df.select(key)
    )
    return unmatched_df.union(
        candidates_df.join(exclusions_df, join_condition, "left_anti")
    )


def _bloom_index_and_mask(key: Column) -> tuple[Column, Column]:
    key_hash, mask = xxhash64(key), lit(0)
    for i in range(_BITS_PER_KEY):
        bit_position = shiftright(key_hash, 32 + 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_position)
        )
    return pmod(key_hash, lit(_BLOOM_FILTER_WORDS)), mask
