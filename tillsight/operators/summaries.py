"""Combine small result DataFrames into a single nested row."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    first,
    lit,
    sort_array,
    struct,
)

# Entries per page for lists that grow with the data.
PAGE_SIZE = 20_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(column: str, **dfs: DataFrame) -> DataFrame:
    """Union DataFrames, labelling each with its keyword name in a leading ``column``."""
    return union_by_name(
        df.select(lit(name).alias(column), "*") for name, df in dfs.items()
    )


def combine_columns(*dfs: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Combine the columns of DataFrames with at most one row each into one row. Empty inputs yield nulls.

    If ``per`` is given, group by those columns and return one combined row per group.
    """
    union_df = union_by_name(dfs)
    agg_exprs = [
        first(name, ignorenulls=True).alias(name)
        for name in union_df.columns
        if name not in per
    ]
    return union_df.groupBy(*per).agg(*agg_exprs)


def nest_as_struct(df: DataFrame, name: str) -> DataFrame:
    """Nest all columns in a single struct column."""
    return df.select(struct("*").alias(name))


def collect_sorted_list(
    df: DataFrame, name: str, *sort_keys: Column | str
) -> DataFrame:
    """Aggregate all rows into one array, sorted ascending. Only for small results: months, regions, top-N lists."""
    entry = struct(struct(*sort_keys).alias("order"), struct(*df.columns).alias("row"))
    return df.agg(sort_array(collect_list(entry))["row"].alias(name))


def as_first_page(df: DataFrame) -> DataFrame:
    """Label a single-row DataFrame as ``page`` 1 of a document."""
    return df.select(lit(1).cast("bigint").alias("page"), "*")


def paginate(
    ranked_df: DataFrame, name: str, rank_col: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Group rows ranked from 1 into one sorted array per ``page``. Page 1 exists even for empty input."""
    entries = sort_array(
        collect_list(struct(rank_col, *ranked_df.drop(rank_col).columns))
    ).alias(name)
    pages_df = ranked_df.groupBy(ceil(col(rank_col) / page_size).alias("page")).agg(
        entries
    )
    first_page_df = ranked_df.sparkSession.range(1, 2, numPartitions=1).toDF("page")
    return combine_columns(first_page_df, pages_df, per=["page"]).withColumn(
        name, coalesce(name, array())
    )


def merge_paged_documents(**documents: DataFrame) -> DataFrame:
    """Merge documents that have one row per ``page``, nesting each under its keyword name."""
    nested_dfs = [
        df.select("page", struct(*df.drop("page").columns).alias(name))
        for name, df in documents.items()
    ]
    return combine_columns(*nested_dfs, per=["page"])
