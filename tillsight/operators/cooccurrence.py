"""Exact item co-occurrence counts, without exploding each basket into one row per pair.

The co-occurrence matrix is split into tiles that fit in a task's memory. Baskets are shuffled as short arrays,
tasks accumulate them into a dense tile, and only the tile's non-zero cells are emitted as rows to be summed.
"""

import math
import sys
from collections.abc import Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    pmod,
    size,
)

from tillsight.operators.skew import skew_aware_left_join
from tillsight.operators.summaries import combine_columns
from tillsight.runtime.workspace import stage

_ITEMS_PER_TILE = 2048
# A task aggregates this many Arrow batches of baskets at a time, which bounds its memory usage.
_BATCHES_PER_COUNT = 30

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def frequent_pairs(
    basket_items: DataFrame, min_baskets: int, items_per_tile: int = _ITEMS_PER_TILE
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` whose co-occurrence count, ``together``, is at least ``min_baskets``.

    ``basket_items`` must hold distinct, staged rows of ``basket`` and a string ``item``. The result also includes
    each item's basket count, ``baskets_a`` and ``baskets_b``, and the total basket count, ``all_baskets``.

    A qualifying pair must occur at least once outside the ``min_baskets - 1`` largest baskets. Those baskets are
    therefore excluded from the matrix, and their counts are added to the candidate pairs afterwards.
    """
    largest_baskets, total_baskets = _basket_size_stats(
        basket_items, max(min_baskets - 1, 0)
    )
    is_large = col("basket").isin(largest_baskets)
    large_baskets_by_item = (
        basket_items.filter(is_large)
        .groupBy("item")
        .agg(collect_list("basket").alias("large"))
    )
    frequent_items = (
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )
    item_stats = stage(
        frequent_items.join(large_baskets_by_item, "item", "left").withColumn(
            "large", coalesce("large", array())
        )
    )
    candidates = skew_aware_left_join(
        basket_items.filter(~is_large),
        item_stats.select("item", "baskets"),
        "item",
        spread_by="basket",
    )
    tiles_per_side = max(math.ceil(item_stats.count() / items_per_tile), 1)
    return (
        _count_pairs(candidates.filter(col("baskets").isNotNull()), tiles_per_side)
        .join(item_stats.toDF("item_a", "baskets_a", "large_a"), "item_a")
        .join(item_stats.toDF("item_b", "baskets_b", "large_b"), "item_b")
        .withColumn(
            "together", col("together") + size(array_intersect("large_a", "large_b"))
        )
        .filter(col("together") >= min_baskets)
        .select(
            "item_a",
            "item_b",
            "together",
            "baskets_a",
            "baskets_b",
            lit(total_baskets).alias("all_baskets"),
        )
    )


def _basket_size_stats(basket_items: DataFrame, top_n: int) -> Row:
    """Return the ``top_n`` largest baskets and the basket count. Both derive from the sizes to share one shuffle."""
    basket_sizes = basket_items.groupBy("basket").count()
    largest_baskets = (
        basket_sizes.orderBy(desc("count"), "basket")
        .limit(top_n)
        .agg(collect_list("basket").alias("largest"))
    )
    return combine_columns(
        largest_baskets, basket_sizes.agg(count_if(col("count") > 0).alias("baskets"))
    ).first()


def _count_pairs(basket_items: DataFrame, tiles_per_side: int) -> DataFrame:
    """Count all item pairs, splitting each dimension of the matrix into ``tiles_per_side`` tiles."""
    tiled_baskets = basket_items.groupBy(
        "basket", pmod(F.hash("item"), lit(tiles_per_side)).alias("tile")
    ).agg(collect_list("item").alias("items"))
    column_names = ("basket", "row_tile", "row_items", "column_tile", "column_items")
    tile_inputs = (
        tiled_baskets.filter(size("items") > 1)
        .select("*", "tile", "items")
        .toDF(*column_names)
    )
    if tiles_per_side > 1:
        row_tiles = tiled_baskets.toDF(*column_names[:3])
        column_tiles = tiled_baskets.toDF("basket", *column_names[3:])
        tile_inputs = tile_inputs.unionByName(
            row_tiles.join(column_tiles, "basket").filter("row_tile < column_tile")
        )
        tile_inputs = tile_inputs.hint(
            "rebalance", "row_tile", "column_tile"
        ).sortWithinPartitions("row_tile", "column_tile")
    partial_counts = tile_inputs.drop("basket").mapInArrow(
        _count_pairs_by_tile, "row string, column string, together bigint"
    )
    pair_cols = least("row", "column").alias("item_a"), greatest("row", "column").alias(
        "item_b"
    )
    return partial_counts.groupBy(*pair_cols).agg(F.sum("together").alias("together"))


def _count_pairs_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial pair counts for each run of consecutive baskets in the same tile."""
    for chunk in batched(batches, _BATCHES_PER_COUNT):
        tile_inputs = pa.Table.from_batches(chunk)
        boundaries = (
            np.flatnonzero(
                np.diff(tile_inputs["row_tile"]) | np.diff(tile_inputs["column_tile"])
            )
            + 1
        )
        for start, end in pairwise([0, *boundaries, tile_inputs.num_rows]):
            yield _count_tile_pairs(tile_inputs.slice(start, end - start))


def _count_tile_pairs(baskets: pa.Table) -> pa.RecordBatch:
    """Accumulate pair counts into one tile of the matrix and return its non-zero cells."""
    row_lists = baskets["row_items"].combine_chunks()
    column_lists = baskets["column_items"].combine_chunks()
    row_items = row_lists.flatten().dictionary_encode()
    column_items = column_lists.flatten().dictionary_encode()
    tile = np.zeros((len(row_items.dictionary), len(column_items.dictionary)), np.int64)

    # Pair each row item with every column item in its basket, vectorised across all baskets.
    basket_indices = row_lists.value_parent_indices().to_numpy()
    offsets = column_lists.offsets.to_numpy() - column_lists.offsets[0].as_py()
    row_indices = row_items.indices.to_numpy()
    column_indices = column_items.indices.to_numpy()
    cursors = offsets[basket_indices]
    end_offsets = offsets[basket_indices + 1]
    while len(row_indices):
        np.add.at(
            tile.ravel(), row_indices * tile.shape[1] + column_indices[cursors], 1
        )
        has_next = cursors + 1 < end_offsets
        row_indices = row_indices[has_next]
        cursors = cursors[has_next] + 1
        end_offsets = end_offsets[has_next]

    nonzero_rows, nonzero_columns = tile.nonzero()
    item_pairs = {
        "row": row_items.dictionary.take(nonzero_rows),
        "column": column_items.dictionary.take(nonzero_columns),
    }
    cells = pa.record_batch(
        {**item_pairs, "together": tile[nonzero_rows, nonzero_columns]}
    )
    is_symmetric = baskets["row_tile"][0] == baskets["column_tile"][0]
    return (
        cells.filter(pc.less(cells["row"], cells["column"])) if is_symmetric else cells
    )
