"""Splits a corpus into contiguous shards of nearly equal size, using prefix sums of document byte sizes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    octet_length,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillsight.llm.arrays import sizes_to_offsets
from tillsight.llm.tasks import text_or_empty
from tillsight.runtime.workspace import stage

# Bytes reserved for each document's id, in addition to its text.
RECORD_OVERHEAD = 8


def assign_shards(documents: DataFrame, shard_count: int) -> DataFrame:
    """Add each document's ``size`` in bytes, its zero-based ``shard`` and its zero-based ``slot`` in that shard.

    Documents are sorted by ``doc_id``, the total byte range is split into equal intervals, and each document
    is assigned to the shard containing its midpoint. Shard sizes therefore differ from the mean by at most the
    largest document's size, even with duplicate texts, and the result is independent of the partitioning.
    Prefix sums are computed within each sorted partition, then offset by the totals of preceding partitions.

    Null text counts as zero bytes. Null ids sort first, ties on id are broken by a hash of the text, and each
    duplicate row gets its own slot. Some shards may be empty if documents are few or very long.
    """
    if shard_count < 1:
        raise ValueError(f"There must be at least one shard, not {shard_count}.")
    size = octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD
    sorted_df = documents.drop("size", "shard", "slot").orderBy(
        "doc_id", xxhash64("text")
    )
    local_offsets_df = _with_partition_offsets(
        sorted_df.select(struct("*").alias("document"), size.alias("size"))
    )
    staged_df = stage(local_offsets_df.withColumn("part", spark_partition_id()))

    doubled_midpoint = (2 * (col("bytes_before") + col("start")) + col("size")).cast(
        "decimal(20)"
    )
    shard = call_function("div", doubled_midpoint * shard_count, 2 * col("total")).cast(
        "int"
    )
    # The broadcast tables are small: one row per sorted partition and one row per shard, respectively.
    offsets_df = staged_df.join(broadcast(_shifts(staged_df)), "part")
    sharded_df = offsets_df.withColumns(
        {"shard": shard, "place": col("rows_before") + col("place")}
    )
    joined_df = sharded_df.join(
        broadcast(sharded_df.groupBy("shard").agg(F.min("place").alias("first"))),
        "shard",
    )
    return joined_df.select(
        "document.*", "size", "shard", (col("place") - col("first")).alias("slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files in name order yields rows in slot order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _with_partition_offsets(df: DataFrame) -> DataFrame:
    """Add the row index (``place``) and byte offset (``start``) within each partition, avoiding a window's shuffle."""

    def add_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_offset = byte_offset = 0
        for batch in batches:
            starts = byte_offset + sizes_to_offsets(batch["size"].to_numpy())
            row_indices = row_offset + np.arange(len(batch))
            yield batch.append_column("place", pa.array(row_indices)).append_column(
                "start", pa.array(starts[:-1])
            )
            row_offset = row_offset + len(batch)
            byte_offset = starts[-1]

    return df.mapInArrow(
        add_offsets, StructType([*df.schema]).add("place", "long").add("start", "long")
    )


def _shifts(df: DataFrame) -> DataFrame:
    """Return each partition's global offsets (``rows_before``, ``bytes_before``) and the overall ``total`` bytes."""
    totals_df = df.groupBy("part").agg(
        count("*").alias("rows"), F.sum("size").alias("bytes")
    )
    window = Window.orderBy("part")
    offset_cols = [
        (F.sum(name).over(window) - col(name)).alias(f"{name}_before")
        for name in ("rows", "bytes")
    ]
    return totals_df.select(
        "part", *offset_cols, F.sum("bytes").over(Window.partitionBy()).alias("total")
    )
