"""Encodes texts as blocks of word ids, with a unique id for every word in the training texts.

Words missing from the broadcast vocabulary are joined with the rare words table, once per block that contains them.
Their ids are written to a per-block file in the shared folder, which avoids shuffling the blocks themselves.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, posexplode
from pyspark.sql.types import ArrayType, StructType

from tillsight.llm.arrays import lists
from tillsight.llm.parcels import compress_columns, decompress_columns
from tillsight.llm.shared_files import (
    create_empty_folder,
    map_file,
    write_file_atomically,
)
from tillsight.llm.tasks import iter_chunks
from tillsight.llm.vocabulary import BLOCK_BYTES, UNSEEN, WordCounts
from tillsight.operators.skew import skew_aware_left_join
from tillsight.runtime.workspace import release_shuffles, stage, staging_folder


def stage_blocks(texts_df: DataFrame, word_counts: WordCounts) -> tuple[DataFrame, str]:
    """Return a staged row per text ``block``, with the other columns as arrays, and the folder for ``read_ids``."""
    spark = texts_df.sparkSession
    get_vocabulary = word_counts.vocabulary
    passthrough_schema = texts_df.drop("text").schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_chunks(batches, limit=BLOCK_BYTES):
            ids, missing = get_vocabulary().encode(block["text"])
            array_cols = {
                name: lists(block[name], [0, len(block)])
                for name in passthrough_schema.names
            }
            yield pa.record_batch(
                {
                    "ids": [compress_columns([ids])],
                    "missing": lists(missing, [0, len(missing)]),
                    **array_cols,
                }
            )

    schema = StructType.fromDDL("ids binary, missing array<long>")
    for field in passthrough_schema:
        schema.add(field.name, ArrayType(field.dataType))
    blocks_df = stage(
        texts_df.mapInArrow(encode, schema).withColumn(
            "block", monotonically_increasing_id()
        )
    )
    folder = create_empty_folder(spark, staging_folder(spark))
    if word_counts.rare_words is not None:
        _write_missing_ids(blocks_df, word_counts.rare_words, folder)
        release_shuffles(spark)
    return blocks_df.drop("missing"), folder


def read_ids(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each block's id and token ids, filling in missing token ids from the block's file in ``folder``."""
    rows = (
        row
        for chunk in iter_chunks(batches, "ids")
        for row in zip(chunk["block"].to_pylist(), chunk["ids"])
    )
    for block_id, compressed_ids in rows:
        [ids] = decompress_columns(compressed_ids.as_py())
        if len(missing_indices := np.flatnonzero(ids < 0)):
            [resolved_ids] = decompress_columns(
                map_file(_ids_file_path(folder, block_id)).to_pybytes()
            )
            ids[missing_indices] = resolved_ids[~ids[missing_indices]]
        yield block_id, ids


def _ids_file_path(folder: str, block_id: int) -> str:
    return f"{folder}/ids-{block_id}"


def _write_missing_ids(
    blocks_df: DataFrame, rare_words_df: DataFrame, folder: str
) -> None:
    """Write one file per block with ``missing`` words, containing their ids in the same order."""

    def write_block_ids(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        block_id = key[0].as_py()
        ids = group.sort_by("place")["id"].fill_null(UNSEEN)
        write_file_atomically(
            _ids_file_path(folder, block_id), compress_columns([ids.to_numpy()])
        )
        return pa.table({"block": [block_id]})

    missing_df = blocks_df.select("block", posexplode("missing").alias("place", "word"))
    resolved_df = skew_aware_left_join(
        missing_df, rare_words_df, "word", spread_by="block"
    ).drop("word")
    resolved_df.groupBy("block").applyInArrow(
        write_block_ids, "block long"
    ).write.format("noop").mode("append").save()
