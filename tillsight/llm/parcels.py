"""Packs integer rows into binary payloads for the shuffle, since individual Spark rows would be several times larger.

Large payloads are compressed individually. With many shards, payloads become small and are instead sliced from a
single array with no per-payload Python overhead, which keeps the cost per row bounded at any corpus size.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tillsight.llm.arrays import to_binary_array, to_utf8_bytes
from tillsight.llm.tasks import chunk_ranges, batch_by_size

# Each payload holds ``size`` rows from a single ``block`` of text.
PAYLOAD_SCHEMA = "block long, size long, squeezed boolean, content binary"
# Payloads are compressed when they average at least this many rows.
MIN_SQUEEZED_ROWS = 250


def pack(block_ids: np.ndarray, columns: list[np.ndarray], offsets: np.ndarray) -> dict:
    """Encode each run of rows as ``PAYLOAD_SCHEMA`` columns. The last column should have small deltas within a run."""
    sizes = np.diff(offsets)
    if is_compressed := offsets[-1] >= MIN_SQUEEZED_ROWS * len(sizes):
        runs = (
            [column[start:stop] for column in columns]
            for start, stop in pairwise(offsets)
        )
        content = pa.array(
            [
                compress_columns([*leading, np.diff(last, prepend=0)])
                for *leading, last in runs
            ],
            pa.binary(),
        )
    else:
        table = np.column_stack(columns).astype(np.int64)
        content = to_binary_array(table, table.strides[0] * offsets).cast(pa.binary())
    return {
        "block": block_ids,
        "size": sizes,
        "squeezed": np.full(len(sizes), is_compressed),
        "content": content,
    }


def unpack(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Decode payloads, yielding per-row block ids and columns for about ``batch_size`` rows at a time."""
    chunks = (
        batch[rows]
        for batch in batches
        for rows in chunk_ranges(batch["size"].to_numpy(), batch_size // 4)
    )
    for group in batch_by_size(
        chunks, lambda chunk: pc.sum(chunk["size"]).as_py(), batch_size
    ):
        payloads = pa.concat_batches(group).sort_by("squeezed")
        sizes, n_uncompressed = (
            payloads["size"].to_numpy(),
            payloads["squeezed"].false_count,
        )
        tables = [
            _decompress_table(content.as_py())
            for content in payloads["content"][n_uncompressed:]
        ]
        if n_uncompressed:
            values, _ = to_utf8_bytes(payloads["content"][:n_uncompressed])
            tables.insert(
                0, values.view(np.int64).reshape(sizes[:n_uncompressed].sum(), -1).T
            )
        yield np.repeat(payloads["block"].to_numpy(), sizes), np.hstack(tables)


def compress_columns(columns: list[np.ndarray]) -> bytes:
    """Compress equal-length integer columns one byte plane at a time, so that small values compress well."""
    downcast = [
        column.astype(np.min_scalar_type(-int(np.abs(column).max()) - 1))
        for column in columns
    ]
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        sum(column.nbytes for column in downcast)
    )
    output = [bytes([len(downcast), *(column.itemsize for column in downcast)])]
    for column in downcast:
        for plane in column.view(np.uint8).reshape(len(column), -1).T:
            output += [
                stream.compress(plane.tobytes()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*output, stream.flush()])


def decompress_columns(content: bytes) -> list[np.ndarray]:
    """Decompress the output of ``compress_columns`` into int64 columns."""
    widths = list(content[1 : 1 + content[0]])
    planes = np.frombuffer(
        zstandard.decompress(content[1 + len(widths) :]), np.uint8
    ).reshape(sum(widths), -1)
    planes_by_column = np.split(planes, np.cumsum(widths)[:-1])
    return [
        np.column_stack(group).view(f"i{len(group)}").ravel().astype(np.int64)
        for group in planes_by_column
    ]


def _decompress_table(content: bytes) -> np.ndarray:
    *leading, deltas = decompress_columns(content)
    return np.array([*leading, np.cumsum(deltas)])
