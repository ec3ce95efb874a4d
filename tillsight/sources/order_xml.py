"""Parse order XML files: an ``<orders>`` root with one ``<order>`` child per record.

A file is accepted only if it is entirely well-formed and has the expected root. Spark's XML reader checks neither
and also picks up orders nested in other elements, so tasks use the standard library XML parser instead.

To avoid straggler tasks, large files are split on read into smaller documents of a fixed size, so that field
extraction and validation run in parallel.

Parsed fields take several times the memory of their text. Workers therefore receive small batches and yield
results one slice at a time, so that memory usage scales with the largest file rather than the number of files.
"""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain
from xml.etree.ElementTree import TreeBuilder
from xml.parsers import expat

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode_outer,
    get,
    lit,
    octet_length,
    posexplode_outer,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import StructType

from tillsight.functions.text import WHITE_SPACE
from tillsight.runtime.sizes import (
    repartition_for_parsing,
    limit_arrow_batch_size,
    may_have_size_skew,
)
from tillsight.schemas import ORDER_FIELDS
from tillsight.sources.deliveries import file_rejection_reason

_PARSED_SCHEMA = pa.schema(
    {
        "verdict": pa.string(),
        "root_tag": pa.string(),
        "orders": pa.list_(pa.list_(pa.string())),
    }
)
_CHUNKS_TYPE = pa.list_(
    pa.struct(
        {"text": pa.string(), "orders_before": pa.int64(), "order_count": pa.int64()}
    )
)
_CHARS_PER_CHUNK = 1 << 18
_BYTES_PER_SLICE = 1 << 20

# Pickle the parsing functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def audit_order_files(files: DataFrame) -> DataFrame:
    """Return one row per file with its validation verdict, root element and order count."""
    first_chunks = _parse_chunks(files.select("file_id", "file_text"), fields=()).where(
        "orders_before = 0"
    )
    return first_chunks.select("file_id", "verdict", "root_tag", "order_count")


def split_order_files(files: DataFrame) -> DataFrame:
    """Return the raw records of accepted files, plus one row with only a ``file_fault`` per rejected file.

    ``record_id`` is the order's 1-based position in its file. Fields are trimmed strings, empty if missing.
    """
    records = _parse_chunks(files, ORDER_FIELDS).select(
        "*", posexplode_outer("orders").alias("position", "fields")
    )
    return records.select(
        "file_id",
        col("file_name").alias("source_file"),
        "delivered_at",
        file_rejection_reason(files),
        (col("orders_before") + col("position") + 1).alias("record_id"),
        *[get("fields", index).alias(name) for index, name in enumerate(ORDER_FIELDS)],
    )


def _parse_chunks(files: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Return one row per file, or per chunk of a split file, with its ``orders`` and ``orders_before`` offset.

    ``verdict``, ``root_tag`` and ``order_count`` describe the whole file.
    """
    limit_arrow_batch_size(files.sparkSession)
    if may_have_size_skew(files):
        long_text = when(
            octet_length("file_text") > 2 * _CHARS_PER_CHUNK, col("file_text")
        )
        chunks = explode_outer(
            arrow_udf(_split_texts, from_arrow_type(_CHUNKS_TYPE))(long_text)
        )
        documents = repartition_for_parsing(
            _select_documents(files.withColumn("piece", chunks)),
            "file_id",
            "orders_before",
        )
    else:
        documents = _select_documents(
            files.withColumn(
                "piece", lit(None).cast(from_arrow_type(_CHUNKS_TYPE).elementType)
            )
        )
    schema = StructType(
        [*documents.drop("file_text").schema, *from_arrow_schema(_PARSED_SCHEMA)]
    )
    parsed = documents.mapInArrow(partial(_parse_batches, fields=fields), schema)
    return parsed.withColumn("order_count", coalesce("order_count", F.size("orders")))


def _select_documents(files: DataFrame) -> DataFrame:
    """Replace each row's file text with its chunk (the ``piece`` column), if it has one."""
    chunk_columns = {
        "file_text": coalesce("piece.text", "file_text"),
        "orders_before": zeroifnull("piece.orders_before"),
        "order_count": col("piece.order_count"),
    }
    return files.withColumns(chunk_columns).drop("piece")


def _parse_batches(
    batches: Iterator[pa.RecordBatch], fields: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    for files in chain.from_iterable(map(_slice_batch, batches)):
        results = [_parse(text.as_py(), fields) for text in files["file_text"]]
        for index, column in enumerate(_PARSED_SCHEMA):
            files = files.append_column(
                column, pa.array([result[index] for result in results], column.type)
            )
        yield files.drop_columns(["file_text"])


def _slice_batch(files: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices of the batch, ending each once its total text size reaches ``_BYTES_PER_SLICE``."""
    start, total_bytes = 0, 0
    for stop, size in enumerate(pc.binary_length(files["file_text"]).to_pylist(), 1):
        total_bytes += size or 0
        if total_bytes >= _BYTES_PER_SLICE or stop == len(files):
            yield files[start:stop]
            start, total_bytes = stop, 0


def _parse(
    text: str | None, fields: tuple[str, ...]
) -> tuple[str, str | None, list[list[str]]]:
    if not text:
        return "empty", None, []
    try:
        root_tag, orders = _parse_root_and_orders(text, fields)
    except expat.ExpatError:
        return "malformed", None, []
    if root_tag != "orders":
        return "wrong_root", root_tag, []
    return "accepted" if orders else "no_orders", root_tag, orders


def _parse_root_and_orders(
    text: str, fields: tuple[str, ...]
) -> tuple[str, list[list[str]]]:
    """Return the root tag and the fields of its direct ``order`` children.

    Parsing is incremental, so a large tree is never fully held in memory. External entities are not fetched.
    """
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler, parser.buffer_text = builder.data, True
    document = builder.start("document", {})
    orders = []
    for start in range(0, len(text), _CHARS_PER_CHUNK):
        is_last = start + _CHARS_PER_CHUNK >= len(text)
        parser.Parse(text[start : start + _CHARS_PER_CHUNK], is_last)
        for root in document:
            parsed_children = root[:] if is_last else root[:-1]
            del root[: len(parsed_children)]
            for child in parsed_children:
                if child.tag == "order":
                    orders.append(
                        [
                            child.findtext(field, "").strip(WHITE_SPACE)
                            for field in fields
                        ]
                    )
    return document[0].tag, orders


def _split_texts(texts: pa.Array) -> pa.Array:
    """Split each text into chunks. Chunks without orders are dropped, but one is kept if the text has no orders."""

    def split_with_offsets(text: str) -> list[tuple[str, int, int]]:
        chunks = _split_document(text)
        texts, counts = zip(*([chunk for chunk in chunks if chunk[1]] or chunks[-1:]))
        *offsets, total = accumulate(counts, initial=0)
        return [
            (chunk, orders_before, total)
            for chunk, orders_before in zip(texts, offsets)
        ]

    return pa.array(
        [split_with_offsets(text.as_py()) if text.is_valid else None for text in texts],
        _CHUNKS_TYPE,
    )


def _split_document(text: str, size: int = _CHARS_PER_CHUNK) -> list[tuple[str, int]]:
    """Split the text into documents of about ``size`` characters, each paired with its order count.

    Malformed text yields a single document that contains the error. A split after ``</order>`` is valid only if
    closing the root there gives a well-formed document, which rules out comments, nested elements and other roots.
    Every chunk includes the original prolog, which may define entities.
    """
    chunks = []
    header = ""
    start = 0
    search_offset = size
    while (tag_index := text.find("</order>", start + search_offset)) >= 0:
        end = tag_index + len("</order>")
        chunk = f"{header}{text[start:end]}</orders>"
        if (count := _count_orders(chunk)) is None:
            search_offset *= 2
            continue
        chunks.append((chunk, count))
        header = header or f"{_extract_prolog(chunk)}<orders>"
        start, search_offset = end, max(size, len(header))
    last_chunk = header + text[start:]
    count = _count_orders(last_chunk)
    return [(last_chunk, 0)] if count is None else [*chunks, (last_chunk, count)]


def _count_orders(document: str) -> int | None:
    """Return the number of orders, or None if the document is not well-formed."""
    try:
        return len(_parse_root_and_orders(document, fields=())[1])
    except expat.ExpatError:
        return None


def _extract_prolog(document: str) -> str:
    """Return the text before the root element of a well-formed document."""
    parser, element_offsets = expat.ParserCreate(), []
    parser.StartElementHandler = lambda *_: element_offsets.append(
        parser.CurrentByteIndex
    )
    parser.Parse(document, True)
    return document.encode()[: element_offsets[0]].decode()
