"""Helpers for running vectorized code in Spark tasks, with bounded chunk sizes and per-worker caching."""

import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillsight.runtime.sizes import limit_arrow_batch_size

# Process text in chunks of about this size to bound worker memory. A longer text gets its own chunk.
CHUNK_BYTES = 1024 * 1024


def text_or_empty(column: str = "text") -> Column:
    """Return the column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def scratch_name(purpose: str) -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"_{purpose}_{uuid.uuid4().hex[:12]}"


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose item sizes sum to at most ``limit``. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``limit`` bytes in ``column``, which must not contain nulls."""
    for batch in batches:
        for row_slice in _text_ranges(batch[column], limit):
            yield batch[row_slice]


def batch_by_size(items: Iterable, size_fn: Callable, limit: int) -> Iterator[list]:
    """Group consecutive items into batches, yielding each once its total size reaches or exceeds ``limit``."""
    batch, total = [], 0
    for item in items:
        batch.append(item)
        total += size_fn(item)
        if total >= limit:
            yield batch
            batch, total = [], 0
    if batch:
        yield batch


def with_text_metrics(
    documents: DataFrame,
    metrics_fn: Callable[..., dict],
    schema: str,
    *extra_cols: Column | str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``metrics_fn`` to chunks of the text column and ``extra_cols``.

    Only the input columns are sent to Python, and no shuffle is needed. Null text is passed as an empty string.
    """
    limit_arrow_batch_size(documents.sparkSession)
    result_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_schema))

    def measure_batch(*columns: pa.Array) -> pa.Array:
        chunk_results = []
        for row_slice in _text_ranges(columns[0], CHUNK_BYTES):
            metrics = metrics_fn(*(column[row_slice] for column in columns))
            arrays = [
                pa.array(metrics[field.name]).cast(field.type) for field in fields
            ]
            chunk_results.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(chunk_results)

    # Mark the UDF as nondeterministic so Spark does not evaluate it again when filtering on its result.
    metrics_udf = arrow_udf(measure_batch, result_schema).asNondeterministic()
    metrics_col = scratch_name("measures")
    metrics_df = documents.withColumn(
        metrics_col, metrics_udf(text_or_empty(), *extra_cols)
    )
    return (
        metrics_df.drop(*result_schema.names)
        .select("*", f"{metrics_col}.*")
        .drop(metrics_col)
    )


def cache_per_worker(spark: SparkSession, factory: Callable, *args: object) -> Callable:
    """Broadcast the plain-data ``args`` and return a getter that calls ``factory(*args)`` once per Python worker.

    Each worker reuses the cached result for all of its tasks in the same stage.
    """
    broadcast_args = spark.sparkContext.broadcast(args)
    cache_key = uuid.uuid4()

    def get_or_create() -> object:
        cache = _get_stage_cache()
        if cache_key not in cache:
            cache[cache_key] = factory(*broadcast_args.value)
        return cache[cache_key]

    return get_or_create


def _text_ranges(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Return a batch's chunk slices. Workers are reused across tasks, so first release memory left by earlier work."""
    _get_stage_cache()
    pa.default_memory_pool().release_unused()
    return chunk_ranges(pc.binary_length(texts).to_numpy(), limit)


def _get_stage_cache() -> dict:
    """Return this worker's cache for the current stage, evicting entries from any other stage."""
    # Functions and their module globals are deserialized for every task, so keep the cache in sys.modules.
    worker_state = vars(
        sys.modules.setdefault("_tillsight_worker", ModuleType("_tillsight_worker"))
    )
    if worker_state.get("stage") != (stage_id := TaskContext.get().stageId()):
        worker_state.update(stage=stage_id, kept={})
    return worker_state["kept"]
