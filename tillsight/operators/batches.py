"""Apply a user-supplied pandas function to fixed-size batches of records."""

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsight.operators.ordering import SortOrder, with_global_row_number

# Each task offsets its batch numbers by its partition ID times this value.
_BATCHES_PER_TASK = 10**9


def apply_in_batches(
    df: DataFrame,
    batch_size: int,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    result_schema: str,
    order_by: SortOrder | None = None,
) -> DataFrame:
    """Apply ``func`` to each batch and return the result rows with their ``batch_number`` and ``batch_records``.

    By default each partition is batched independently, with no shuffle, and its last batch may be partial. With
    ``order_by``, records are globally sorted first: batches are numbered from 1, only the final one may be partial,
    and batch membership does not depend on the input partitioning.

    If ``func`` raises or returns rows that do not match ``result_schema``, that batch produces a single row with
    the ``error`` and the other batches continue.
    """
    if batch_size < 1:
        raise ValueError(f"A batch holds at least one record, not {batch_size}.")
    schema = StructType.fromDDL(
        f"batch_number bigint, batch_records int, error string, {result_schema}"
    )
    arrow_schema = to_arrow_schema(schema)

    def process_batch(batch_number: int, batch: pa.Table) -> pa.Table:
        metadata = {"batch_number": batch_number, "batch_records": batch.num_rows}
        try:
            results = func(batch.to_pandas())
            return pa.Table.from_pandas(
                results.assign(**metadata, error=None),
                arrow_schema,
                preserve_index=False,
            )
        except Exception as error:
            return pa.Table.from_pylist(
                [{**metadata, "error": f"{type(error).__name__}: {error}"}],
                arrow_schema,
            )

    def process_partition(
        arrow_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_number = TaskContext.get().partitionId() * _BATCHES_PER_TASK + 1
        buffer = None
        for chunk in map(pa.table, arrow_batches):
            buffer = chunk if buffer is None else pa.concat_tables([buffer, chunk])
            while len(buffer) >= batch_size:
                yield from process_batch(batch_number, buffer[:batch_size]).to_batches()
                batch_number = batch_number + 1
                buffer = buffer[batch_size:]
        if buffer:
            yield from process_batch(batch_number, buffer).to_batches()

    def process_ordered_batch(key: tuple[pa.Scalar, ...], batch: pa.Table) -> pa.Table:
        return process_batch(
            key[0].as_py(), batch.sort_by("_number").drop_columns(["_number", "_batch"])
        )

    if order_by is None:
        return df.mapInArrow(process_partition, schema)
    batched_df = with_global_row_number(df, order_by, "_number").withColumn(
        "_batch", ceil(col("_number") / batch_size)
    )
    return batched_df.groupBy("_batch").applyInArrow(process_ordered_batch, schema)
