"""Size-based heuristics for joins, partitioning and batching. They affect performance but never results."""

from pyspark.sql import DataFrame, SparkSession

# Spark's minimum file split size.
_BYTES_PER_SPLIT = 4 * 1024 * 1024
# Upper bound on the size of a single value in Spark.
_MAX_VALUE_BYTES = 2**31

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 12 * 1024 * 1024


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether all the files that the rows come from are together within ``spark.sql.autoBroadcastJoinThreshold``.

    This is stricter than Spark's own estimate, which can be far too low for a few columns of a wide table.
    """
    return (
        _estimate_input_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def is_tiny(rows: DataFrame) -> bool:
    """Return whether the input is at most a quarter of the broadcast threshold, too small to benefit from a shuffle."""
    return (
        4 * _estimate_input_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def is_much_larger(table: DataFrame, records: DataFrame) -> bool:
    """Return whether ``table`` has over four times the input size of ``records`` and so should not be shuffled."""
    return _estimate_input_bytes(table) > 4 * _estimate_input_bytes(records)


def repartition_if_needed(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` before expensive parsing, only if the input would leave over half the cores idle."""
    num_cores = _cores(rows)
    return (
        rows.repartition(num_cores, key)
        if _estimate_input_bytes(rows) < num_cores * _BYTES_PER_SPLIT / 2
        else rows
    )


def may_have_size_skew(rows: DataFrame) -> bool:
    """Return whether the input is small enough that a single value could exceed one core's share of it."""
    return _estimate_input_bytes(rows) < _cores(rows) * _MAX_VALUE_BYTES


def repartition_for_parsing(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition before expensive parsing, scaling with input size and using at least one partition per core."""
    return rows.repartition(
        max(_cores(rows), _estimate_input_bytes(rows) // (8 * _BYTES_PER_SPLIT)), *keys
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless already configured. Each batch is held twice off-heap."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _cores(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Sum the size estimates of the plan's leaf nodes. Spark reports a very large value for unknown sizes."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
