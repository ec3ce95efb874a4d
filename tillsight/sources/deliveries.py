"""Read delivered files as rows of ``file_id``, ``file_name``, ``delivered_at`` and ``file_text``.

Deliveries arrive either as a Parquet table with that schema or as raw files in a drop folder. A
``file_id`` only needs to be unique and sort in arrival order; its type depends on the source.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    concat_ws,
    is_valid_utf8,
    lit,
    lower,
    lpad,
    nullif,
    octet_length,
    regexp_extract,
    substring_index,
    timestamp_add,
    try_validate_utf8,
    unix_micros,
    unix_millis,
    when,
)

from tillsight import schemas
from tillsight.sources.tables import ANY_FILE_AGE, opening, require_columns

_BINARY_FILES = "path string, modificationTime timestamp, length bigint, content binary"
_BYTES_PER_MB = 1024 * 1024


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read deliveries from a ``.parquet`` table, or from a raw file, folder or glob pattern."""
    with opening(f"the deliveries at {path}"):
        if _is_table(path):
            require_columns(spark, path, schemas.DELIVERED_FILES)
            return spark.read.schema(schemas.DELIVERED_FILES).parquet(path)
        return _to_deliveries(spark.read.format("binaryFile").load(path))


def stream_deliveries(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream deliveries as they arrive in a drop folder or a ``.parquet`` table folder."""
    reader = spark.readStream.options(**ANY_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    with opening(f"the deliveries at {folder}"):
        if _is_table(folder):
            return reader.schema(schemas.DELIVERED_FILES).parquet(folder)
        return _to_deliveries(
            reader.format("binaryFile").schema(_BINARY_FILES).load(folder)
        )


def file_stats(files: DataFrame) -> DataFrame:
    """Return the size, readability, extension and delivery time of each file."""
    size_bytes = octet_length("file_text").cast("bigint")
    return files.select(
        "file_id",
        size_bytes.alias("size_bytes"),
        bround(size_bytes / _BYTES_PER_MB, 2).alias("size_mb"),
        col("file_text").isNotNull().alias("is_readable"),
        lower(regexp_extract("file_name", r"\.[^.]*\z", 0)).alias("extension"),
        col("delivered_at").alias("modified_time"),
    )


def file_rejection_reason(files: DataFrame) -> Column:
    """Return a file's rejection reason: its ``read_fault`` if any, else the parser's ``verdict``. Null if accepted."""
    read_errors = [col("read_fault")] if "read_fault" in files.columns else []
    return coalesce(*read_errors, nullif("verdict", lit("accepted"))).alias(
        "file_fault"
    )


def _is_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _to_deliveries(files: DataFrame) -> DataFrame:
    """Convert ``binaryFile`` rows to deliveries whose ``file_id`` sorts by modification time, then path.

    Files that are not valid UTF-8 get a ``read_fault`` and a null ``file_text``.
    """
    delivered_at = _to_utc(col("modificationTime"))
    return files.select(
        concat_ws(
            " ", lpad(unix_millis("modificationTime").cast("string"), 14, "0"), "path"
        ).alias("file_id"),
        substring_index("path", "/", -1).alias("file_name"),
        delivered_at.alias("delivered_at"),
        try_validate_utf8(col("content").cast("string")).alias("file_text"),
        when(~is_valid_utf8(col("content").cast("string")), "not_utf8").alias(
            "read_fault"
        ),
    )


def _to_utc(timestamp: Column) -> Column:
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )
