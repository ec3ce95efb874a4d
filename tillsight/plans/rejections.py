"""Rejected input, in a common schema for customers and orders (``schemas.REJECTIONS``).

``stage`` is ``file`` for a rejected file, ``validation`` for an invalid record, or ``load`` for a key violation.
``errors`` holds the reasons and ``fields`` the record, so that the sender can correct and resend it.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, create_map, lit, when

from tillsight import schemas
from tillsight.functions.times import timestamp_ntz_lit
from tillsight.operators.merge import filter_refused
from tillsight.operators.validation import filter_invalid

_FIELDS_BY_SOURCE = {
    "customers": schemas.CUSTOMER_FIELDS,
    "orders": schemas.ORDER_FIELDS,
}


def invalid_records(validated_df: DataFrame, source: str) -> DataFrame:
    """Return the rejected files and invalid records of ``customers`` or ``orders``, with their raw fields."""
    is_record = col("raw").isNotNull()
    stage = when(is_record, "validation").otherwise("file")
    return _format_rejections(
        filter_invalid(validated_df),
        source,
        stage,
        col("errors"),
        when(is_record, _fields_as_map(source, "raw.")),
    )


def refused_records(checked_df: DataFrame, source: str) -> DataFrame:
    """Return the valid records that violate a key constraint of the store, with their cleaned fields."""
    return _format_rejections(
        filter_refused(checked_df),
        source,
        lit("load"),
        array("refusal"),
        _fields_as_map(source, ""),
    )


def with_load_time(rejections: DataFrame, load_time: datetime) -> DataFrame:
    """Add the store's ``rejected_at`` column, set to the time of the load that rejected the records."""
    return rejections.withColumn("rejected_at", timestamp_ntz_lit(load_time))


def quarantine(rejections: DataFrame, path: str) -> DataFrame:
    """Write rejections to a new Parquet folder and read them back."""
    rejections.write.parquet(path)
    return rejections.sparkSession.read.schema(schemas.REJECTIONS).parquet(path)


def _fields_as_map(source: str, prefix: str) -> Column:
    entries = [
        (lit(name), col(prefix + name).cast("string"))
        for name in _FIELDS_BY_SOURCE[source]
    ]
    return create_map(*[item for entry in entries for item in entry])


def _format_rejections(
    records: DataFrame, source: str, stage: Column, errors: Column, fields: Column
) -> DataFrame:
    file_id = col("file_id") if "file_id" in records.columns else lit(None)
    return records.select(
        lit(source).alias("source"),
        "source_file",
        file_id.cast("string").alias("file_id"),
        "record_id",
        stage.alias("stage"),
        errors.alias("errors"),
        fields.alias("fields"),
    )
