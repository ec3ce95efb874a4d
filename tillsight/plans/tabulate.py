"""Converts delivered files into the Parquet tables that the named queries read."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillsight.operators.ordering import with_global_row_number
from tillsight.runtime.concurrency import run_concurrently
from tillsight.schemas import CUSTOMER_FIELDS, ORDER_FIELDS
from tillsight.sources.customer_csv import split_customer_files
from tillsight.sources.exports import require_empty_folder
from tillsight.sources.order_xml import split_order_files
from tillsight.sources.tables import read_table

# Exceeds the record count of the largest readable file, so record ids are unique across files.
_RECORDS_PER_FILE = 10**9


def build_raw_tables(
    customer_files: DataFrame, order_files: DataFrame, folder: str
) -> None:
    """Write the file tables, numbered in arrival order, and their raw record feeds to a new data folder."""
    spark = order_files.sparkSession
    require_empty_folder(spark, folder)
    run_concurrently(
        spark,
        lambda: _write_source_tables(
            "customer", customer_files, split_customer_files, CUSTOMER_FIELDS, folder
        ),
        lambda: _write_source_tables(
            "order", order_files, split_order_files, ORDER_FIELDS, folder
        ),
    )


def _write_source_tables(
    source: str,
    files: DataFrame,
    parse_files: Callable[[DataFrame], DataFrame],
    fields: tuple[str, ...],
    folder: str,
) -> None:
    numbered_files = with_global_row_number(
        files.withColumnRenamed("file_id", "place"), ["place"], "file_id"
    )
    numbered_files.select(*files.columns).write.parquet(
        f"{folder}/{source}_files.parquet"
    )
    records = parse_files(
        read_table(files.sparkSession, folder, f"{source}_files")
    ).filter(col("file_fault").isNull())
    feed = records.select(
        (col("file_id") * _RECORDS_PER_FILE + col("record_id")).alias("record_id"),
        col("delivered_at").cast("date").alias("drop_date"),
        "source_file",
        *fields,
    )
    feed.write.parquet(f"{folder}/{source}_feed.parquet")
