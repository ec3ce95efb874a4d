"""Queries on delivered files: raw records, validation results and file statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillsight.operators.summaries import union_with_labels
from tillsight.queries.inputs import ShopTables
from tillsight.schemas import CUSTOMER_FIELDS, ORDER_FIELDS
from tillsight.sources import customer_csv, order_xml
from tillsight.sources.deliveries import file_stats
from tillsight.sources.tables import read_table


def read_customer_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw records of all customer CSV files with a complete header, regardless of delimiter."""
    records = customer_csv.split_customer_files(
        read_table(spark, folder, "customer_files")
    )
    row_num = col("record_id").cast("int").alias("row_num")
    return records.filter(col("file_fault").isNull()).select(
        "file_id", row_num, *CUSTOMER_FIELDS, "is_short"
    )


def audit_customer_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer file's validation result, with its delimiter and missing columns."""
    return customer_csv.audit_customer_files(
        read_table(spark, folder, "customer_files")
    )


def read_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw records of all valid order XML files, one per order element."""
    records = order_xml.split_order_files(read_table(spark, folder, "order_files"))
    order_num = col("record_id").cast("int").alias("order_num")
    return records.filter(col("file_fault").isNull()).select(
        "file_id", order_num, *ORDER_FIELDS
    )


def audit_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each order file's XML structure and return the result with its order count."""
    return order_xml.audit_order_files(read_table(spark, folder, "order_files"))


def delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid and invalid record counts and a rejection flag for each file with records or a file-level error."""
    counts = ShopTables(spark, folder).files().tally("file_id", "source_file")
    return counts.withColumn("is_refused", col("faulty_files") > 0).drop("faulty_files")


def source_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size, extension and timestamp of every delivered file."""
    return union_with_labels(
        "source",
        customers=file_stats(read_table(spark, folder, "customer_files")),
        orders=file_stats(read_table(spark, folder, "order_files")),
    )
