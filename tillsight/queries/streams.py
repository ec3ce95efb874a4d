"""Streaming jobs that process all available data and stop. Reruns with the same ``output`` are incremental."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.queries.inputs import ShopTables
from tillsight.runtime.workspace import new_folder_path
from tillsight.sources.tables import stream_table
from tillsight.streaming.alerts import OrderAlerts
from tillsight.streaming.daily_drops import DailyDropLoader
from tillsight.streaming.freshness import DropFreshness
from tillsight.streaming.monthly import MonthlyTrends
from tillsight.streaming.regional import DailyRegionalRevenue
from tillsight.streaming.repeat import RepeatCustomers
from tillsight.streaming.top_spenders import DailyTopSpenders

# Maximum Parquet files per micro-batch. Batching a backlog means an interruption loses at most one batch of work.
FILES_PER_BATCH = 1000


def stream_daily_drops(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the delivered files into a copy of the store and return its orders with their source files."""
    file_streams = (
        stream_table(spark, folder, name, files_per_batch)
        for name in ("customer_files", "order_files")
    )
    return DailyDropLoader(
        *file_streams, ShopTables(spark, folder).store_copy(output)
    ).catch_up()


def stream_monthly_trends(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Aggregate the feed's orders, revenue and buyers by month, with corrections replacing earlier records."""
    order_stream = stream_table(spark, folder, "order_feed", files_per_batch)
    return MonthlyTrends(
        order_stream, output or new_folder_path(spark, "monthly-trends")
    ).catch_up()


def stream_regional_revenue(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Aggregate the feed's orders, revenue and items by day and region."""
    order_stream = stream_table(spark, folder, "order_feed", files_per_batch)
    customers_df = ShopTables(spark, folder).feed_customers()
    return DailyRegionalRevenue(
        order_stream, customers_df, output or new_folder_path(spark, "regional-revenue")
    ).catch_up()


def stream_repeat_customers(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Return the feed's repeat buyers, with the date their second order arrived in the feed."""
    order_stream = stream_table(spark, folder, "order_feed", files_per_batch)
    return RepeatCustomers(
        order_stream, output or new_folder_path(spark, "repeat-customers")
    ).catch_up()


def stream_top_spenders(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Return the top ten spenders over the trailing 30 days as of each drop date."""
    order_stream = stream_table(spark, folder, "order_feed", files_per_batch)
    return DailyTopSpenders(
        order_stream, output or new_folder_path(spark, "top-spenders")
    ).catch_up()


def stream_drop_freshness(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count the rejected, on-time, late and early records in each drop."""
    order_stream = stream_table(spark, folder, "order_feed", files_per_batch)
    return DropFreshness(
        order_stream, output or new_folder_path(spark, "drop-freshness")
    ).catch_up()


def stream_order_alerts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    window_hours: int = 24,
    min_orders: int = 3,
) -> DataFrame:
    """Return orders that trigger a velocity alert: by default, a mobile number's third or later within 24 hours."""
    order_stream = stream_table(spark, folder, "order_feed", files_per_batch)
    return OrderAlerts(
        order_stream,
        output or new_folder_path(spark, "order-alerts"),
        window_hours,
        min_orders,
    ).catch_up()
