"""Queries on individual orders, order histories and products."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tillsight.kpis import buyers, products
from tillsight.operators import enrichment
from tillsight.operators.keys import get_latest_records
from tillsight.operators.periods import Lookback
from tillsight.queries.inputs import DROPS_PERIOD, STORE_AS_OF, ShopTables
from tillsight.schemas import ORDER_FIELDS

# Entered at the point of sale when a buyer provides no mobile number.
PLACEHOLDER_MOBILE = "9000000000"


def dedupe_latest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the feed to the latest valid record per order, with the order's valid record count."""
    orders = ShopTables(spark, folder).feed_orders()
    return get_latest_records(
        orders, "order_id", (*ORDER_FIELDS, "record_id"), record_count=count("*")
    )


def recent_orders(
    spark: SparkSession, folder: str, period: Lookback = DROPS_PERIOD
) -> DataFrame:
    """Return the feed's recent orders, flagged against the period's rolling and calendar windows."""
    orders = ShopTables(spark, folder).recent_feed_orders(period)
    return period.flag(
        orders.select(
            "record_id", "order_id", "mobile_number", "order_date_time", "total_amount"
        )
    )


def enrich_orders(
    spark: SparkSession, folder: str, as_of: datetime = STORE_AS_OF
) -> DataFrame:
    """Enrich every stored order with its customer, month, age and product category."""
    tables = ShopTables(spark, folder)
    added_columns = (
        "customer_id",
        "customer_name",
        "region",
        "order_month",
        "order_year",
        "days_since_order",
        "sku_category",
    )
    return enrichment.enrich_orders(tables.orders(), tables.customers(), as_of).select(
        *ORDER_FIELDS, *added_columns
    )


def orders_of_customer(
    spark: SparkSession, folder: str, mobile: str = PLACEHOLDER_MOBILE
) -> DataFrame:
    """Return the full order history of one mobile number."""
    tables = ShopTables(spark, folder)
    history = enrichment.orders_of_customer(tables.orders(), tables.customers(), mobile)
    return history.select(*ORDER_FIELDS, "customer_name", "region").drop(
        "mobile_number"
    )


def customer_order_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count, amount statistics and dates of stored orders per mobile number."""
    return buyers.buyer_totals(ShopTables(spark, folder).orders())


def customer_trajectory(
    spark: SparkSession, folder: str, mobile: str | None = None
) -> DataFrame:
    """Return each stored order with its buyer's running total, optionally filtered by ``mobile``."""
    return buyers.customer_trajectory(
        _filter_by_mobile(ShopTables(spark, folder).orders(), mobile)
    )


def trajectory_summary(
    spark: SparkSession, folder: str, mobile: str | None = None
) -> DataFrame:
    """Summarise each buyer's totals, lifetime and order growth, optionally filtered by ``mobile``."""
    tables = ShopTables(spark, folder)
    summary = buyers.trajectory_summary(_filter_by_mobile(tables.orders(), mobile))
    enriched_df = enrichment.fill_unknown_customer_details(
        enrichment.with_customer(summary, tables.customers())
    )
    return enriched_df.select(
        "mobile_number", "customer_name", "region", *summary.columns[1:]
    )


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate stored order revenue by month, region and product category."""
    tables = ShopTables(spark, folder)
    return products.category_revenue(tables.orders(), tables.customers())


def product_affinity(
    spark: SparkSession, folder: str, min_orders: int = 2
) -> DataFrame:
    """Find products bought together in the feed's orders, for cross-selling."""
    return products.product_affinity(
        ShopTables(spark, folder).feed_orders(), min_orders
    )


def _filter_by_mobile(orders: DataFrame, mobile: str | None) -> DataFrame:
    return orders if mobile is None else orders.filter(col("mobile_number") == mobile)
