"""Queries for top spenders, value segments and churn risk."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillsight.functions.times import timestamp_ntz_lit
from tillsight.kpis import segments, spending
from tillsight.kpis.buyers import buyer_totals
from tillsight.kpis.stored import top_stored_spenders
from tillsight.operators.enrichment import fill_unknown_customer_details, with_customer
from tillsight.operators.periods import Lookback
from tillsight.queries.inputs import DROPS_PERIOD, STORE_AS_OF, STORE_PERIOD, ShopTables
from tillsight.runtime.workspace import new_folder_path, stage
from tillsight.sources.exports import write_csv

_BUYER_COLUMNS = ("mobile_number", "customer_id", "customer_name", "region")
_ACTIVITY_COLUMNS = (
    "first_order",
    "last_order",
    "days_active",
    "orders_per_day",
    "spending_per_day",
)


def customer_spending(
    spark: SparkSession, folder: str, period: Lookback = STORE_PERIOD
) -> DataFrame:
    """Return each buyer's spending profile from stored orders in the lookback period."""
    tables = ShopTables(spark, folder)
    profiles_df = fill_unknown_customer_details(
        with_customer(
            spending.spending_profiles(period.select(tables.orders())),
            tables.customers(),
        )
    )
    metric_columns = ("total_spent", "avg_order_value", "spending_std", "total_items")
    return profiles_df.select(
        *_BUYER_COLUMNS,
        col("order_count").alias("total_orders"),
        *metric_columns,
        *_ACTIVITY_COLUMNS
    )


def top_customers(
    spark: SparkSession, folder: str, period: Lookback = DROPS_PERIOD, count: int = 10
) -> DataFrame:
    """Return the feed's top buyers by spend in the lookback period, with their spending profiles."""
    tables = ShopTables(spark, folder)
    top_spenders_df = spending.top_spenders(
        spending.spending_profiles(period.select(tables.recent_feed_orders(period))),
        count,
    )
    metric_columns = ("unique_orders", "total_items", "avg_order_value", "spending_std")
    return fill_unknown_customer_details(
        with_customer(top_spenders_df, tables.feed_customers())
    ).select(
        "spend_rank",
        *_BUYER_COLUMNS,
        "total_spent",
        col("order_count").alias("total_orders"),
        *metric_columns,
        *_ACTIVITY_COLUMNS
    )


def top_spenders_table(
    spark: SparkSession, folder: str, period: Lookback = STORE_PERIOD, count: int = 10
) -> DataFrame:
    """Return the top stored customers by spend in the lookback period."""
    tables = ShopTables(spark, folder)
    top_spenders_df = top_stored_spenders(
        tables.customers(), tables.orders(), period, count
    )
    return top_spenders_df.withColumnsRenamed(
        {"order_count": "recent_order_count", "total_spent": "recent_total_spent"}
    )


def top_spenders_by_region(
    spark: SparkSession, folder: str, period: Lookback = STORE_PERIOD, count: int = 10
) -> DataFrame:
    """Aggregate the store's top spenders in the lookback period by region."""
    tables = ShopTables(spark, folder)
    return spending.top_spenders_by_region(
        top_stored_spenders(tables.customers(), tables.orders(), period, count)
    )


def spending_summary(
    spark: SparkSession, folder: str, period: Lookback = STORE_PERIOD
) -> DataFrame:
    """Return a single-row summary of the lookback period: totals, top spender and top-decile revenue share."""
    tables = ShopTables(spark, folder)
    buyers_df = tables.recent_buyers(
        period, "mobile_number", "order_count", "first_order", "last_order"
    )
    return spending.spending_summary(buyers_df, tables.customers()).select(
        timestamp_ntz_lit(period.cutoff).alias("cutoff"), "*"
    )


def spending_distribution(
    spark: SparkSession, folder: str, period: Lookback = STORE_PERIOD
) -> DataFrame:
    """Return a single row with exact percentiles of buyer spend in the lookback period."""
    buyers_df = ShopTables(spark, folder).recent_buyers(period)
    return spending.spending_distribution(
        buyers_df, spending.spend_percentiles(buyers_df)
    )


def approx_spending_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Use sketches to estimate percentiles of buyer spend per month."""
    return spending.approx_monthly_percentiles(ShopTables(spark, folder).orders())


def customer_segments(
    spark: SparkSession, folder: str, period: Lookback = STORE_PERIOD
) -> DataFrame:
    """Assign each recent buyer a value segment, from ``VIP`` to ``Minimal``."""
    return _segment_buyers(ShopTables(spark, folder), period, "mobile_number")


def segment_stats(
    spark: SparkSession, folder: str, period: Lookback = STORE_PERIOD
) -> DataFrame:
    """Return the size, revenue and order statistics of each value segment."""
    return segments.segment_stats(
        _segment_buyers(
            ShopTables(spark, folder), period, "order_count", "avg_order_value"
        )
    )


def segment_by_region(
    spark: SparkSession, folder: str, period: Lookback = STORE_PERIOD
) -> DataFrame:
    """Count recent buyers by region and value segment."""
    tables = ShopTables(spark, folder)
    return segments.segment_by_region(
        with_customer(
            _segment_buyers(tables, period, "mobile_number"), tables.customers()
        )
    )


def churn_risk(
    spark: SparkSession,
    folder: str,
    as_of: datetime = STORE_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Return each buyer's churn risk based on order recency, and export high-risk buyers as CSV."""
    churn_risk_df = segments.with_churn_risk(
        stage(ShopTables(spark, folder).buyers().select(*_BUYER_COLUMNS, "last_order")),
        as_of,
    )
    write_csv(
        segments.high_risk_customers(churn_risk_df),
        output or new_folder_path(spark, "high-risk-customers"),
    )
    return churn_risk_df


def high_risk_customers(
    spark: SparkSession, folder: str, as_of: datetime = STORE_AS_OF
) -> DataFrame:
    """Return long-inactive buyers at high risk of churn, as candidates for outreach."""
    return segments.high_risk_customers(
        segments.with_churn_risk(ShopTables(spark, folder).buyers(), as_of)
    )


def churn_summary(
    spark: SparkSession, folder: str, as_of: datetime = STORE_AS_OF
) -> DataFrame:
    """Summarize buyer counts and time since the last order for each churn risk level."""
    return segments.churn_summary(
        segments.with_churn_risk(
            buyer_totals(ShopTables(spark, folder).orders()), as_of
        )
    )


def _segment_buyers(tables: ShopTables, period: Lookback, *columns: str) -> DataFrame:
    buyers_df = tables.recent_buyers(period, *columns)
    return segments.with_segment(
        buyers_df,
        spending.spend_percentiles(
            buyers_df, list(segments.SEGMENT_PERCENTILES.values())
        ),
    )
