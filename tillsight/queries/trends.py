"""Queries for monthly and quarterly order and revenue trends."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.kpis import trends
from tillsight.queries.inputs import ShopTables


def monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the order feed by month, with month-over-month growth."""
    return trends.monthly_trends(ShopTables(spark, folder).feed_orders())


def monthly_trends_table(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the store's orders, revenue and buyers by month."""
    return trends.named_months(_stored_months(spark, folder))


def trend_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the store's best and worst months, along with the monthly averages."""
    return trends.trend_summary(_stored_months(spark, folder))


def growth_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the store's monthly growth metrics: average, latest and overall growth, volatility and direction."""
    return trends.growth_metrics(_stored_months(spark, folder))


def quarterly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the store's orders, revenue and buyers by quarter."""
    return trends.quarterly_trends(ShopTables(spark, folder).orders())


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return retention and spend over time for each monthly cohort of first-time buyers."""
    return trends.cohort_retention(ShopTables(spark, folder).orders())


def _stored_months(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_trends(ShopTables(spark, folder).orders())
