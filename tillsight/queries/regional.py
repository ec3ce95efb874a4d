"""Regional revenue queries."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.kpis import anomalies, regional
from tillsight.kpis.buyers import buyer_totals
from tillsight.operators.enrichment import with_customer
from tillsight.queries.inputs import ShopTables


def regional_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per region from the feed, with order value statistics and each region's share of the totals."""
    tables = ShopTables(spark, folder)
    return regional.regional_revenue(
        with_customer(buyer_totals(tables.feed_orders()), tables.feed_customers())
    )


def regional_revenue_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per region for stored customers, flagging the top and bottom regions."""
    return regional.regional_standings(
        regional.regional_revenue(ShopTables(spark, folder).known_buyers())
    )


def top_regions(spark: SparkSession, folder: str, count: int = 3) -> DataFrame:
    """Return the store's top regions by revenue, orders, buyers and average order value."""
    return regional.top_regions(
        regional.regional_revenue(ShopTables(spark, folder).buyers()), count
    )


def regional_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single-row summary of the store's revenue concentration across regions."""
    return regional.regional_metrics(
        regional.regional_revenue(ShopTables(spark, folder).buyers())
    )


def seasonal_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each region's peak month of the year."""
    tables = ShopTables(spark, folder)
    return regional.seasonal_peaks(
        regional.regional_months(tables.orders(), tables.customers())
    )


def compare_regions(
    spark: SparkSession, folder: str, first: str = "North", second: str = "South"
) -> DataFrame:
    """Compare two regions by revenue, orders and buyers."""
    return regional.compare_regions(
        regional.regional_revenue(ShopTables(spark, folder).known_buyers()),
        first,
        second,
    )


def approx_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Use sketches to estimate distinct buyer counts by region and month, including totals."""
    tables = ShopTables(spark, folder)
    return regional.approx_unique_customers(tables.orders(), tables.customers())


def revenue_anomalies(
    spark: SparkSession, folder: str, days: int = 28, threshold: float = 3.0
) -> DataFrame:
    """Compare each region's daily revenue with a trailing window (28 days by default) and flag anomalies."""
    tables = ShopTables(spark, folder)
    return anomalies.revenue_anomalies(
        tables.orders(), tables.customers(), days, threshold
    )
