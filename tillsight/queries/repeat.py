"""Repeat customer queries."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.kpis import repeat
from tillsight.kpis.buyers import buyer_totals
from tillsight.operators.enrichment import enrich_top_list, with_customer
from tillsight.queries.inputs import ShopTables


def repeat_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return buyers with more than one order record in the feed, ranked by spend."""
    tables = ShopTables(spark, folder)
    return repeat.repeat_customers_by_spend(
        with_customer(buyer_totals(tables.feed_orders()), tables.feed_customers())
    )


def repeat_customers_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored customers with more than one order, ranked by order count."""
    return repeat.repeat_customers_by_orders(ShopTables(spark, folder).known_buyers())


def repeat_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single row with the store's repeat rate and repeat customer totals."""
    tables = ShopTables(spark, folder)
    return repeat.repeat_summary(tables.buyers(), tables.customers())


def repeat_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate stored repeat customers and their order totals by region."""
    return repeat.repeat_by_region(ShopTables(spark, folder).known_buyers())


def top_repeat_spenders(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the top repeat buyers by lifetime spend."""
    tables = ShopTables(spark, folder)
    top_spenders_df = enrich_top_list(
        repeat.top_repeat_spenders(buyer_totals(tables.orders()), count),
        tables.customers(),
    )
    return top_spenders_df.select(
        "spend_rank",
        "mobile_number",
        "customer_name",
        "region",
        "order_count",
        "total_spent",
    )


def order_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of repeat buyers by order count."""
    return repeat.order_count_histogram(
        buyer_totals(ShopTables(spark, folder).orders())
    )


def spend_vs_orders_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear regression of spend on order count for repeat buyers."""
    return repeat.spend_vs_orders_fit(buyer_totals(ShopTables(spark, folder).orders()))
