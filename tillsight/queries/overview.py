"""High-level summaries of the data and the KPIs."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.kpis import overview, segments, spending
from tillsight.kpis.buyers import buyer_totals
from tillsight.kpis.trends import monthly_trends
from tillsight.operators.enrichment import enrich_top_list
from tillsight.operators.periods import Lookback
from tillsight.queries.inputs import STORE_PERIOD, ShopTables
from tillsight.runtime.workspace import new_folder_path, stage_summary
from tillsight.sources.exports import write_json


def database_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the store in one row: customers by region, orders, revenue and dates."""
    tables = ShopTables(spark, folder)
    return overview.data_summary(tables.customers(), buyer_totals(tables.orders()))


def feed_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the feeds' valid records in one row: customers by region, orders, revenue and dates."""
    feeds = ShopTables(spark, folder).feeds()
    return overview.data_summary(feeds.customers, buyer_totals(feeds.orders))


def key_insights(
    spark: SparkSession,
    folder: str,
    period: Lookback = STORE_PERIOD,
    output: str | None = None,
) -> DataFrame:
    """Return a single-row executive summary of retention, growth, the top region and VIPs, and export it as JSON."""
    tables = ShopTables(spark, folder)
    recent_buyers = tables.recent_buyers(period)
    spend_percentiles = spending.spend_percentiles(
        recent_buyers, [segments.SEGMENT_PERCENTILES["VIP"]]
    )
    trends = monthly_trends(tables.orders())
    insights = stage_summary(
        overview.key_insights(
            tables.customers(),
            tables.buyers(),
            trends,
            recent_buyers,
            spend_percentiles,
        )
    )
    write_json(insights, output or new_folder_path(spark, "key-insights"))
    return insights


def dashboard_metrics(
    spark: SparkSession, folder: str, period: Lookback = STORE_PERIOD, count: int = 5
) -> DataFrame:
    """Return the dashboard data: the period's top spenders and the store's headline metrics."""
    tables = ShopTables(spark, folder)
    buyer_spend = buyer_totals(period.select(tables.orders())).select(
        "mobile_number", "total_spent"
    )
    top_spenders = enrich_top_list(
        spending.top_spenders(buyer_spend, count), tables.customers()
    )
    return overview.dashboard_metrics(
        top_spenders, tables.buyers(), monthly_trends(tables.orders())
    )
