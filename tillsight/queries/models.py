"""Clustering, prediction and forecasting models trained on the stored orders.

The default cutoffs are a full horizon before the last stored order, so that the results can be backtested
against actuals.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillsight.models.clusters import cluster_buyers
from tillsight.models.forecast import forecast_revenue
from tillsight.models.prediction import predict_churn, predict_spend
from tillsight.queries.inputs import STORE_AS_OF, ShopTables

CHURN_CUTOFF = datetime(2025, 2, 15)
VALUE_CUTOFF = datetime(2025, 1, 1)
FORECAST_START = date(2025, 1, 1)


def customer_clusters(
    spark: SparkSession, folder: str, as_of: datetime = STORE_AS_OF, count: int = 5
) -> DataFrame:
    """Cluster buyers by recency, frequency and spend (RFM)."""
    return cluster_buyers(ShopTables(spark, folder).orders(), as_of, count)


def churn_prediction(
    spark: SparkSession,
    folder: str,
    as_of: datetime = CHURN_CUTOFF,
    past_horizons: int | None = None,
) -> DataFrame:
    """Predict each buyer's probability of placing no order in the next 45 days."""
    return predict_churn(
        ShopTables(spark, folder).orders(), as_of, past_horizons=past_horizons
    )


def customer_value_prediction(
    spark: SparkSession,
    folder: str,
    as_of: datetime = VALUE_CUTOFF,
    orders_of_a_regular: int = 30,
) -> DataFrame:
    """Predict each buyer's spend in the next 90 days."""
    return predict_spend(
        ShopTables(spark, folder).orders(),
        as_of,
        orders_of_a_regular=orders_of_a_regular,
    )


def revenue_forecast(
    spark: SparkSession,
    folder: str,
    as_of: date = FORECAST_START,
    count: int = 3,
    half_life_months: float = 12.0,
) -> DataFrame:
    """Forecast each region's revenue for the next ``count`` months."""
    tables = ShopTables(spark, folder)
    return forecast_revenue(
        tables.orders(), tables.customers(), as_of, count, half_life_months
    )
