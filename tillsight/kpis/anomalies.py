"""Detect anomalies in daily regional revenue against a rolling baseline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lag,
    lead,
    sequence,
    stddev_samp,
    try_divide,
    when,
)

from tillsight.functions.money import money_sum
from tillsight.operators.enrichment import fill_unknown_customer_details, with_customer


def revenue_anomalies(
    orders_df: DataFrame,
    customers_df: DataFrame,
    baseline_days: int = 28,
    threshold: float = 3.0,
) -> DataFrame:
    """Compute revenue z-scores and flag anomalies for each region and date with a full baseline window.

    Dates without orders are zero-filled up to the latest order date across all regions. A zero-variance baseline
    yields a null z-score and no anomaly. Window functions run on one pre-aggregated row per region and date.
    """
    if baseline_days < 2:
        raise ValueError(f"A baseline needs at least two days, not {baseline_days}.")
    revenue = col("revenue")
    baseline_window = (
        Window.partitionBy("region")
        .orderBy("order_date")
        .rowsBetween(-baseline_days, -1)
    )
    has_variance = F.max(revenue).over(baseline_window) > F.min(revenue).over(
        baseline_window
    )
    z_score = try_divide(revenue - col("baseline_mean"), "baseline_std")
    return (
        _fill_missing_dates(_aggregate_daily_revenue(orders_df, customers_df))
        .withColumns(
            {
                "days_before": count("*").over(baseline_window),
                "baseline_mean": avg(revenue).over(baseline_window),
                "baseline_std": when(
                    has_variance, stddev_samp(revenue).over(baseline_window)
                ).otherwise(0.0),
            }
        )
        .filter(col("days_before") == baseline_days)
        .drop("days_before")
        .withColumns(
            {
                "z_score": z_score,
                "is_anomaly": (F.abs(z_score) > threshold).eqNullSafe(True),
            }
        )
    )


def _aggregate_daily_revenue(
    orders_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    date = col("order_date_time").cast("date").alias("order_date")
    per_buyer_df = orders_df.groupBy("mobile_number", date).agg(
        money_sum("total_amount").alias("revenue")
    )
    enriched_df = fill_unknown_customer_details(
        with_customer(per_buyer_df, customers_df)
    )
    return enriched_df.groupBy("region", "order_date").agg(
        money_sum("revenue").alias("revenue")
    )


def _fill_missing_dates(daily_df: DataFrame) -> DataFrame:
    """Add zero-revenue rows for missing dates so that every region covers the global date range."""
    date = col("order_date")
    global_window = Window.partitionBy()
    region_window = Window.partitionBy("region").orderBy(date)
    date_bounds = {
        "first": when(
            lag(date).over(region_window).isNull(), F.min(date).over(global_window)
        ).otherwise(date),
        "last": coalesce(
            date_sub(lead(date).over(region_window), 1), F.max(date).over(global_window)
        ),
    }
    filled_df = daily_df.withColumns(date_bounds).withColumn(
        "date", explode(sequence("first", "last"))
    )
    revenue = when(col("date") == date, col("revenue")).otherwise(0.0)
    return filled_df.select(
        "region", col("date").alias("order_date"), revenue.alias("revenue")
    )
