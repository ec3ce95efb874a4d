"""Customer value segmentation by spend, and churn risk by time since the last order."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from tillsight.functions.money import money_sum
from tillsight.functions.ratios import label_by_threshold, share_pct
from tillsight.functions.times import elapsed_days, timestamp_ntz_lit
from tillsight.operators.enrichment import fill_unknown_customer_details

# Minimum spend percentile for each value segment.
SEGMENT_PERCENTILES = {"VIP": 80, "High Value": 60, "Medium Value": 40, "Low Value": 20}
LOWEST_SEGMENT = "Minimal"

# Minimum days since the last order for each churn risk level.
HIGH_RISK = "High Risk"
RISK_DAYS = {HIGH_RISK: 45, "Medium Risk": 30}
LOWEST_RISK = "Low Risk"


def with_segment(buyers: DataFrame, spend_by_percentile: dict[int, float]) -> DataFrame:
    """Add each buyer's ``segment``, using ``spend_percentiles`` computed over the same buyers."""
    thresholds = {
        segment: spend_by_percentile.get(level, 0.0)
        for segment, level in SEGMENT_PERCENTILES.items()
    }
    return buyers.withColumn(
        "segment", label_by_threshold(col("total_spent"), thresholds, LOWEST_SEGMENT)
    )


def segment_stats(segmented_buyers: DataFrame) -> DataFrame:
    """Aggregate size, revenue and order metrics by segment. The average order value weights each buyer equally."""
    segments = segmented_buyers.groupBy("segment").agg(
        count("*").alias("customer_count"),
        money_sum("total_spent").alias("total_revenue"),
        avg("total_spent").alias("avg_revenue_per_customer"),
        avg("order_count").alias("avg_orders_per_customer"),
        avg("avg_order_value").alias("avg_order_value"),
    )
    return segments.withColumns(
        {
            "customer_share_pct": share_pct("customer_count"),
            "revenue_share_pct": share_pct("total_revenue"),
        }
    )


def segment_by_region(segmented_buyers: DataFrame) -> DataFrame:
    """Count buyers by region and segment."""
    return (
        fill_unknown_customer_details(segmented_buyers)
        .groupBy("region", "segment")
        .agg(count("*").alias("customer_count"))
    )


def with_churn_risk(buyers: DataFrame, as_of: datetime) -> DataFrame:
    """Add ``days_since_last_order``, in whole days, and the corresponding ``risk_level``."""
    days_inactive = elapsed_days(col("last_order"), timestamp_ntz_lit(as_of))
    return buyers.withColumns(
        {
            "days_since_last_order": days_inactive,
            "risk_level": label_by_threshold(days_inactive, RISK_DAYS, LOWEST_RISK),
        }
    )


def high_risk_customers(buyers_with_risk: DataFrame) -> DataFrame:
    """Return an outreach list of high-risk buyers with their name, mobile number, days inactive and region."""
    high_risk_buyers = buyers_with_risk.filter(col("risk_level") == HIGH_RISK)
    return high_risk_buyers.select(
        "customer_name", "mobile_number", "days_since_last_order", "region"
    )


def churn_summary(buyers_with_risk: DataFrame) -> DataFrame:
    """Compute the buyer count and average days since the last order for each risk level."""
    return buyers_with_risk.groupBy("risk_level").agg(
        count("*").alias("customer_count"),
        avg("days_since_last_order").alias("avg_days_inactive"),
    )
