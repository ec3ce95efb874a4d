"""Order metrics per buyer. A buyer is a mobile number with orders, with or without a customer record."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    covar_pop,
    greatest,
    lit,
    sqrt,
    stddev_samp,
    struct,
    when,
)

from tillsight.functions.money import money_sum
from tillsight.functions.ratios import coalesce_zero, safe_divide
from tillsight.functions.times import elapsed_days, month_start
from tillsight.operators.ordering import with_running_totals


def buyer_totals(orders_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate order metrics and any ``extra_aggs`` by mobile number.

    Spark prunes aggregates that are not used downstream.
    """
    return orders_df.groupBy("mobile_number").agg(*order_figures(), *extra_aggs)


def buyer_totals_with_months(orders_df: DataFrame) -> DataFrame:
    """Return ``buyer_totals`` plus a ``months`` array with the same metrics for each month the buyer ordered in."""
    month = month_start(col("order_date_time")).alias("month")
    monthly_df = orders_df.groupBy("mobile_number", month).agg(*order_figures())
    monthly_metrics = collect_list(struct(*monthly_df.columns[1:])).alias("months")
    return monthly_df.groupBy("mobile_number").agg(*combined_figures(), monthly_metrics)


@cache
def order_figures() -> tuple[Column, ...]:
    """Return the aggregate expressions that summarize a group of orders."""
    total_spent = money_sum("total_amount")
    return (
        F.count("*").alias("order_count"),
        total_spent.alias("total_spent"),
        (total_spent / F.count("*")).alias("avg_order_value"),
        coalesce_zero(stddev_samp("total_amount")).alias("spending_std"),
        F.min("total_amount").alias("min_order_value"),
        F.max("total_amount").alias("max_order_value"),
        F.sum("sku_count").alias("total_items"),
        F.min("order_date_time").alias("first_order"),
        F.max("order_date_time").alias("last_order"),
    )


@cache
def combined_figures() -> tuple[Column, ...]:
    """Return the expressions that merge partial ``order_figures`` aggregates."""
    total_spent = money_sum("total_spent")
    return (
        F.sum("order_count").alias("order_count"),
        total_spent.alias("total_spent"),
        (total_spent / F.sum("order_count")).alias("avg_order_value"),
        _pooled_order_std().alias("spending_std"),
        F.min("min_order_value").alias("min_order_value"),
        F.max("max_order_value").alias("max_order_value"),
        F.sum("total_items").alias("total_items"),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
    )


def customer_trajectory(orders_df: DataFrame) -> DataFrame:
    """Return each order with the buyer's cumulative spend and the whole days since their first order."""
    history_df = orders_df.select(
        "order_id",
        "mobile_number",
        "order_date_time",
        col("total_amount").alias("order_amount"),
    )
    return with_running_totals(
        history_df,
        "mobile_number",
        "order_date_time",
        "order_id",
        running_total="order_amount",
    ).select(
        *history_df.columns,
        col("running_total").alias("cumulative_spending"),
        elapsed_days(col("started_at"), col("order_date_time")).alias(
            "days_since_first_order"
        ),
    )


def trajectory_summary(orders_df: DataFrame) -> DataFrame:
    """Return each buyer's totals, lifetime and spending trend (whether the last order exceeds the first)."""
    order_struct = struct("order_date_time", "order_id", "total_amount")
    is_increasing = (
        F.max(order_struct)["total_amount"] > F.min(order_struct)["total_amount"]
    )
    return buyer_totals(orders_df, is_increasing.alias("has_risen")).select(
        "mobile_number",
        col("order_count").alias("total_orders"),
        "total_spent",
        "avg_order_value",
        elapsed_days(col("first_order"), col("last_order")).alias("lifetime_days"),
        when(col("has_risen"), "increasing")
        .otherwise("stable")
        .alias("spending_trend"),
    )


def _pooled_order_std() -> Column:
    """Compute the sample standard deviation of order amounts from partial aggregates.

    The total sum of squares decomposes into within-group and between-group terms. The between-group
    term is expressed using covariances to avoid the catastrophic cancellation caused by subtracting
    two large sums of squares.
    """
    count = col("order_count")
    spend = col("total_spent")
    mean = col("avg_order_value")
    ss_within = F.sum(col("spending_std") ** 2 * (count - 1))
    ss_between = F.count("*") * (
        covar_pop(spend, mean) - F.sum(spend) / F.sum(count) * covar_pop(count, mean)
    )
    return sqrt(
        safe_divide(ss_within + greatest(ss_between, lit(0.0)), F.sum(count) - 1)
    )
