"""High-level summaries of the data and KPIs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bround,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    size,
    struct,
    when,
)

from tillsight.functions.money import money_sum
from tillsight.functions.ratios import coalesce_zero, percent, safe_divide
from tillsight.functions.text import truncate_label
from tillsight.kpis.repeat import is_repeat
from tillsight.kpis.segments import SEGMENT_PERCENTILES
from tillsight.kpis.trends import growth_metrics
from tillsight.operators.enrichment import fill_unknown_customer_details
from tillsight.operators.summaries import (
    nest_as_struct,
    collect_sorted_list,
    combine_columns,
)

DASHBOARD_LABEL_LENGTH = 10


def entries(
    df: DataFrame,
    item_col: str,
    orders_col: str = "order_count",
    revenue: str = "total_spent",
) -> DataFrame:
    """Project KPI rows onto the common schema: ``item``, ``order_count`` and ``revenue``."""
    return df.select(item_col, orders_col, revenue).toDF(
        "item", "order_count", "revenue"
    )


def entry_totals(entries_df: DataFrame) -> DataFrame:
    """Aggregate a KPI's ``entries`` into one row with the entry count and the total and average orders and revenue."""
    entry_count = count("*")
    return entries_df.agg(
        entry_count.alias("entries"),
        coalesce_zero(F.sum("order_count")).alias("orders"),
        coalesce_zero(money_sum("revenue")).alias("revenue"),
        safe_divide(F.sum("order_count"), entry_count).alias("avg_orders_per_entry"),
        safe_divide(money_sum("revenue"), entry_count).alias("avg_revenue_per_entry"),
    )


def data_summary(customers_df: DataFrame, buyers_df: DataFrame) -> DataFrame:
    """Return one row with customer counts by region and the order count, revenue and date range."""
    region_counts_df = customers_df.groupBy("region").agg(count("*").alias("customers"))
    by_region = col("customers_by_region")
    customer_stats_df = collect_sorted_list(
        region_counts_df, "customers_by_region", "region"
    ).select(
        aggregate(
            by_region["customers"], lit(0).cast("bigint"), lambda acc, x: acc + x
        ).alias("total_customers"),
        size(by_region).cast("bigint").alias("unique_regions"),
        by_region,
    )
    order_stats_df = buyers_df.agg(
        coalesce_zero(F.sum("order_count")).alias("total_orders"),
        coalesce_zero(money_sum("total_spent")).alias("total_revenue"),
        safe_divide(money_sum("total_spent"), F.sum("order_count")).alias(
            "avg_order_value"
        ),
        count("*").alias("ordering_mobiles"),
        F.min("first_order").alias("earliest_order"),
        F.max("last_order").alias("latest_order"),
    )
    return combine_columns(customer_stats_df, order_stats_df)


def key_insights(
    customers_df: DataFrame,
    buyers_df: DataFrame,
    monthly_df: DataFrame,
    recent_buyers_df: DataFrame,
    percentiles: dict[int, float],
) -> DataFrame:
    """Return one row summarizing retention, growth, the top region and VIPs among recent buyers."""
    vip_threshold = percentiles.get(SEGMENT_PERCENTILES["VIP"], 0.0)
    metrics_df = combine_columns(
        _headline_metrics(buyers_df),
        _month_count(monthly_df),
        growth_metrics(monthly_df)
        .filter(col("measure") == "revenue")
        .select("direction"),
        customers_df.agg(count("*").alias("customers")),
        recent_buyers_df.agg(
            count_if(col("total_spent") >= vip_threshold).alias("vip_customers")
        ),
    )
    return metrics_df.select(
        "repeat_customers",
        bround(percent(col("repeat_customers"), col("customers")), 2).alias(
            "retention_rate"
        ),
        "months_analyzed",
        coalesce("direction", lit("unknown")).alias("growth_trend"),
        col("regions_analyzed").alias("regions_covered"),
        coalesce("top_region", lit("N/A")).alias("top_region"),
        lit(vip_threshold).alias("vip_threshold"),
        "vip_customers",
    )


def dashboard_metrics(
    top_spenders_df: DataFrame, buyers_df: DataFrame, monthly_df: DataFrame
) -> DataFrame:
    """Return top spenders with truncated display names, adding the overall headline metrics to each row."""
    metrics = nest_as_struct(
        combine_columns(_headline_metrics(buyers_df), _month_count(monthly_df)), "facts"
    ).scalar()
    metric_names = (
        "repeat_customers",
        "repeat_revenue",
        "months_analyzed",
        "regions_analyzed",
        "top_region",
    )
    return (
        fill_unknown_customer_details(top_spenders_df)
        .withColumn("facts", metrics)
        .select(
            "spend_rank",
            truncate_label(col("customer_name"), DASHBOARD_LABEL_LENGTH).alias(
                "display_name"
            ),
            "total_spent",
            *[f"facts.{name}" for name in metric_names],
        )
    )


def _headline_metrics(buyers_df: DataFrame) -> DataFrame:
    """Compute repeat customer metrics and the top region by revenue in a single pass over the buyers."""
    total_spent = col("total_spent")
    regions_df = (
        fill_unknown_customer_details(buyers_df)
        .groupBy("region")
        .agg(
            money_sum(total_spent).alias("revenue"),
            count_if(is_repeat()).alias("repeat_customers"),
            money_sum(when(is_repeat(), total_spent)).alias("repeat_revenue"),
        )
    )
    return regions_df.agg(
        coalesce_zero(F.sum("repeat_customers")).alias("repeat_customers"),
        coalesce_zero(money_sum("repeat_revenue")).alias("repeat_revenue"),
        count("*").cast("int").alias("regions_analyzed"),
        min_by("region", struct(-col("revenue"), "region")).alias("top_region"),
    )


def _month_count(monthly_df: DataFrame) -> DataFrame:
    return monthly_df.agg(count("*").cast("int").alias("months_analyzed"))
