"""Regional revenue KPIs. Orders with no matching customer are assigned to the ``Unknown`` region.

``buyers`` is ``buyer_totals`` joined with the customers; ``regions`` is the result of ``regional_revenue``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    log,
    row_number,
    stddev_samp,
    when,
)

from tillsight.functions import times
from tillsight.functions.money import money_sum
from tillsight.functions.ratios import growth_pct, share_pct
from tillsight.kpis.buyers import combined_figures
from tillsight.operators.enrichment import fill_unknown_customer_details, with_customer

ALL = "ALL"
# 2 ** 14 registers give a standard error of about 0.8% in a 16 KB sketch.
_SKETCH_BITS = 14


def regional_revenue(buyers: DataFrame) -> DataFrame:
    """Compute totals, order value statistics and percentage shares for each region with orders."""
    totals = (
        fill_unknown_customer_details(buyers)
        .groupBy("region")
        .agg(*combined_figures(), count("*").alias("unique_customers"))
    )
    regions = totals.select(
        "region",
        col("order_count").alias("total_orders"),
        col("total_spent").alias("total_revenue"),
        "avg_order_value",
        col("spending_std").alias("revenue_std"),
        "min_order_value",
        "max_order_value",
        "unique_customers",
        col("total_items").alias("total_items_sold"),
        (col("total_spent") / col("unique_customers")).alias("revenue_per_customer"),
    )
    return regions.withColumns(
        {
            "revenue_share_pct": share_pct("total_revenue"),
            "order_share_pct": share_pct("total_orders"),
            "customer_share_pct": share_pct("unique_customers"),
        }
    )


def regional_standings(regions: DataFrame) -> DataFrame:
    """Return key metrics per region, flagging the top and bottom regions by revenue."""
    revenue = col("total_revenue")

    def is_first_by(sort_order: Column) -> Column:
        return row_number().over(Window.orderBy(sort_order, "region")) == 1

    return regions.select(
        "region",
        col("unique_customers").alias("customer_count"),
        col("total_orders").alias("order_count"),
        revenue,
        "avg_order_value",
        col("revenue_share_pct").alias("revenue_percentage"),
        is_first_by(revenue.desc()).alias("is_top"),
        is_first_by(revenue.asc()).alias("is_bottom"),
        avg(revenue).over(Window.partitionBy()).alias("avg_revenue_per_region"),
    )


def top_regions(regions: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top regions for each of four metrics. Ties are broken by higher revenue, then by name."""
    metrics = {
        "revenue": "total_revenue",
        "orders": "total_orders",
        "customers": "unique_customers",
        "avg_order_value": "avg_order_value",
    }
    metric_columns = [
        col(column).cast("double").alias(metric) for metric, column in metrics.items()
    ]
    rank_window = Window.partitionBy("metric").orderBy(
        desc("metric_value"), desc("total_revenue"), "region"
    )
    return (
        regions.select("region", "total_revenue", *metric_columns)
        .unpivot(["region", "total_revenue"], list(metrics), "metric", "metric_value")
        .select(
            "metric",
            row_number().over(rank_window).alias("region_rank"),
            "region",
            "metric_value",
        )
        .filter(col("region_rank") <= limit)
    )


def regional_metrics(regions: DataFrame) -> DataFrame:
    """Summarise revenue concentration in one row, including the Gini coefficient, normalised entropy and range."""
    revenue = col("total_revenue")
    share = col("revenue_share_pct") / 100
    region_count = count("*")
    indices_defined = (region_count > 1) & (F.sum(revenue) > 0)
    gini = (
        2 * F.sum(col("place") * revenue) / (region_count * F.sum(revenue))
        - (region_count + 1) / region_count
    )
    entropy = F.sum(when(share > 0, -share * log(share)))
    return (
        regions.withColumn("place", row_number().over(Window.orderBy(revenue)))
        .agg(
            region_count.cast("int").alias("total_regions"),
            when(indices_defined, gini).otherwise(0.0).alias("concentration_index"),
            when(indices_defined, entropy / log(region_count))
            .otherwise(0.0)
            .alias("diversity_index"),
            F.max(revenue).alias("max_revenue"),
            F.min(revenue).alias("min_revenue"),
            avg(revenue).alias("avg_revenue"),
            stddev_samp(revenue).alias("revenue_std"),
            when(F.min(revenue) > 0, F.max(revenue) / F.min(revenue)).alias(
                "gap_ratio"
            ),
            avg("unique_customers").alias("avg_customers"),
            avg("total_orders").alias("avg_orders"),
        )
        .filter(col("total_regions") > 0)
    )


def compare_regions(
    regions: DataFrame, first_region: str, second_region: str
) -> DataFrame:
    """Return two regions' metrics and their differences (first minus second); empty if either has no orders."""
    metrics = {
        "revenue": "total_revenue",
        "orders": "total_orders",
        "customers": "unique_customers",
    }
    comparison = regions.agg(
        *[
            F.max(when(col("region") == region, col(column))).alias(
                f"{metric}_{suffix}"
            )
            for metric, column in metrics.items()
            for suffix, region in enumerate((first_region, second_region), 1)
        ]
    )
    return comparison.dropna().select(
        lit(first_region).alias("region_1"),
        lit(second_region).alias("region_2"),
        "revenue_1",
        "revenue_2",
        (col("revenue_1") - col("revenue_2")).alias("revenue_difference"),
        growth_pct(col("revenue_2"), col("revenue_1")).alias("revenue_difference_pct"),
        "orders_1",
        "orders_2",
        (col("orders_1") - col("orders_2")).alias("order_difference"),
        "customers_1",
        "customers_2",
        (col("customers_1") - col("customers_2")).alias("customer_difference"),
    )


def regional_months(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate ``revenue`` and ``orders`` by region and ``month`` (the first day of the month)."""
    buyer_months = orders.groupBy(
        "mobile_number", times.month_start(col("order_date_time")).alias("month")
    ).agg(money_sum("total_amount").alias("revenue"), count("*").alias("orders"))
    return (
        fill_unknown_customer_details(with_customer(buyer_months, customers))
        .groupBy("region", "month")
        .agg(money_sum("revenue").alias("revenue"), F.sum("orders").alias("orders"))
    )


def seasonal_peaks(region_months: DataFrame) -> DataFrame:
    """Return each region's top calendar month by revenue summed across years. Ties are broken by month name."""
    month_totals = region_months.groupBy(
        "region", times.month_name(col("month")).alias("peak_month")
    ).agg(
        money_sum("revenue").alias("peak_revenue"), F.sum("orders").alias("peak_orders")
    )
    revenue_rank = row_number().over(
        Window.partitionBy("region").orderBy(desc("peak_revenue"), "peak_month")
    )
    return (
        month_totals.withColumn("place", revenue_rank)
        .filter(col("place") == 1)
        .drop("place")
    )


def approx_unique_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate distinct mobile numbers per region and month, labelling totals with ``ALL``.

    Orders are pre-aggregated by mobile number and month before the customer join. One HyperLogLog sketch is built
    per region and month, and totals are computed by merging those sketches.
    """
    buyer_months = orders.groupBy(
        "mobile_number", times.month_start(col("order_date_time")).alias("month")
    ).count()
    sketches = (
        fill_unknown_customer_details(with_customer(buyer_months, customers))
        .groupBy("region", "month")
        .agg(
            F.sum("count").alias("orders"),
            hll_sketch_agg("mobile_number", _SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        sketches.withColumn("period", times.month_label(col("month")))
        .cube("region", "period")
        .agg(
            F.sum("orders").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_customers"),
        )
        .fillna(ALL, ["region", "period"])
    )
