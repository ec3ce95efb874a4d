"""Product metrics: revenue by category and market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillsight.functions.fields import sku_category
from tillsight.functions.money import money_sum
from tillsight.functions.times import month_label, month_start
from tillsight.operators.cooccurrence import frequent_pairs
from tillsight.operators.enrichment import fill_unknown_customer_details, with_customer
from tillsight.runtime.workspace import stage

OTHER_CATEGORY = "Other"


def category_revenue(orders_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Aggregate orders, items, revenue and distinct buyers by month, region and product category."""
    category = coalesce(sku_category(col("sku_id")), lit(OTHER_CATEGORY)).alias(
        "sku_category"
    )
    per_buyer_df = orders_df.groupBy(
        "mobile_number", month_start(col("order_date_time")).alias("month"), category
    ).agg(
        count("*").alias("orders"),
        F.sum("sku_count").alias("items"),
        money_sum("total_amount").alias("revenue"),
    )
    return (
        fill_unknown_customer_details(with_customer(per_buyer_df, customers_df))
        .groupBy(col("month").alias("order_month"), "region", "sku_category")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("items").alias("total_items"),
            money_sum("revenue").alias("total_revenue"),
            count("*").alias("unique_customers"),
        )
        .withColumn("order_month", month_label(col("order_month")))
    )


def product_affinity(order_lines_df: DataFrame, min_orders: int = 2) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with confidence and lift.

    A lift above 1 means the products are bought together more often than expected by chance.
    """
    basket_items_df = stage(
        order_lines_df.select(
            col("order_id").alias("basket"), col("sku_id").alias("item")
        ).distinct()
    )
    confidence_a_to_b = col("together") / col("baskets_a")
    return frequent_pairs(basket_items_df, min_orders).select(
        col("item_a").alias("sku_a"),
        col("item_b").alias("sku_b"),
        col("together").alias("pair_orders"),
        col("baskets_a").alias("orders_a"),
        col("baskets_b").alias("orders_b"),
        confidence_a_to_b.alias("confidence_a_to_b"),
        (col("together") / col("baskets_b")).alias("confidence_b_to_a"),
        (confidence_a_to_b * col("all_baskets") / col("baskets_b")).alias("lift"),
    )
