"""Removes orders that have passed the retention period from the store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tillsight.functions.money import money_sum
from tillsight.functions.ratios import coalesce_zero
from tillsight.functions.times import format_month_label
from tillsight.operators.periods import Lookback
from tillsight.sources.store import Store


def purge_orders(store: Store, retention: Lookback) -> DataFrame:
    """Delete orders before the cutoff and return the deleted count and retained totals per month.

    Only the cutoff month's partition is rewritten: earlier partitions are dropped and later ones are
    untouched. Customers are retained. ``versioned.find_unreferenced_folders`` lists the folders no longer in use.
    """
    table = store.require("orders").orders
    original_orders = table.read()
    affected_partitions = {
        month
        for month in table.partitions
        if month <= format_month_label(retention.cutoff)
    }
    if (
        not table.read(affected_partitions)
        .filter(~retention.in_rolling(col("order_date_time")))
        .isEmpty()
    ):
        table.replace(
            retention.select(table.read(affected_partitions)), affected_partitions
        )
    aggregates = count("*").alias("kept"), money_sum("total_amount").alias("revenue")
    retained_totals = table.read().groupBy("order_month").agg(*aggregates)
    return (
        original_orders.groupBy("order_month")
        .count()
        .join(retained_totals, "order_month", "left")
        .select(
            "order_month",
            (col("count") - coalesce_zero(col("kept"))).alias("deleted_orders"),
            coalesce_zero(col("kept")).alias("kept_orders"),
            coalesce_zero(col("revenue")).alias("kept_revenue"),
        )
    )
