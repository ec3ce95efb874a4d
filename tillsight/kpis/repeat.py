"""Repeat customer KPIs, covering buyers with more than one order.

``buyers`` comes from ``buyer_totals``, joined with the customers when the result needs customer details.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    bround,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    when,
)

from tillsight.functions.money import money_sum
from tillsight.functions.ratios import coalesce_zero, percent, safe_divide, share_pct
from tillsight.operators.ordering import rank_top_n, with_global_row_number
from tillsight.operators.summaries import combine_columns
from tillsight.schemas import CUSTOMER_FIELDS

MIN_HISTOGRAM_BINS = 3


def is_repeat() -> Column:
    """Return a predicate matching buyers with more than one order."""
    return col("order_count") > 1


def repeat_customers_by_spend(buyers: DataFrame) -> DataFrame:
    """Rank all repeat buyers by total spend, with ``spend_rank`` 1 for the highest."""
    customer_columns = ("mobile_number", "customer_id", "customer_name", "region")
    repeat_buyers = buyers.filter(is_repeat()).select(
        *customer_columns, "order_count", "total_spent", "avg_order_value"
    )
    return with_global_row_number(repeat_buyers, _spend_sort_order(), "spend_rank")


def repeat_customers_by_orders(buyers: DataFrame) -> DataFrame:
    """Rank all repeat buyers by order count, with ``order_rank`` 1 for the highest."""
    repeat_buyers = buyers.filter(is_repeat()).select(
        *CUSTOMER_FIELDS, "order_count", "total_spent"
    )
    return with_global_row_number(
        repeat_buyers, [desc("order_count"), "mobile_number"], "order_rank"
    )


def top_repeat_spenders(buyers: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top repeat buyers by total spend."""
    repeat_buyers = buyers.filter(is_repeat()).select(
        "mobile_number", "order_count", "total_spent"
    )
    return rank_top_n(repeat_buyers, _spend_sort_order(), limit, "spend_rank")


def repeat_summary(
    buyers: DataFrame, customers: DataFrame, known_only: bool = True
) -> DataFrame:
    """Summarise the repeat rate and repeat customers' orders and revenue in one row.

    With ``known_only``, buyers with no matching customer are not counted as repeat customers. The overall
    per-customer averages always include all orders.
    """
    repeat_condition = (
        is_repeat() & col("customer_id").isNotNull() if known_only else is_repeat()
    )
    totals = buyers.agg(
        count_if(repeat_condition).alias("repeat_customers"),
        coalesce_zero(F.sum(when(repeat_condition, col("order_count")))).alias(
            "repeat_orders"
        ),
        coalesce_zero(money_sum(when(repeat_condition, col("total_spent")))).alias(
            "repeat_revenue"
        ),
        coalesce_zero(F.sum("order_count")).alias("orders"),
        coalesce_zero(money_sum("total_spent")).alias("revenue"),
    )
    customer_count = col("total_customers")
    repeat_count = col("repeat_customers")
    return combine_columns(
        customers.agg(count("*").alias("total_customers")), totals
    ).select(
        customer_count,
        repeat_count,
        (customer_count - repeat_count).alias("single_order_customers"),
        bround(percent(repeat_count, customer_count), 2).alias("repeat_rate"),
        "repeat_orders",
        "repeat_revenue",
        safe_divide(col("repeat_orders"), repeat_count).alias("avg_orders_per_repeat"),
        safe_divide(col("repeat_revenue"), repeat_count).alias(
            "avg_revenue_per_repeat"
        ),
        safe_divide(col("orders"), customer_count).alias("avg_orders_per_customer"),
        safe_divide(col("revenue"), customer_count).alias("avg_revenue_per_customer"),
    )


def repeat_by_region(buyers: DataFrame) -> DataFrame:
    """Aggregate repeat buyer metrics by region. The average order value weights each buyer equally."""
    regions = (
        buyers.filter(is_repeat())
        .groupBy("region")
        .agg(
            count("*").alias("repeat_customers"),
            F.sum("order_count").alias("total_orders"),
            money_sum("total_spent").alias("total_revenue"),
            avg("avg_order_value").alias("avg_order_value"),
        )
    )
    return regions.withColumn("customer_share_pct", share_pct("repeat_customers"))


def order_count_histogram(buyers: DataFrame) -> DataFrame:
    """Build an equal-width histogram of repeat buyers' order counts, including empty bins.

    There are as many bins as distinct counts, but at least ``MIN_HISTOGRAM_BINS``. Each bin includes its lower
    edge, and the last also includes its upper edge. Cardinality stays low because ``k`` distinct counts require
    at least ``k * k / 2`` orders.
    """
    min_count = col("low")
    max_count = col("high")
    num_bins = col("bins")
    bin_index = col("bin_index")
    # If all counts are equal, the bins span that count +/- 0.5 and every buyer falls in the middle bin.
    assigned_bin = when(
        max_count > min_count,
        expr("least((order_count - low) * bins div (high - low), bins - 1)"),
    ).otherwise(1)
    range_start = when(max_count > min_count, min_count).otherwise(min_count - 0.5)
    range_width = greatest(max_count - min_count, lit(1))
    # Explode the row with the minimum order count across all bins so that empty bins appear in the output.
    bin_indexes = when(
        col("order_count") == min_count, sequence(lit(0), num_bins - 1)
    ).otherwise(array(assigned_bin))
    return (
        _buyers_per_order_count(buyers)
        .withColumn("bin_index", explode(bin_indexes.cast("array<int>")))
        .groupBy(
            bin_index,
            (range_start + range_width * bin_index / num_bins).alias("lower_edge"),
            (range_start + range_width * (bin_index + 1) / num_bins).alias(
                "upper_edge"
            ),
        )
        .agg(
            F.sum(when(bin_index == assigned_bin, col("buyers")).otherwise(0)).alias(
                "customer_count"
            )
        )
    )


def spend_vs_orders_fit(buyers: DataFrame) -> DataFrame:
    """Fit a linear regression of repeat buyers' spend on order count. Coefficients are null if all counts are equal."""
    has_variance = F.min("order_count") < F.max("order_count")
    return buyers.filter(is_repeat()).agg(
        count("*").alias("customer_count"),
        when(has_variance, regr_slope("total_spent", "order_count")).alias("slope"),
        when(has_variance, regr_intercept("total_spent", "order_count")).alias(
            "intercept"
        ),
    )


def _spend_sort_order() -> list[Column]:
    return [desc("total_spent"), desc("order_count"), asc("mobile_number")]


def _buyers_per_order_count(buyers: DataFrame) -> DataFrame:
    """Count repeat ``buyers`` per order count, adding the global range (``low``, ``high``) and number of ``bins``."""
    global_window = Window.partitionBy()
    binning_columns = {
        "low": F.min("order_count").over(global_window),
        "high": F.max("order_count").over(global_window),
        "bins": greatest(count("*").over(global_window), lit(MIN_HISTOGRAM_BINS)),
    }
    return (
        buyers.filter(is_repeat())
        .groupBy("order_count")
        .agg(count("*").alias("buyers"))
        .withColumns(binning_columns)
    )
