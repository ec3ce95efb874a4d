"""Top spender and spending distribution KPIs.

``buyers`` is ``buyer_totals`` computed over one period's orders, usually filtered with ``Lookback.select``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    map_from_arrays,
    min_by,
    percentile_approx,
    stddev_samp,
    struct,
    when,
)

from tillsight.functions import times
from tillsight.functions.money import money_sum
from tillsight.functions.ratios import coalesce_zero, percent, share_pct
from tillsight.kpis.buyers import buyer_totals
from tillsight.operators.ordering import rank_top_n
from tillsight.operators.percentiles import percentiles, value_at_rank
from tillsight.schemas import UNKNOWN

# Spend percentiles to report, including those used as value segment thresholds.
PERCENTILE_LEVELS = (20, 40, 50, 60, 75, 80, 90, 95)

# The sketch's relative rank error is at most 1 / accuracy.
_SKETCH_ACCURACY = 2000


def spending_profiles(orders: DataFrame) -> DataFrame:
    """Extend ``buyer_totals`` with the distinct order count, days from first to last order, and daily averages."""
    days_active = col("days_active")
    return (
        buyer_totals(orders, count_distinct("order_id").alias("unique_orders"))
        .withColumn(
            "days_active", times.elapsed_days(col("first_order"), col("last_order")) + 1
        )
        .withColumns(
            {
                "orders_per_day": col("order_count") / days_active,
                "spending_per_day": col("total_spent") / days_active,
            }
        )
    )


def top_spenders(buyers: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top buyers by spend with their ``spend_rank``. Ties are broken by ascending mobile number."""
    return rank_top_n(
        buyers, [desc("total_spent"), "mobile_number"], limit, "spend_rank"
    )


def top_spenders_by_region(top_buyers: DataFrame) -> DataFrame:
    """Aggregate the top spenders by region, adding totals across all top spenders to each row."""
    regions = top_buyers.groupBy("region").agg(
        count("*").alias("spender_count"),
        F.sum("order_count").alias("order_count"),
        money_sum("total_spent").alias("total_spent"),
    )
    global_window = Window.partitionBy()
    total_revenue = F.sum("total_spent").over(global_window)
    return regions.withColumns(
        {
            "spender_share_pct": share_pct("spender_count"),
            "list_revenue": total_revenue,
            "list_orders": F.sum("order_count").over(global_window),
            "avg_spend_per_top_customer": total_revenue
            / F.sum("spender_count").over(global_window),
        }
    )


def spending_summary(buyers: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarise totals, the top spender and the top decile's revenue share in one row. ``buyers`` must be staged.

    The top decile includes all buyers above the spend cutoff, plus enough buyers tied at the cutoff to fill it.
    """
    spend = col("total_spent")
    buyer_count, top_mobile = buyers.agg(
        count("*"), min_by("mobile_number", struct(-spend, "mobile_number"))
    ).first()
    top_name = (
        customers.filter(col("mobile_number") == top_mobile)
        .select("customer_name")
        .scalar()
    )
    decile_size = max(buyer_count // 10, 1)
    cutoff = (
        value_at_rank(buyers, "total_spent", buyer_count - decile_size, buyer_count)
        if buyer_count
        else 0.0
    )
    decile_spend = (
        coalesce_zero(money_sum(when(spend > cutoff, spend)))
        + (decile_size - count_if(spend > cutoff)) * cutoff
    )
    return buyers.agg(
        count("*").alias("total_customers"),
        F.sum("order_count").alias("total_orders"),
        money_sum(spend).alias("total_revenue"),
        avg("order_count").alias("avg_orders_per_customer"),
        avg(spend).alias("avg_revenue_per_customer"),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
        lit(top_mobile).cast("string").alias("top_mobile"),
        coalesce(top_name, lit(UNKNOWN)).alias("top_name"),
        F.max(spend).alias("top_spent"),
        lit(decile_size).cast("bigint").alias("top_decile_customers"),
        percent(decile_spend, money_sum(spend)).alias("top_decile_share_pct"),
    ).filter(col("total_customers") > 0)


def spend_percentiles(
    buyers: DataFrame, levels: Sequence[int] = PERCENTILE_LEVELS
) -> dict[int, float]:
    """Compute exact percentiles of buyer spend. ``buyers`` must be staged."""
    return percentiles(buyers, "total_spent", levels)


def spending_distribution(
    buyers: DataFrame, spend_by_percentile: dict[int, float]
) -> DataFrame:
    """Return one row with the range and standard deviation of buyer spend, plus the ``spend_percentiles`` result."""
    return buyers.agg(
        count("*").alias("customer_count"),
        F.min("total_spent").alias("min_spending"),
        F.max("total_spent").alias("max_spending"),
        stddev_samp("total_spent").alias("std_spending"),
        *[
            lit(spend_by_percentile.get(level)).cast("double").alias(f"p{level}")
            for level in PERCENTILE_LEVELS
        ],
    ).filter(col("customer_count") > 0)


def approx_monthly_percentiles(orders: DataFrame) -> DataFrame:
    """Estimate monthly percentiles of buyer spend, using one mergeable sketch per month."""
    buyer_months = orders.groupBy(
        times.month_start(col("order_date_time")).alias("month"), "mobile_number"
    ).agg(money_sum("total_amount").alias("spent"))
    estimates = percentile_approx(
        "spent", [level / 100 for level in PERCENTILE_LEVELS], _SKETCH_ACCURACY
    )
    months = buyer_months.groupBy("month").agg(
        count("*").alias("customer_count"), estimates.alias("estimates")
    )
    percentile_map = map_from_arrays(lit(list(PERCENTILE_LEVELS)), "estimates")
    return months.select(
        "*", explode(percentile_map).alias("pct", "approx_spend")
    ).select(
        times.month_label(col("month")).alias("period"),
        "pct",
        "customer_count",
        "approx_spend",
    )
