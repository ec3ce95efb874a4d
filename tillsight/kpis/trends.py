"""Order and revenue trends. Window functions run over monthly aggregates, never over individual orders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bround,
    col,
    concat_ws,
    count,
    count_distinct,
    inline,
    lag,
    lit,
    make_date,
    max_by,
    min_by,
    month,
    stddev_samp,
    struct,
    trunc,
    when,
    year,
)

from tillsight.functions import times
from tillsight.functions.money import money_sum
from tillsight.functions.ratios import growth_pct, coalesce_zero, percent
from tillsight.kpis.buyers import combined_figures, order_figures

_PERIOD_COLUMN_RENAMES = {
    "order_count": "total_orders",
    "total_spent": "total_revenue",
    "spending_std": "revenue_std",
}


def monthly_trends(orders: DataFrame) -> DataFrame:
    """Aggregate orders by month. Growth is relative to the previous month with orders, and 0 for the first month."""
    return _with_growth(_period_totals(orders, "month"))


def monthly_trends_from_partials(partials: DataFrame) -> DataFrame:
    """Compute ``monthly_trends`` by merging partial ``order_figures`` aggregates.

    Partials for the same ``month`` must cover disjoint sets of buyers, since their ``buyers`` counts are summed.
    """
    by_month = partials.groupBy(col("month").alias("start"))
    totals = by_month.agg(
        *combined_figures(), F.sum("buyers").alias("unique_customers")
    )
    return _with_growth(totals.withColumnsRenamed(_PERIOD_COLUMN_RENAMES))


def named_months(months: DataFrame) -> DataFrame:
    """Select the key ``monthly_trends`` metrics, with month labels such as ``March 2024``."""
    month_start = make_date("order_year", "month_number", lit(1))
    return months.select(
        "order_year",
        "month_number",
        concat_ws(" ", times.month_name(month_start), "order_year").alias("month_name"),
        col("total_orders").alias("order_count"),
        "total_revenue",
        "avg_order_value",
        "unique_customers",
    )


def quarterly_trends(orders: DataFrame) -> DataFrame:
    """Aggregate orders by calendar quarter, omitting quarters with no orders."""
    return _period_totals(orders, "quarter").select(
        times.quarter_label(col("start")).alias("order_quarter"),
        "total_orders",
        "total_revenue",
        "avg_order_value",
        "unique_customers",
    )


def trend_summary(months: DataFrame) -> DataFrame:
    """Return the highest and lowest months by revenue and by orders, with totals. Ties resolve to the earliest."""
    revenue = col("total_revenue")
    orders = col("total_orders")
    sort_keys = {
        "peak_revenue": -revenue,
        "low_revenue": revenue,
        "peak_orders": -orders,
        "low_orders": orders,
    }
    month_columns = [
        "period",
        revenue.alias("month_revenue"),
        orders.alias("month_orders"),
    ]
    extremes = [
        min_by(
            struct(lit(name).alias("extreme"), *month_columns),
            struct(sort_key, "period"),
        )
        for name, sort_key in sort_keys.items()
    ]
    summary = months.agg(
        money_sum(revenue).alias("total_revenue"),
        F.sum(orders).alias("total_orders"),
        avg(revenue).alias("avg_monthly_revenue"),
        avg(orders).alias("avg_monthly_orders"),
        when(count("*") > 0, array(*extremes)).alias("extremes"),
    )
    return summary.select(inline("extremes"), *summary.columns[:-1])


def growth_metrics(months: DataFrame) -> DataFrame:
    """Compute average, latest and overall growth of ``revenue`` and ``orders``; empty for fewer than two months."""
    measures = months.select(
        "period",
        col("total_revenue").alias("revenue"),
        col("total_orders").cast("double").alias("orders"),
    ).unpivot("period", ["revenue", "orders"], "measure", "value")
    previous_value = lag("value").over(Window.partitionBy("measure").orderBy("period"))
    avg_growth = avg("growth")
    return (
        measures.withColumn(
            "growth",
            when(previous_value.isNotNull(), growth_pct(previous_value, col("value"))),
        )
        .groupBy("measure")
        .agg(
            avg_growth.alias("avg_growth_pct"),
            coalesce_zero(stddev_samp("growth")).alias("volatility"),
            bround(max_by("growth", "period"), 2).alias("latest_growth_pct"),
            growth_pct(min_by("value", "period"), max_by("value", "period")).alias(
                "overall_growth_pct"
            ),
            when(avg_growth > 0, "increasing")
            .when(avg_growth < 0, "decreasing")
            .otherwise("stable")
            .alias("direction"),
            F.min("period").alias("start_period"),
            F.max("period").alias("end_period"),
            count("*").cast("int").alias("months_analyzed"),
        )
        .filter(col("months_analyzed") > 1)
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by each buyer's first order month."""
    buyer_months = orders.groupBy(
        "mobile_number", times.month_start(col("order_date_time")).alias("month")
    ).agg(money_sum("total_amount").alias("spent"))
    cohort_months = (
        buyer_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("mobile_number"))
        )
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_customers"), money_sum("spent").alias("revenue"))
        .withColumn(
            "cohort_size",
            min_by("active_customers", "month").over(Window.partitionBy("cohort")),
        )
    )
    return cohort_months.select(
        times.month_label(col("cohort")).alias("cohort_month"),
        (times.month_index(col("month")) - times.month_index(col("cohort"))).alias(
            "months_since"
        ),
        "active_customers",
        "cohort_size",
        percent(col("active_customers"), col("cohort_size")).alias("retention_pct"),
        "revenue",
    )


def _with_growth(months: DataFrame) -> DataFrame:
    month_start = col("start")

    def compute_growth(column: str) -> Column:
        return growth_pct(lag(column).over(Window.orderBy(month_start)), col(column))

    return months.select(
        times.month_label(month_start).alias("period"),
        year(month_start).alias("order_year"),
        month(month_start).alias("month_number"),
        "total_orders",
        "total_revenue",
        "avg_order_value",
        "revenue_std",
        "unique_customers",
        compute_growth("total_revenue").alias("revenue_growth_pct"),
        compute_growth("total_orders").alias("order_growth_pct"),
    )


def _period_totals(orders: DataFrame, unit: str) -> DataFrame:
    """Aggregate by month or quarter. Shuffling on period and mobile number avoids skew from high-volume periods."""
    by_period = orders.groupBy(
        trunc(col("order_date_time").cast("date"), unit).alias("start")
    )
    totals = by_period.agg(
        *order_figures(), count_distinct("mobile_number").alias("unique_customers")
    )
    return totals.withColumnsRenamed(_PERIOD_COLUMN_RENAMES)
