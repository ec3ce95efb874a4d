"""Forecast monthly revenue per region using a linear trend and shop-wide multiplicative seasonality."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    count,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    try_divide,
    when,
)

from tillsight.functions.money import money_sum
from tillsight.functions.ratios import safe_divide
from tillsight.functions.times import timestamp_ntz_lit, month_index, month_label
from tillsight.kpis.regional import regional_months
from tillsight.runtime.workspace import stage

# Each calendar month gets a prior of this many years without seasonality, so a short history carries less weight.
_PRIOR_YEARS = 0.5


def forecast_revenue(
    orders: DataFrame,
    customers: DataFrame,
    first_month: date,
    horizon_months: int = 3,
    half_life_months: float = 12.0,
) -> DataFrame:
    """Forecast each region's revenue for ``horizon_months`` starting at ``first_month``, using all earlier months.

    Seasonal factors are estimated across all regions, because a small region's own are mostly noise.
    Each region's trend is then fitted to its seasonally adjusted revenue, with exponentially decaying weights
    that halve every ``half_life_months``.
    """
    cutoff = timestamp_ntz_lit(datetime(first_month.year, first_month.month, 1))
    forecast_start = cutoff.cast("date")
    month = F.col("month")
    actuals_df = stage(
        regional_months(orders.filter(F.col("order_date_time") < cutoff), customers)
    )
    month_range = sequence(
        F.min(month),
        add_months(forecast_start, horizon_months - 1),
        expr("INTERVAL 1 MONTH"),
    )
    month_offset = month_index(month) - month_index(forecast_start)
    is_historical = month < forecast_start
    monthly_df = (
        actuals_df.groupBy("region")
        .agg(count("*").cast("int").alias("history_months"), month_range.alias("month"))
        .withColumn("month", explode(month))
        .join(actuals_df, ["region", "month"], "left")
        .withColumns(
            {
                "step": month_offset,
                "revenue": when(is_historical, coalesce("revenue", lit(0.0))),
            }
        )
    )
    seasonal_df = monthly_df.withColumn("month_number", F.month(month)).join(
        _seasonal_factors(monthly_df), "month_number"
    )
    adjusted_revenue = F.col("revenue") / F.col("season")
    weight = F.pow(2.0, F.col("step") / half_life_months)
    forecast = greatest(F.col("trend") * F.col("season"), lit(0.0)).alias(
        "forecast_revenue"
    )
    future_df = _with_trend(
        seasonal_df, adjusted_revenue, weight, Window.partitionBy("region")
    ).filter(~is_historical)
    return future_df.select(
        "region", month_label(month).alias("period"), "history_months", forecast
    )


def _seasonal_factors(monthly_df: DataFrame) -> DataFrame:
    """Return the smoothed ratio of shop-wide revenue to trend per calendar month. The factor is always positive."""
    totals_df = monthly_df.groupBy("month", "step").agg(
        money_sum("revenue").alias("revenue")
    )
    revenue = F.col("revenue")
    global_window = Window.partitionBy()
    fitted_df = _with_trend(totals_df, revenue, lit(1.0), global_window).withColumn(
        "usual", avg(F.abs(revenue)).over(global_window)
    )

    def smoothed_sum(value: Column) -> Column:
        return F.sum(
            when(revenue.isNotNull() & (value > 0), value).otherwise(0.0)
        ) + _PRIOR_YEARS * F.max("usual")

    seasonal_factor = coalesce(
        try_divide(smoothed_sum(revenue), smoothed_sum(F.col("trend"))), lit(1.0)
    )
    return fitted_df.groupBy(F.month("month").alias("month_number")).agg(
        seasonal_factor.alias("season")
    )


def _with_trend(
    df: DataFrame, value: Column, weight: Column, window: WindowSpec
) -> DataFrame:
    """Add ``trend``: the weighted least-squares fit of a window's non-null values, evaluated at each row's ``step``.

    The slope is shrunk by a factor of F / (F + 1), where F is its F statistic. A strong trend keeps nearly its
    full slope, while sparse or noisy data gives a fit close to the mean.
    """
    weight = when(value.isNotNull(), weight)

    def weighted_mean(col: Column) -> Column:
        return safe_divide(F.sum(weight * col).over(window), F.sum(weight).over(window))

    centred_df = df.withColumns(
        {
            "level": weighted_mean(value),
            "x": F.col("step") - weighted_mean(F.col("step")),
        }
    )
    x = F.col("x")
    y = value - F.col("level")
    slope = F.col("slope")
    scaled_explained_var = greatest(
        count(value).over(window) - 2, lit(0)
    ) * weighted_mean((slope * x) ** 2)
    shrinkage_factor = safe_divide(
        scaled_explained_var, scaled_explained_var + weighted_mean((y - slope * x) ** 2)
    )
    slope_df = centred_df.withColumn(
        "slope", safe_divide(weighted_mean(x * y), weighted_mean(x * x))
    )
    return slope_df.select(
        *df.columns, (F.col("level") + shrinkage_factor * slope * x).alias("trend")
    )
