"""Single-row profiles of customer and order records, each computed in one pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from tillsight.functions import fields
from tillsight.functions.money import money_sum
from tillsight.functions.ratios import coalesce_zero, safe_divide
from tillsight.functions.text import is_blank
from tillsight.functions.times import elapsed_days
from tillsight.operators.percentiles import percentiles
from tillsight.operators.summaries import combine_columns
from tillsight.runtime.workspace import stage
from tillsight.schemas import CUSTOMER_FIELDS, ORDER_FIELDS, REGIONS


def customer_quality(validated_df: DataFrame) -> DataFrame:
    """Count errors in all customer records, and profile duplicates, mobile lengths and regions of the valid ones."""
    valid_count = count_if("is_valid")
    mobile_length = length("mobile_number")
    return _mask_invalid_values(validated_df, CUSTOMER_FIELDS).agg(
        valid_count.alias("total_records"),
        coalesce_zero(F.sum("error_count")).alias("validation_errors"),
        (valid_count - count_distinct("customer_id")).alias("duplicate_customer_ids"),
        (valid_count - count_distinct("mobile_number")).alias(
            "duplicate_mobile_numbers"
        ),
        *_range_and_mean(mobile_length, "mobile_length"),
        region_distribution(),
    )


def order_quality(validated_df: DataFrame) -> DataFrame:
    """Count errors in all order records, and profile ranges, distinct keys and duplicates of the valid ones."""
    valid_count = count_if("is_valid")
    buyer_count = count_distinct("mobile_number")
    min_time = F.min("order_date_time")
    max_time = F.max("order_date_time")
    return _mask_invalid_values(validated_df, ORDER_FIELDS).agg(
        valid_count.alias("total_orders"),
        coalesce_zero(F.sum("error_count")).alias("validation_errors"),
        min_time.alias("min_date"),
        max_time.alias("max_date"),
        coalesce_zero(elapsed_days(min_time, max_time)).alias("days_span"),
        *_range_and_mean(col("total_amount"), "amount"),
        coalesce_zero(money_sum("total_amount")).alias("total_revenue"),
        *_range_and_mean(col("sku_count"), "quantity"),
        coalesce_zero(F.sum("sku_count")).alias("total_items"),
        count_distinct("sku_id").alias("unique_skus"),
        buyer_count.alias("unique_customers"),
        safe_divide(valid_count, buyer_count).alias("avg_orders_per_customer"),
        (valid_count - count_distinct("order_id")).alias("duplicate_order_ids"),
    )


def null_and_sign_profile(
    customer_records: DataFrame, order_records: DataFrame
) -> DataFrame:
    """Profile raw records for missing values, zero or negative amounts, and the distribution of all amounts."""
    customer_stats = customer_records.agg(
        count("*").alias("customer_records"),
        count_if(is_blank(col("customer_name"))).alias("missing_names"),
        count_if(is_blank(col("region"))).alias("missing_regions"),
    )
    amount_col = fields.number(col("total_amount"))
    time_col = fields.order_time(col("order_date_time"))
    return combine_columns(
        customer_stats, amount_profile(order_records, amount_col, time_col)
    )


def amount_profile(
    orders: DataFrame, amount_col: Column, time_col: Column
) -> DataFrame:
    """Profile order times and amounts in one row. One pass builds counts per amount, which also give the median."""
    amount_counts = stage(
        orders.select(amount_col.alias("amount"), time_col.alias("time"))
        .groupBy("amount")
        .agg(
            count("*").alias("records"),
            count("time").alias("dated"),
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
        )
    )
    amount = col("amount")

    def count_records_where(condition: Column) -> Column:
        return coalesce_zero(F.sum(when(condition, col("records"))))

    return amount_counts.agg(
        coalesce_zero(F.sum("records")).alias("order_records"),
        coalesce_zero(F.sum(col("records") - col("dated"))).alias("missing_dates"),
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
        count_records_where(amount.isNull()).alias("missing_amounts"),
        count_records_where(amount == 0).alias("zero_amounts"),
        count_records_where(amount < 0).alias("negative_amounts"),
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
        try_divide(
            F.sum(amount * col("records")), count_records_where(amount.isNotNull())
        ).alias("mean_amount"),
        median(amount_counts, "amount", weight="records").alias("median_amount"),
    )


def region_distribution() -> Column:
    """Return an aggregate expression listing the sales regions present, alphabetically, with their record counts."""
    region_counts = [
        struct(
            lit(region).alias("region"),
            count_if(col("region") == region).alias("records"),
        )
        for region in sorted(REGIONS)
    ]
    return F.filter(array(*region_counts), lambda x: x["records"] > 0).alias(
        "region_distribution"
    )


def median(staged_df: DataFrame, column: str, weight: str | None = None) -> Column:
    """Return a column's exact median as a literal, or null if it has no values."""
    return lit(percentiles(staged_df, column, [50], weight).get(50)).cast("double")


def _mask_invalid_values(
    validated_df: DataFrame, field_names: tuple[str, ...]
) -> DataFrame:
    """Set the fields of invalid records to null so that aggregates ignore them."""
    masked_columns = [
        when(col("is_valid"), col(name)).alias(name) for name in field_names
    ]
    return validated_df.select(
        "is_valid", size("errors").alias("error_count"), *masked_columns
    )


def _range_and_mean(value: Column, name: str) -> list[Column]:
    statistics = {"min": F.min(value), "max": F.max(value), "avg": avg(value)}
    return [
        coalesce_zero(statistic).alias(f"{prefix}_{name}")
        for prefix, statistic in statistics.items()
    ]
