"""Enrich orders and per-mobile aggregates with customer details, calendar fields and categories.

``customers`` always has one row per mobile number: the stored table, or ``customers_by_mobile`` of incoming records.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, month, struct, year

from tillsight.functions import times
from tillsight.functions.fields import sku_category
from tillsight.operators.keys import get_latest_records
from tillsight.operators.skew import skew_aware_left_join
from tillsight.runtime.workspace import stage_summary
from tillsight.schemas import CUSTOMER_FIELDS, UNKNOWN


def customers_by_mobile(customer_records: DataFrame) -> DataFrame:
    """Deduplicate valid customer records, keeping the latest for each mobile number."""
    return get_latest_records(customer_records, "mobile_number", CUSTOMER_FIELDS)


def with_customer(per_mobile_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's ID, name and region to rows aggregated by mobile number; null if no customer matches."""
    return per_mobile_df.join(
        customers.select(*CUSTOMER_FIELDS), "mobile_number", "left"
    )


def with_known_customer(per_mobile_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Like ``with_customer``, but drop mobile numbers with no matching customer."""
    return per_mobile_df.join(customers.select(*CUSTOMER_FIELDS), "mobile_number")


def enrich_top_list(top_n_df: DataFrame, customers: DataFrame) -> DataFrame:
    """Like ``with_customer`` for a small top-N list: prefilter the customers with a semi join to avoid shuffling them."""
    staged_df = stage_summary(top_n_df)
    return with_customer(
        staged_df, customers.join(staged_df, "mobile_number", "left_semi")
    )


def fill_unknown_customer_details(df: DataFrame) -> DataFrame:
    """Fill null customer details with ``Unknown``."""
    return df.fillna(
        UNKNOWN,
        [
            name
            for name in ("customer_id", "customer_name", "region")
            if name in df.columns
        ],
    )


def orders_with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's ID, name and region to individual orders, spreading hot join keys across tasks."""
    row_key = struct(
        *[
            name
            for name in ("order_id", "file_id", "record_id")
            if name in orders.columns
        ]
    )
    return skew_aware_left_join(
        orders, customers.select(*CUSTOMER_FIELDS), "mobile_number", spread_by=row_key
    )


def with_calendar(orders: DataFrame) -> DataFrame:
    """Add the date, year, month and quarter of each order."""
    order_time = col("order_date_time")
    return orders.withColumns(
        {
            "order_date": order_time.cast("date"),
            "order_year": year(order_time),
            "month_number": month(order_time),
            "month_name": times.month_name(order_time),
            "order_month": times.month_label(order_time),
            "order_quarter": times.quarter_label(order_time),
        }
    )


def enrich_orders(
    orders: DataFrame, customers: DataFrame, as_of: datetime
) -> DataFrame:
    """Add customer details, calendar fields, product category and age in whole days to each order."""
    return with_calendar(orders_with_customer(orders, customers)).withColumns(
        {
            "days_since_order": times.elapsed_days(
                col("order_date_time"), times.timestamp_ntz_lit(as_of)
            ),
            "sku_category": sku_category(col("sku_id")),
        }
    )


def orders_of_customer(
    orders: DataFrame, customers: DataFrame, mobile_number: str
) -> DataFrame:
    """Return one mobile number's orders with customer details. Both scans are filtered, and nothing is shuffled."""
    matches_mobile = col("mobile_number") == mobile_number
    customer = customers.filter(matches_mobile).select(*CUSTOMER_FIELDS).limit(1)
    return fill_unknown_customer_details(
        orders.filter(matches_mobile).join(broadcast(customer), "mobile_number", "left")
    )
