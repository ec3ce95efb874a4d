"""Consistency checks on valid customer and order records: referential integrity by mobile number, and duplicate keys.

Both sources are unioned and aggregated rather than joined, so a hot key's records are never shuffled to a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from tillsight.functions.money import money_sum
from tillsight.functions.ratios import coalesce_zero, percent
from tillsight.functions.times import month_label, month_start
from tillsight.operators.enrichment import customers_by_mobile
from tillsight.operators.keys import arrival_order, get_latest_records
from tillsight.operators.merge import filter_accepted, check_order_constraints
from tillsight.operators.summaries import union_by_name
from tillsight.runtime.workspace import stage

EXAMPLES_PER_ISSUE = 5


def mobile_activity(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return ``customer_count``, ``order_count`` and ``total_amount`` for each mobile number in either source."""
    combined_df = union_by_name(
        [
            customers.select("mobile_number", lit(True).alias("is_customer")),
            orders.select(
                "mobile_number", lit(False).alias("is_customer"), "total_amount"
            ),
        ]
    )
    return combined_df.groupBy("mobile_number").agg(
        count_if("is_customer").alias("customer_count"),
        count_if(~col("is_customer")).alias("order_count"),
        money_sum("total_amount").alias("total_amount"),
    )


def find_orphan_mobiles(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the mobile numbers that have orders but no customer record, with their order count and revenue."""
    return (
        mobile_activity(customers, orders)
        .filter(col("customer_count") == 0)
        .drop("customer_count")
    )


def find_customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the latest customer record for each mobile number with no orders."""
    return customers_by_mobile(customers).join(
        orders.select("mobile_number").distinct(), "mobile_number", "left_anti"
    )


def integrity_and_coverage(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Summarise the overlap between customer and order mobile numbers in one row.

    ``integrity_score`` is the percentage of all mobile numbers present in both sources. ``coverage_pct`` is the
    count of numbers with orders as a percentage of customer records, and exceeds 100 if there are enough orphans.
    """
    has_customer = col("customer_count") > 0
    has_order = col("order_count") > 0
    shared_count = count_if(has_customer & has_order)
    customer_record_count = coalesce_zero(F.sum("customer_count"))
    return mobile_activity(customers, orders).agg(
        count_if(has_customer).alias("customer_mobiles"),
        count_if(has_order).alias("order_mobiles"),
        shared_count.alias("shared_mobiles"),
        count_if(~has_customer).alias("orphan_mobiles"),
        count_if(~has_order).alias("idle_mobiles"),
        percent(shared_count, count("*")).alias("integrity_score"),
        customer_record_count.alias("customer_records"),
        percent(count_if(has_order), customer_record_count).alias("coverage_pct"),
    )


def find_duplicate_keys(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the customer ids, customer mobile numbers and order ids that appear in more than one record."""
    keys = union_by_name(
        [
            _keys(
                customers, customer_id="customer_id", customer_mobile="mobile_number"
            ),
            _keys(orders, order_id="order_id"),
        ]
    )
    key_counts = keys.groupBy("key_kind", "key_value").agg(
        count("*").alias("occurrences"),
        (count("*") - 1).alias("extra_records"),
        F.min("record_id").alias("first_record_id"),
    )
    return key_counts.filter(col("occurrences") > 1)


def consistency_issues(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per issue type found, with its count and its smallest offending values as examples."""
    customer_keys = _keys(
        customers, customer="customer_id", mobile="mobile_number"
    ).withColumn("side", lit(True))
    order_keys = _keys(orders, order="order_id", mobile="mobile_number").withColumn(
        "side", lit(False)
    )
    key_counts = (
        union_by_name([customer_keys, order_keys])
        .groupBy("key_kind", "key_value")
        .agg(
            count_if("side").alias("in_customers"),
            count_if(~col("side")).alias("in_orders"),
        )
    )
    kind = col("key_kind")
    customer_count = col("in_customers")
    order_count = col("in_orders")
    issue_counts = {
        "orphan_mobiles": when((kind == "mobile") & (customer_count == 0), 1),
        "customers_without_orders": when((kind == "mobile") & (order_count == 0), 1),
        "duplicate_customer_ids": when(kind == "customer", customer_count - 1),
        "duplicate_customer_mobiles": when(kind == "mobile", customer_count - 1),
        "duplicate_order_ids": when(kind == "order", order_count - 1),
    }
    violations = (
        key_counts.withColumns(issue_counts)
        .unpivot("key_value", list(issue_counts), "issue", "cases")
        .filter(col("cases") > 0)
    )
    # Spark applies the rank limit within each task before the shuffle.
    rank = row_number().over(Window.partitionBy("issue").orderBy("key_value"))
    smallest_keys = violations.withColumn("rank", rank).filter(
        col("rank") <= EXAMPLES_PER_ISSUE
    )
    examples = smallest_keys.groupBy("issue").agg(
        sort_array(collect_list("key_value")).alias("examples")
    )
    return (
        violations.groupBy("issue")
        .agg(F.sum("cases").alias("issue_count"))
        .join(examples, "issue")
    )


def reconcile_order_totals(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Reconcile delivered orders with those a load would keep, per month, and break down the difference.

    A load drops *orphans*, whose mobile number has no customer, and then deduplicates to the latest record
    of each order. The earlier records count as *superseded*.
    """
    records = stage(
        orders.select(
            "order_id",
            "mobile_number",
            arrival_order(orders).alias("record_id"),
            month_start(col("order_date_time")).alias("month"),
            "total_amount",
        )
    )
    checked_df = check_order_constraints(
        records, customers.select("mobile_number").distinct()
    )
    source_totals = checked_df.groupBy("month").agg(
        *_order_aggregates("direct"), count("refusal").alias("orphan_records")
    )
    loaded_totals = (
        get_latest_records(
            filter_accepted(checked_df), "order_id", ("month", "total_amount")
        )
        .groupBy("month")
        .agg(*_order_aggregates("table"))
    )
    dropped_count = col("direct_orders") - col("table_orders")
    return (
        source_totals.join(loaded_totals, "month", "left")
        .fillna(0)
        .select(
            month_label(col("month")).alias("period"),
            "direct_orders",
            "direct_revenue",
            "table_orders",
            "table_revenue",
            "orphan_records",
            (dropped_count - col("orphan_records")).alias("superseded_records"),
            (dropped_count == 0).alias("agrees"),
        )
    )


def _keys(records: DataFrame, **columns: str) -> DataFrame:
    """Unpivot each record's key columns into rows of ``key_kind`` and ``key_value``."""
    keys = [
        struct(lit(kind).alias("key_kind"), col(name).alias("key_value"))
        for kind, name in columns.items()
    ]
    return records.select("record_id", inline(array(*keys)))


def _order_aggregates(prefix: str) -> list[Column]:
    return [
        count("*").alias(f"{prefix}_orders"),
        money_sum("total_amount").alias(f"{prefix}_revenue"),
    ]
