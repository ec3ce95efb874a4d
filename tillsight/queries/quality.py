"""Data quality queries: feed profiles, consistency between customers and orders, and store constraint checks."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import merge
from tillsight.quality import consistency, identity, profiles, reports
from tillsight.queries.inputs import ShopTables
from tillsight.runtime.workspace import stage


def customer_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single-row profile of the customer feed: errors, duplicates, mobile number lengths and regions."""
    return profiles.customer_quality(ShopTables(spark, folder).checked_customers())


def order_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single-row profile of the order feed: errors, duplicates, and date, amount and quantity ranges."""
    return profiles.order_quality(ShopTables(spark, folder).checked_orders())


def null_and_sign_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single-row profile of both raw feeds: missing values, and the signs and distribution of amounts."""
    tables = ShopTables(spark, folder)
    return profiles.null_and_sign_profile(
        tables.table("customer_feed"), tables.table("order_feed")
    )


def orphan_mobiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return mobile numbers that have orders but no match in the customer feed, with their order totals."""
    return consistency.find_orphan_mobiles(*_valid_records(spark, folder))


def customers_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers in the feed whose mobile number has no orders."""
    return consistency.find_customers_without_orders(*_valid_records(spark, folder))


def integrity_and_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single-row summary of the overlap in mobile numbers between the two feeds."""
    return consistency.integrity_and_coverage(*_valid_records(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate customer IDs, customer mobile numbers and order IDs."""
    return consistency.find_duplicate_keys(*_valid_records(spark, folder))


def consistency_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Return each type of inconsistency between the feeds, with counts and examples. Empty if there are none."""
    return consistency.consistency_issues(*_valid_records(spark, folder))


def reconcile_kpi_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile monthly totals computed directly from the feed with those from a loaded table."""
    return consistency.reconcile_order_totals(*_valid_records(spark, folder))


def refused_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run a load and return feed customers that violate the store's mobile number constraints, with reasons."""
    tables = ShopTables(spark, folder)
    checked_df = merge.check_customer_constraints(
        tables.feeds().customers, tables.customers()
    )
    return merge.filter_refused(checked_df).select(
        "record_id", "source_file", "customer_id", "mobile_number", "refusal"
    )


def refused_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run a load and return the feed's valid order records that the store would reject, with reasons."""
    tables = ShopTables(spark, folder)
    orders_df = stage(
        tables.feed_orders().select(
            "record_id", "source_file", "order_id", "mobile_number", "total_amount"
        )
    )
    return merge.filter_refused(
        merge.check_order_constraints(orders_df, tables.customers())
    )


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group customer IDs that are transitively linked by shared mobile numbers, as merge candidates."""
    return identity.resolve_identity_groups(ShopTables(spark, folder).feeds().customers)


def processing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single nested row with the quality metrics, inconsistencies and coverage of both feeds."""
    feeds = ShopTables(spark, folder).feeds().staged()
    return reports.processing_summary(feeds.checked_customers, feeds.checked_orders)


def _valid_records(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    feeds = ShopTables(spark, folder).feeds()
    return feeds.customers, feeds.orders
