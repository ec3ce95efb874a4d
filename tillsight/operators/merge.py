"""The store's key constraints: unique customer IDs, unique mobile numbers, and no order without a customer.

Parquet enforces none of these, so loads use joins to decide which records can be written.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, when

from tillsight.functions.times import timestamp_ntz_lit
from tillsight.operators.keys import arrival_order, get_latest_records
from tillsight.operators.sieve import prefilter_for_join
from tillsight.operators.skew import skew_aware_left_join
from tillsight.operators.summaries import union_by_name
from tillsight.runtime.workspace import stage

# Refusal reasons for otherwise valid records that violate a constraint.
MOBILE_OF_ANOTHER_CUSTOMER = "mobile_of_another_customer"
MOBILE_CLAIMED_EARLIER = "mobile_claimed_earlier"
UNKNOWN_CUSTOMER = "unknown_customer"


def check_customer_constraints(
    incoming_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return the latest record per customer ID, with its ``refusal`` reason or null.

    An existing mobile number stays with its owner, and a new one is assigned to the earliest record that uses it.
    Records are joined only to the conflicting mobile numbers, which are usually few.
    """
    latest_df = stage(get_latest_records(incoming_df, "customer_id"))
    existing_owners = prefilter_for_join(
        existing_df, latest_df, "mobile_number"
    ).selectExpr("mobile_number", "customer_id AS _holder")
    incoming_claims = latest_df.select(
        "mobile_number", "customer_id", arrival_order(latest_df).alias("arrival")
    )
    conflicts_df = stage(
        union_by_name([existing_owners, incoming_claims])
        .groupBy("mobile_number")
        .agg(
            F.max("_holder").alias("_holder"),
            min_by("customer_id", "arrival").alias("_claimant"),
            count("customer_id").alias("_claims"),
        )
        .filter("_claims > 1 OR _holder <> _claimant")
    )
    refusal_reason = when(
        col("_holder") != col("customer_id"), MOBILE_OF_ANOTHER_CUSTOMER
    ).when(
        col("_holder").isNull() & (col("_claimant") != col("customer_id")),
        MOBILE_CLAIMED_EARLIER,
    )
    joined_df = skew_aware_left_join(
        latest_df, conflicts_df, "mobile_number", spread_by="customer_id"
    )
    return joined_df.select(*latest_df.columns, refusal_reason.alias("refusal"))


def check_order_constraints(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return every order, with a ``refusal`` if its mobile number matches no customer. ``orders`` must be staged.

    Customers are joined only to the distinct mobile numbers. Orders are joined only to the unmatched ones, which
    are usually few enough to avoid shuffling the orders.
    """
    filtered_customers = prefilter_for_join(customers, orders, "mobile_number")
    unmatched_mobiles = stage(
        orders.select("mobile_number")
        .distinct()
        .join(filtered_customers, "mobile_number", "left_anti")
    )
    refusals_df = unmatched_mobiles.withColumn("refusal", lit(UNKNOWN_CUSTOMER))
    return skew_aware_left_join(
        orders, refusals_df, "mobile_number", spread_by=arrival_order(orders)
    ).select(*orders.columns, "refusal")


def filter_accepted(checked_df: DataFrame) -> DataFrame:
    """Return the records that passed the constraint checks."""
    return checked_df.filter(col("refusal").isNull()).drop("refusal")


def filter_refused(checked_df: DataFrame) -> DataFrame:
    """Return the records that failed a constraint check."""
    return checked_df.filter(col("refusal").isNotNull())


def with_audit_timestamps(df: DataFrame, load_time: datetime) -> DataFrame:
    """Set ``created_at`` and ``updated_at`` to the load time."""
    return df.withColumns(
        {
            "created_at": timestamp_ntz_lit(load_time),
            "updated_at": timestamp_ntz_lit(load_time),
        }
    )


def compute_upserts(
    existing_df: DataFrame, incoming_df: DataFrame, key: str, *previous_cols: str
) -> DataFrame:
    """Build upserts from incoming rows that have audit timestamps and unique keys. Updates keep their ``created_at``.

    ``action`` is ``inserted`` or ``updated``. ``former`` holds the replaced row's values for ``previous_cols``.
    """
    previous_df = existing_df.select(
        key, struct("created_at", *previous_cols).alias("former")
    )
    return incoming_df.join(previous_df, key, "left").withColumns(
        {
            "action": when(col("former").isNull(), "inserted").otherwise("updated"),
            "created_at": coalesce("former.created_at", "created_at"),
        }
    )


def get_replaced_keys(changes_df: DataFrame, key: str) -> DataFrame:
    """Return the keys of the updated rows, with the previous values captured in ``former``."""
    return changes_df.filter(col("action") == "updated").select(key, "former.*")


def drop_change_metadata(changes_df: DataFrame) -> DataFrame:
    """Drop the change-tracking columns, leaving only the table's own."""
    return changes_df.drop("action", "former")


def with_merge_action(
    merged_df: DataFrame, changes_df: DataFrame, key: str, load_time: datetime
) -> DataFrame:
    """Add the load's ``action`` to each row of a merged table. Only rows updated at the load time are joined."""
    matches_load_time = col("updated_at") == timestamp_ntz_lit(load_time)
    upserted_df = merged_df.filter(matches_load_time).join(
        changes_df.select(key, "action"), key, "left"
    )
    return (
        merged_df.filter(~matches_load_time)
        .unionByName(upserted_df, allowMissingColumns=True)
        .fillna({"action": "untouched"})
    )
