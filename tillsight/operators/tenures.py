"""Resolve mobile number ownership as if multiple days of customer records were loaded sequentially.

A claim to a number succeeds only if its owner has released it, which depends on whether the owner's own claim to
another number succeeded. This is solved by fixed-point iteration: all claims start as accepted and are re-evaluated
until no outcome changes. Spark runs once per link in the longest chain of rejections rather than once per day. Each
outcome depends only on earlier days, so the result matches a day-by-day load.

Every collected array has at most one entry per day, however many customer IDs claim the same number.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    coalesce,
    col,
    collect_list,
    exists,
    lit,
    min_by,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tillsight.operators.keys import arrival_order
from tillsight.operators.merge import MOBILE_CLAIMED_EARLIER, MOBILE_OF_ANOTHER_CUSTOMER
from tillsight.operators.skew import skew_aware_left_join
from tillsight.operators.summaries import union_by_name
from tillsight.runtime.workspace import stage

# Sentinels that sort before and after every delivery date.
DAWN, NEVER = date.min.isoformat(), "never"

_TENURES_SCHEMA = "array<struct<day: string, customer_id: string, until: string>>"


def resolve_daily_claims(
    candidates_df: DataFrame, owners_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the candidates with a ``refusal`` reason (null if accepted), and the ``tenures`` of each mobile number.

    ``candidates_df`` has one row per customer ID and ``day``. ``owners_df`` holds the customers before the first day,
    including at least those sharing an ID or mobile number with a candidate. A tenure is an ownership interval:
    ``customer_id`` owns the number from the end of ``day`` to the start of ``until``.
    """
    initial_claims_df = owners_df.select(
        "customer_id", "mobile_number", lit(DAWN).alias("day")
    )
    claims_df = union_by_name([candidates_df, initial_claims_df]).withColumn(
        "refusal", lit(None).cast("string")
    )
    while True:
        tenures_df = stage(_build_tenures(claims_df))
        outcome_cols = {
            "refusal": _refusal_reason(),
            "has_turned": _refusal_reason().isNull() != col("refusal").isNull(),
        }
        evaluated_df = stage(
            skew_aware_left_join(claims_df, tenures_df, "mobile_number", "customer_id")
            .withColumns(outcome_cols)
            .drop("tenures")
        )
        claims_df = evaluated_df.drop("has_turned")
        if evaluated_df.filter("has_turned").isEmpty():
            return claims_df.filter(col("record_id").isNotNull()), tenures_df


def is_assigned_on(tenures: Column, day: Column) -> Column:
    """Check whether the mobile number has an owner after the given day's customers are loaded."""
    return exists(
        tenures, lambda tenure: (tenure["day"] <= day) & (day < tenure["until"])
    )


def _build_tenures(claims_df: DataFrame) -> DataFrame:
    """Assign each number unowned at the start of a day to that day's first claimant, until they change numbers."""
    day, mobile = col("day"), col("mobile_number")
    accepted_claim = when(col("refusal").isNull(), struct(day, mobile))
    accepted_claims = collect_list(accepted_claim).over(
        Window.partitionBy("customer_id")
    )
    later_changes = F.filter(
        "moves", lambda claim: (claim["day"] > day) & (claim["mobile_number"] != mobile)
    )
    tenure = struct(
        day,
        "customer_id",
        coalesce(array_min(later_changes["day"]), lit(NEVER)).alias("until"),
    )

    def append_if_available(acc: Column, claim: Column) -> Column:
        is_assigned = try_element_at(acc, lit(-1))["until"] >= claim["day"]
        return when(is_assigned, acc).otherwise(array_append(acc, claim))

    first_claim = min_by(tenure, arrival_order(claims_df)).alias("claim")
    first_claims_df = (
        claims_df.withColumn("moves", accepted_claims)
        .groupBy(mobile, day)
        .agg(first_claim)
    )
    tenures = aggregate(
        sort_array(collect_list("claim")),
        array().cast(_TENURES_SCHEMA),
        append_if_available,
    )
    return first_claims_df.groupBy(mobile).agg(tenures.alias("tenures"))


def _refusal_reason() -> Column:
    """Derive a claim's rejection reason, if any, from the latest tenure starting on or before its day."""
    latest_tenure = try_element_at(
        F.filter("tenures", lambda tenure: tenure["day"] <= col("day")), lit(-1)
    )
    reason = when(
        latest_tenure["day"] < col("day"), MOBILE_OF_ANOTHER_CUSTOMER
    ).otherwise(MOBILE_CLAIMED_EARLIER)
    return when(latest_tenure["customer_id"] != col("customer_id"), reason)
