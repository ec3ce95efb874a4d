"""Data quality reports: a scored assessment and the summary of a cleaning run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_distinct,
    count_if,
    create_map,
    lit,
    size,
    transform,
    when,
)

from tillsight.functions.ratios import label_by_threshold
from tillsight.operators.summaries import (
    nest_as_struct,
    collect_sorted_list,
    combine_columns,
)
from tillsight.operators.validation import filter_valid
from tillsight.quality.consistency import consistency_issues, integrity_and_coverage
from tillsight.quality.profiles import (
    amount_profile,
    customer_quality,
    order_quality,
    region_distribution,
)
from tillsight.runtime.concurrency import run_concurrently
from tillsight.runtime.workspace import stage_summary

# Minimum score for each grade.
GRADE_THRESHOLDS = {"Excellent": 95, "Good": 85, "Fair": 70}
LOWEST_GRADE = "Poor"
MIN_INTEGRITY_SCORE = 95

# Human-readable message for each recommendation code.
ADVICE = {
    "consolidate_mobiles": "Several customer records share a mobile. Decide whom each such mobile belongs to.",
    "resolve_order_ids": "Some order ids occur more than once. Tell product lines and corrections from re-sends.",
    "correct_negative_amounts": "Some amounts are below zero. Book refunds apart, or have the sender correct them.",
    "add_customers": "Some orders come from mobiles that no customer has. Ask for those customers' records.",
    "improve_linking": "Too few mobiles appear among both customers and orders. Check how the till captures them.",
}


def assess_quality(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row of findings on typed records, with a score out of 100, a grade and recommendations.

    ``orders`` is scanned separately for amounts, mobile numbers and ids, so it should be staged first.
    """
    return _score_findings(_compute_findings(customers, orders))


def with_advice(assessment: DataFrame) -> DataFrame:
    """Add an ``advice`` column with the human-readable message for each recommendation."""
    advice_map = create_map(*[lit(item) for entry in ADVICE.items() for item in entry])
    return assessment.withColumn(
        "advice", transform("recommendations", lambda code: advice_map[code])
    )


def processing_summary(
    validated_customers: DataFrame, validated_orders: DataFrame
) -> DataFrame:
    """Return one nested row with the customer and order profiles, their consistency issues and their coverage."""
    customers = filter_valid(validated_customers)
    orders = filter_valid(validated_orders)
    summary = combine_columns(
        nest_as_struct(customer_quality(validated_customers), "customers"),
        nest_as_struct(order_quality(validated_orders), "orders"),
        nest_as_struct(integrity_and_coverage(customers, orders), "coverage"),
        collect_sorted_list(
            consistency_issues(customers, orders), "consistency_issues", "issue"
        ),
    )
    return summary.withColumn("is_consistent", size("consistency_issues") == 0)


def _compute_findings(customers: DataFrame, orders: DataFrame) -> DataFrame:
    customer_stats = customers.agg(
        count_if(col("customer_name").isNull()).alias("missing_names"),
        count_if(col("region").isNull()).alias("missing_regions"),
        region_distribution(),
    )
    order_id_count = orders.agg(count_distinct("order_id").alias("order_ids"))
    metrics = run_concurrently(
        orders.sparkSession,
        lambda: stage_summary(
            combine_columns(
                integrity_and_coverage(customers, orders),
                customer_stats,
                order_id_count,
            )
        ),
        lambda: amount_profile(orders, col("total_amount"), col("order_date_time")),
    )
    return (
        combine_columns(*metrics)
        .withColumns(
            {
                "duplicate_mobiles": col("customer_records") - col("customer_mobiles"),
                "duplicate_order_ids": col("order_records") - col("order_ids"),
            }
        )
        .drop("order_ids")
    )


def _score_findings(findings: DataFrame) -> DataFrame:
    # Each rule is (condition, score penalty, recommendation code).
    rules = [
        (col("duplicate_mobiles") > 0, 10, "consolidate_mobiles"),
        (col("missing_names") > 0, 5, None),
        (col("duplicate_order_ids") > 0, 10, "resolve_order_ids"),
        (col("zero_amounts") > 0, 5, None),
        (col("negative_amounts") > 0, 10, "correct_negative_amounts"),
        (col("orphan_mobiles") > 0, 0, "add_customers"),
        (col("integrity_score") < MIN_INTEGRITY_SCORE, 15, "improve_linking"),
    ]
    score = 100 - sum(
        when(condition, penalty).otherwise(0) for condition, penalty, _ in rules
    )
    recommendations = array(
        *[when(condition, code) for condition, _, code in rules if code]
    )
    return findings.withColumns(
        {
            "score": score,
            "grade": label_by_threshold(score, GRADE_THRESHOLDS, LOWEST_GRADE),
            "recommendations": array_compact(recommendations),
        }
    )
