"""Test the physical plan properties that determine query performance on large tables."""

import re

import pytest

from tests.support import counting_jobs, get_physical_plan, settings
from tillsight.operators.sieve import prefilter_for_join
from tillsight.queries import catalog
from tillsight.queries.inputs import STORE_PERIOD, ShopTables
from tillsight.runtime.workspace import stage


@pytest.fixture
def plan(spark, sample, as_if_large):
    return lambda name, **options: get_physical_plan(
        catalog()[name](spark, sample, **options)
    )


def test_period_filter_is_pushed_down(plan):
    assert "GreaterThanOrEqual(order_date_time,2025-03-02T06:00)" in plan(
        "top_spenders_table"
    )


def test_store_read_prunes_partitions_before_cutoff_month(spark, awkward):
    orders_table = ShopTables(spark, awkward).store_copy(None).orders
    orders_table.replace(orders_table.initial)
    plan_text = get_physical_plan(STORE_PERIOD.select(orders_table.read()))
    assert re.search(r"PartitionFilters: \[[^]]*order_month#\d+ >= 2025-03", plan_text)


def test_customer_lookup_pushes_filter_to_both_scans_without_shuffle(plan):
    plan_text = plan("orders_of_customer")
    assert plan_text.count("EqualTo(mobile_number,9000000000)") == 2
    assert "hashpartitioning" not in plan_text


def test_prefilter_applies_only_when_keys_can_be_broadcast(spark, sample):
    orders_df = ShopTables(spark, sample).orders()
    keys_df = stage(orders_df.limit(3))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert re.search(
            r"BroadcastHashJoin.*LeftSemi",
            get_physical_plan(prefilter_for_join(orders_df, keys_df, "order_id")),
        )
        assert prefilter_for_join(orders_df, orders_df, "order_id") is orders_df


def test_unused_columns_are_pruned(plan):
    assert (
        "ReadSchema: struct<mobile_number:string,order_date_time:timestamp_ntz>"
        in plan("churn_summary")
    )


@pytest.mark.parametrize(
    "name", ["regional_revenue", "approx_unique_customers", "revenue_anomalies"]
)
def test_orders_are_aggregated_by_mobile_before_customer_join(plan, name):
    assert re.search(
        r"(?s)SortMergeJoin.*HashAggregate\(keys=\[mobile_number[^\n]*partial_",
        plan(name),
    )


@pytest.mark.parametrize("name", ["monthly_trends", "top_customers", "recent_orders"])
def test_timestamps_are_parsed_once_without_python_udfs(plan, name):
    plan_text = plan(name)
    assert plan_text.count("as timestamp_ntz") == 1
    assert "Python" not in plan_text and "Arrow" not in plan_text


def test_xml_files_are_scanned_once(spark, plan):
    with counting_jobs(spark) as jobs:
        assert plan("read_order_files").count("FileScan") == 1
    assert not jobs


@pytest.mark.parametrize("name", ["customer_trajectory", "trajectory_summary"])
def test_trajectory_mobile_filter_is_pushed_down(plan, name):
    assert "EqualTo(mobile_number,9876500000)" in plan(name, mobile="9876500000")


def test_top_n_and_example_limits_apply_before_shuffle(plan):
    assert "TakeOrderedAndProject" in plan("top_spenders_table")
    assert re.search(r"WindowGroupLimit.*Partial", plan("consistency_issues"))


@pytest.mark.parametrize(
    "name", ["regional_revenue", "enrich_orders", "segment_by_region", "repeat_summary"]
)
def test_large_customer_tables_avoid_broadcast_and_cross_joins(plan, name):
    assert not re.search("Broadcast|Cartesian", plan(name))
