"""Test hand-calculated results on synthetic data: ties, missing months, a single region, rounding and bin edges."""

from datetime import date, datetime, timedelta
from fractions import Fraction
from itertools import permutations
from math import log, sqrt

import pytest

from tests.shops import LOADED_AT, make_customer_row, make_order_row
from tests.support import assert_rows_equal, check_concurrently, create_df, write_tables
from tillsight.functions.money import money_sum
from tillsight.queries import catalog

A, B, C, D, X = (f"987650000{i}" for i in range(5))
CUTOFF = datetime(2025, 3, 2, 6)
EARLY = datetime(2025, 3, 10, 18)
LATE = datetime(2025, 3, 13, 6)

# Revenue: North 600 from 5 orders, South 600 from 2, the unknown customer 300 from 1. No orders in January or February.
CUSTOMERS = [
    make_customer_row(1, A, "North", "Asha Raghavan"),
    make_customer_row(2, B, "North", "Bala Reddy"),
    make_customer_row(3, C, "South", "Chitra"),
    make_customer_row(4, D, "East", "Dev"),
]
ORDERS = [
    make_order_row(1, A, datetime(2024, 11, 5), 100.0),
    make_order_row(2, B, datetime(2024, 11, 30, 23, 59), 100.0),
    make_order_row(3, C, datetime(2024, 12, 1), 300.0),
    make_order_row(4, A, EARLY, 50.0),
    make_order_row(5, A, LATE, 250.0),
    make_order_row(6, B, CUTOFF, 100.0),
    make_order_row(7, C, CUTOFF - timedelta.resolution, 300.0),
    make_order_row(8, X, LATE, 300.0),
]
DETAILS = {
    "TOKEN": None,
    "phone": A,
    "Phone": "123",
    "mobile_number": None,
    "key ": "x",
}
TOTALS = (1500.0, 8, 500.0, 8 / 3)
HEADLINE = (3, 1200.0, 3, 3, "North")


def make_feed_rows(records: list[tuple]) -> list[tuple]:
    return [
        (record_id, date(2025, 7, 2), "drop", *record)
        for record_id, record in enumerate(records)
    ]


def write_shop_dataset(
    data_dir, amounts_by_mobile: dict[str, list[float]], customers: int = 0
) -> str:
    """Write same-day orders with the given amounts per mobile, plus North customers for the first few mobiles."""
    purchases = [
        (mobile, amount)
        for mobile, amounts in amounts_by_mobile.items()
        for amount in amounts
    ]
    order_rows = [
        make_order_row(i, mobile, LATE, amount)
        for i, (mobile, amount) in enumerate(purchases)
    ]
    customer_rows = [make_customer_row(i, f"98765{i:05d}") for i in range(customers)]
    return write_tables(
        data_dir, stored_orders=order_rows, stored_customers=customer_rows
    )


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    orders = [
        ("ORD-1", A, "2025-06-01", "SKU-1", "1", "100"),
        ("ORD-1", A, "2025-07-01", "SKU-1", "1", "150"),
        ("ORD-2", A, "2025-06-02", "SKU-1", "1", "200"),
        ("ORD-2", X, "2025-06-03", "SKU-1", "1", "50"),
        ("ORD-3", A, "2025-05-01", "SKU-1", "1", "0"),
        ("ORD-4", A, "2025-02-30", "SKU-1", "1", "-20"),
        ("ORD-5", A, None, "SKU-1", "1", "free"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        stored_customers=CUSTOMERS,
        stored_orders=ORDERS,
        customer_feed=make_feed_rows(
            [
                ("CUST-1", "Asha", A, "North"),
                ("CUST-2", " ", X, None),
                ("CUST-3", "Jo", X, "\t"),
            ]
        ),
        order_feed=make_feed_rows(orders),
        issue_reports=[(LOADED_AT, "a", list(DETAILS.items()))],
    )


def test_percentages_round_half_to_even(spark, tmp_path):
    data_dir = write_shop_dataset(tmp_path / "rate", {A: [10.0, 10.0]}, customers=32)
    assert catalog()["repeat_summary"](spark, data_dir).first().repeat_rate == 3.12
    orders = [
        make_order_row(1, A, datetime(2025, 1, 1), 800.0),
        make_order_row(2, A, datetime(2025, 2, 1), 795.0),
    ]
    growth_df = catalog()["growth_metrics"](
        spark, write_tables(tmp_path / "growth", stored_orders=orders)
    )
    expected = [("revenue", -0.62, 0.0, "decreasing"), ("orders", 0.0, 0.0, "stable")]
    assert_rows_equal(
        growth_df.select("measure", "latest_growth_pct", "volatility", "direction"),
        expected,
    )


def test_metrics_handle_single_region_and_constant_order_count(spark, tmp_path):
    data_dir = write_shop_dataset(
        tmp_path, {A: [10.0, 20.0], B: [30.0, 40.0]}, customers=2
    )
    expected = {
        "regional_metrics": [(1, 0.0, 0.0, 100.0, 100.0, 100.0, None, 1.0, 2.0, 4.0)],
        "compare_regions": [],
        "growth_metrics": [],
        "spend_vs_orders_fit": [(2, None, None)],
        "order_count_histogram": [
            (0, 1.5, 11 / 6, 0),
            (1, 11 / 6, 13 / 6, 2),
            (2, 13 / 6, 2.5, 0),
        ],
    }
    check_concurrently(
        expected,
        lambda name: assert_rows_equal(
            catalog()[name](spark, data_dir), expected[name]
        ),
    )


def test_histogram_bins_exclude_upper_edge_except_last_bin(spark, tmp_path):
    data_dir = write_shop_dataset(
        tmp_path,
        {
            mobile: [10.0] * count
            for mobile, count in {A: 2, B: 4, C: 8, D: 8, X: 1}.items()
        },
    )
    expected_bins = [(0, 2.0, 4.0, 1), (1, 4.0, 6.0, 1), (2, 6.0, 8.0, 2)]
    assert_rows_equal(
        catalog()["order_count_histogram"](spark, data_dir), expected_bins
    )
    assert_rows_equal(
        catalog()["spend_vs_orders_fit"](spark, data_dir), [(4, 10.0, 0.0)]
    )


def test_equal_totals_tie_regardless_of_summation_order(spark, tmp_path, as_if_large):
    splits = [*permutations([100.1, 200.2, 300.3]), (600.59, 0.01), (600.595, 0.005)]
    amounts = {f"98765{i:05d}": list(split) for i, split in enumerate(splits)}
    data_dir = write_shop_dataset(tmp_path, amounts, customers=len(amounts))
    segments = catalog()["customer_segments"](spark, data_dir).collect()
    assert sorted(segments) == [(mobile, 600.6, "VIP") for mobile in amounts]
    assert catalog()["spending_summary"](spark, data_dir).first().top_mobile == A
    for name in ("top_spenders_table", "top_repeat_spenders"):
        assert_rows_equal(
            catalog()[name](spark, data_dir).select("spend_rank", "mobile_number"),
            enumerate(amounts, 1),
        )


def test_money_sum_matches_decimal_arithmetic_and_handles_huge_amounts(spark):
    groups = [
        text.split()
        for text in (
            "0.1 " * 1000,
            "1.005 -0.0049 7",
            "1.7e308 12.5",
            "1e300 0.07 -1e300",
        )
    ]
    groups.append(["8e12", "0.01"])
    df = create_df(
        spark,
        "id int, amount double",
        [(i, float(text)) for i, group in enumerate(groups) for text in group],
    )
    sums = df.repartition(3).groupBy("id").agg(money_sum("amount")).collect()
    assert dict(sums) == {
        i: float(sum(map(Fraction, group))) for i, group in enumerate(groups)
    }


def test_anomaly_requires_exceeded_threshold_and_nonzero_baseline_variance(
    spark, tmp_path
):
    revenue_by_day = {1: 10.0, 2: 20.0, 3: 30.0, 4: 50.0, 5: 200.0, 9: 5.0}
    orders = [
        make_order_row(day, A, datetime(2025, 1, day), amount)
        for day, amount in revenue_by_day.items()
    ]
    orders.append(make_order_row(0, X, datetime(2025, 1, 6), 7.0))
    data_dir = write_tables(tmp_path, stored_orders=orders, stored_customers=CUSTOMERS)
    rows = catalog()["revenue_anomalies"](spark, data_dir, days=3).collect()
    actual = {(row.region, row.order_date.day): row[2:] for row in rows}
    assert sorted(actual) == [
        (region, day) for region in ("North", "Unknown") for day in range(4, 10)
    ]
    assert actual["North", 4] == (50.0, 20.0, 10.0, 3.0, False)
    assert actual["North", 9] == (5.0, 0.0, 0.0, None, False)
    assert [key for key, row in actual.items() if row[-1]] == [("North", 5)]
