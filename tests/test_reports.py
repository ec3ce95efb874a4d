"""Test the reports and their output files."""

import json
from collections import Counter
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from tests import by_hand
from tests.support import (
    assert_rows_equal,
    check_concurrently,
    connect_duckdb,
    create_df,
    read_json_documents,
)
from tillsight import schemas
from tillsight.kpis import document
from tillsight.kpis.analysis import Analysis
from tillsight.operators.validation import coerce_orders
from tillsight.plans.store_report import report_store
from tillsight.quality.reports import assess_quality
from tillsight.queries import quality, sql
from tillsight.queries.inputs import DROPS_PERIOD, STORE_PERIOD, ShopTables
from tillsight.sources.exports import read_csv, write_csv

# Maps each KPI to its list field in the document and the key, order count and revenue columns of each entry.
ENTRY_COLUMNS = {
    "repeat_customers": ("customers", "mobile_number", "order_count", "total_spent"),
    "monthly_trends": ("months", "period", "total_orders", "total_revenue"),
    "regional_revenue": ("regions", "region", "total_orders", "total_revenue"),
    "top_customers": ("customers", "mobile_number", "order_count", "total_spent"),
}


@pytest.fixture
def analysis(spark, awkward) -> Analysis:
    tables = ShopTables(spark, awkward)
    return Analysis(tables.customers(), tables.orders(), STORE_PERIOD)


def run_reference_sql(data_dir: str, query_name: str):
    return connect_duckdb(data_dir).sql(sql.statement(query_name))


def select_columns(rows: list[dict], columns: list[str]) -> list[tuple]:
    return [tuple(row[name] for name in columns) for row in rows]


def reference_file_kpis(data_dir: str) -> dict[str, list[tuple]]:
    region_by_mobile = {
        customer.mobile: customer.region
        for customer, *_ in by_hand.read_valid_customers(data_dir)
    }
    orders = [entry.record for entry in by_hand.read_valid_orders(data_dir)]
    recent_totals = by_hand.totals(
        [order for order in orders if order.time >= DROPS_PERIOD.cutoff],
        lambda order: order.mobile,
    )
    return {
        "repeat_customers": [
            entry
            for entry in by_hand.totals(orders, lambda order: order.mobile)
            if entry[1] > 1
        ],
        "monthly_trends": by_hand.totals(
            orders, lambda order: order.time.isoformat()[:7]
        ),
        "regional_revenue": by_hand.totals(
            orders, lambda order: region_by_mobile.get(order.mobile, "Unknown")
        ),
        "top_customers": sorted(recent_totals, key=lambda entry: (-entry[2], entry[0]))[
            :10
        ],
    }


def test_csv_export_round_trips_edge_case_values(spark, tmp_path):
    schema = "text string, time timestamp_ntz, amount double"
    texts = [
        None,
        "007",
        ' a, "b" ',
        "line\nbreak\r\nand\rreturn",
        "back\\slash\\",
        "#hash",
        "₹ आशा",
        "null",
        "text",
    ]
    texts += ["", "\0", "a\0b", '\\"', '""', "\ufeffmark", "a\u2028b"]
    rows = [(text, datetime(1, 1, 1, 0, 0, 0, 1), 0.1 + 0.2) for text in texts] + [
        (None, None, None)
    ]
    rows += [
        ("gap", datetime(1582, 10, 10), 1e-7),
        ("x" * 100_000, datetime(2025, 3, 9, 2, 30), 2e14),
    ]
    write_csv(create_df(spark, schema, rows), str(tmp_path / "export.csv"))
    assert Counter(
        read_csv(spark, str(tmp_path / "export.csv"), schema).collect()
    ) == Counter(rows)


def test_store_report_lists_every_repeat_customer(analysis, awkward, tmp_path):
    report_store(analysis, str(tmp_path), page_size=7)
    pages = sorted(
        read_json_documents(tmp_path / "kpi_results.json"),
        key=lambda page: page["page"],
    )
    customers = [
        customer
        for page in pages
        for customer in page["kpi_results"]["repeat_customers"]["customers"]
    ]
    expected = run_reference_sql(awkward, "repeat_customers_table")
    assert len(pages) > 2 and [
        customer["order_rank"] for customer in customers
    ] == list(range(1, len(customers) + 1))
    assert_rows_equal(select_columns(customers, expected.columns), expected)


def test_document_paginates_repeat_customers(analysis):
    pages = (
        document.build_document(
            document.build_sections(analysis, page_size=7), STORE_PERIOD
        )
        .orderBy("page")
        .collect()
    )
    first_page_section = pages[0].repeat_customers
    ranks = [
        customer.spend_rank
        for page in pages
        for customer in page.repeat_customers.customers
    ]
    assert ranks == list(range(1, first_page_section.summary.repeat_customers + 1))
    assert first_page_section.page_count == len(pages) > 1
    assert [page.monthly_trends is None for page in pages] == [False] + [True] * (
        len(pages) - 1
    )


def test_processing_summary_nests_quality_query_results(spark, all_shops):
    def check(data_dir: str) -> None:
        summary = quality.processing_summary(spark, data_dir).first()
        assert_rows_equal(
            [summary.customers], run_reference_sql(data_dir, "customer_quality")
        )
        assert_rows_equal(
            [summary.orders], run_reference_sql(data_dir, "order_quality")
        )
        assert_rows_equal(
            [summary.coverage], run_reference_sql(data_dir, "integrity_and_coverage")
        )
        assert_rows_equal(
            summary.consistency_issues,
            run_reference_sql(data_dir, "consistency_issues"),
        )
        assert summary.is_consistent == (not summary.consistency_issues)

    check_concurrently(all_shops, check)


def test_quality_score_penalizes_missing_names_and_invalid_amounts(spark):
    # Synthetic, unvalidated records.
    customers_df = create_df(
        spark, schemas.CUSTOMERS, [("CUST-1", None, "9876500000", "North")]
    )
    raw_orders = [
        (f"ORD-{amount}", "9876500000", "soon", "SKU-1", "1", amount)
        for amount in ("free", "-5", "20")
    ]
    quality_df = assess_quality(
        customers_df,
        coerce_orders(
            create_df(
                spark, schemas.build_string_schema(schemas.ORDER_FIELDS), raw_orders
            )
        ),
    )
    columns = "missing_dates", "median_amount", "score", "grade", "recommendations"
    assert_rows_equal(
        quality_df.select(*columns),
        [(3, 0.0, 80, "Fair", ["correct_negative_amounts"])],
    )
