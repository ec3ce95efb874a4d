"""Tests for store loads and maintenance, checked against the same rules in plain Python."""

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from tests.shops import LOADED_AT, make_customer_row, make_order_row
from tests.support import (
    assert_rows_equal,
    counting_written_rows,
    create_df,
    stopped_before_publishing,
    read_table_rows,
)
from tillsight import schemas
from tillsight.operators.periods import Lookback
from tillsight.plans import loads, retention, snapshots
from tillsight.plans.intake import Intake
from tillsight.queries import sql
from tillsight.queries.inputs import ShopTables
from tillsight.sources.store import Store, with_order_month
from tillsight.sources.tables import UnreadableInputError
from tillsight.sources.versioned import find_unreferenced_folders

NOW = datetime(2025, 4, 2, 6)
ASHA, RAVI, NEW, NOBODY = (f"987650000{number}" for number in range(4))
CUSTOMERS = [make_customer_row(1, ASHA), make_customer_row(2, RAVI)]
ORDERS = [
    make_order_row(month, ASHA, datetime(2025, month, 15), 100.0) for month in (1, 2, 3)
]


@pytest.fixture
def store(spark, tmp_path) -> Store:
    store = Store(spark, str(tmp_path / "store"))
    store.customers.replace(create_df(spark, schemas.STORED_CUSTOMERS, CUSTOMERS))
    store.orders.replace(
        with_order_month(create_df(spark, schemas.STORED_ORDERS, ORDERS))
    )
    return store


@pytest.fixture
def delivery(spark) -> Intake:
    """Return synthetic records that exercise each key constraint."""
    customers = [
        ("CUST-003", "takes a stored mobile", ASHA, "East"),
        ("CUST-002", "changes mobile", NEW, "West"),
        ("CUST-004", "comes second", NEW, "West"),
        ("CUST-005", "lives elsewhere", NOBODY, "Mars"),
    ]
    orders = [
        ("ORD-0002", ASHA, "2025-04-01", "SKU-2", "1", "50"),
        ("ORD-0002", NOBODY, "2025-04-01", "SKU-2", "1", "60"),
        ("ORD-0009", NEW, "2025-03-31", "SKU-2", "1", "70"),
        ("ORD-0010", RAVI, "2025-04-01", "SKU-2", "1", "80"),
    ]
    return make_intake(spark, customers, orders)


def make_intake(spark, customers: list[tuple], orders: list[tuple]) -> Intake:
    feeds = [
        create_df(
            spark,
            schema,
            [
                (record_id, NOW.date(), "drop", *record)
                for record_id, record in enumerate(records)
            ],
        )
        for schema, records in (
            (schemas.CUSTOMER_FEED, customers),
            (schemas.ORDER_FEED, orders),
        )
    ]
    return Intake.from_records(*feeds)


def contents(store: Store) -> tuple[list, list]:
    reopened = Store(store.spark, store.path)
    return sorted(reopened.customers.read().collect()), sorted(
        reopened.orders.read().drop("order_month").collect()
    )


def test_merge_enforces_key_constraints_and_records_rejections(store, delivery):
    january_files, march_files = (
        store.orders.read([month]).inputFiles() for month in ("2025-01", "2025-03")
    )
    metrics_df = loads.load(store, delivery, NOW)
    assert_rows_equal(
        metrics_df, [("customers", 0, 1, 2, 2, None), ("orders", 1, 1, 2, 4, 320.0)]
    )

    updated_order = (
        "ORD-0002",
        ASHA,
        datetime(2025, 4, 1),
        "SKU-2",
        1,
        50.0,
        LOADED_AT,
        NOW,
    )
    inserted_order = (
        "ORD-0009",
        NEW,
        datetime(2025, 3, 31),
        "SKU-2",
        1,
        70.0,
        NOW,
        NOW,
    )
    updated_customer = ("CUST-002", "Changes Mobile", NEW, "West", LOADED_AT, NOW)
    assert contents(store) == (
        [CUSTOMERS[0], updated_customer],
        [ORDERS[0], updated_order, ORDERS[2], inserted_order],
    )
    assert store.orders.partitions == {"2025-01", "2025-03", "2025-04"}
    assert store.orders.read(["2025-01"]).inputFiles() == january_files
    assert set(store.orders.read(["2025-03"]).inputFiles()) > set(march_files)
    assert_rows_equal(
        store.rejections.read().select(
            "source",
            "record_id",
            "stage",
            "errors",
            "fields.mobile_number",
            "rejected_at",
        ),
        [
            ("customers", 0, "load", ["mobile_of_another_customer"], ASHA, NOW),
            ("customers", 2, "load", ["mobile_claimed_earlier"], NEW, NOW),
            ("customers", 3, "validation", ["invalid_region"], NOBODY, NOW),
            ("orders", 1, "load", ["unknown_customer"], NOBODY, NOW),
            ("orders", 3, "load", ["unknown_customer"], RAVI, NOW),
        ],
    )


def test_interrupted_merge_is_atomic_per_table_and_retry_is_idempotent(store, delivery):
    with stopped_before_publishing("orders"):
        loads.load(store, delivery, NOW)
    customers, orders = contents(store)
    assert orders == ORDERS
    loads.load(Store(store.spark, store.path), delivery, NOW)
    merged = contents(store)
    assert merged[0] == customers and len(merged[1]) == 4
    loads.load(Store(store.spark, store.path), delivery, NOW)
    assert contents(store) == merged


def test_redelivery_with_later_timestamp_is_treated_as_new_load(store, delivery):
    tomorrow = NOW + timedelta(days=1)
    loads.load(store, delivery, NOW)
    metrics_df = loads.load(store, delivery, tomorrow).select(
        "entity", "inserted", "updated"
    )
    assert_rows_equal(metrics_df, [("customers", 0, 1), ("orders", 0, 2)])
    assert {row.updated_at for row in contents(store)[1]} == {LOADED_AT, tomorrow}


def test_upsert_across_all_months_does_not_rewrite_partitions(spark, sample, tmp_path):
    store = ShopTables(spark, sample).store_copy(str(tmp_path))
    stored_orders = read_table_rows(sample, "stored_orders")
    for table in (store.customers, store.orders):
        table.replace(table.initial)
    customer = read_table_rows(sample, "stored_customers")[0]
    orders_to_update = {row[2].strftime("%Y-%m"): row for row in stored_orders}.values()
    orders = [
        (row[0], customer[2], str(row[2].date()), "SKU-1", "1", "11")
        for row in orders_to_update
    ]
    delivery = make_intake(spark, [customer[:4]], orders)
    with counting_written_rows(tmp_path) as rows_written:
        loads.load(store, delivery, NOW)
    assert +rows_written == {"customers": 2, "orders": 2 * len(orders_to_update)}
    expected_amounts = {row[0]: row[5] for row in stored_orders} | {
        row[0]: 11.0 for row in orders_to_update
    }
    assert_rows_equal(
        store.orders.read().select("order_id", "total_amount"), expected_amounts.items()
    )


def test_full_refresh_replaces_all_existing_data(store, delivery):
    snapshots.take_snapshot(store, Lookback(NOW))
    metrics_df = loads.load(store, delivery, NOW, incremental=False)
    assert_rows_equal(
        metrics_df, [("customers", 2, 0, 1, 2, None), ("orders", 2, 0, 2, 2, 120.0)]
    )
    expected_counts = {
        "customers": 2,
        "orders": 2,
        "kpi_summary": 0,
        "kpi_entries": 0,
        "rejections": 4,
    }
    assert_rows_equal(loads.table_stats(store), expected_counts.items())


def test_verify_store_raises_on_missing_tables(spark, tmp_path):
    with pytest.raises(UnreadableInputError, match="customers, orders, kpi_summary"):
        loads.verify_store(Store(spark, str(tmp_path)), NOW)


def test_purge_retains_orders_at_cutoff_and_rewrites_only_cutoff_partition(store):
    retention_window = Lookback(ORDERS[1][2] + timedelta(days=10), days=10)
    march_files = store.orders.read(["2025-03"]).inputFiles()
    with stopped_before_publishing("orders"):
        retention.purge_orders(store, retention_window)
    assert contents(store) == (CUSTOMERS, ORDERS)

    retained_months = [("2025-02", 0, 1, 100.0), ("2025-03", 0, 1, 100.0)]
    assert_rows_equal(
        retention.purge_orders(store, retention_window),
        [("2025-01", 1, 0, 0.0), *retained_months],
    )
    assert contents(store) == (CUSTOMERS, ORDERS[1:])
    assert store.orders.read(["2025-03"]).inputFiles() == march_files
    assert "order_month=2025-01" in [
        Path(folder).name
        for folder in find_unreferenced_folders(store.spark, store.path)
    ]

    version_after_purge = store.orders.version
    assert_rows_equal(retention.purge_orders(store, retention_window), retained_months)
    assert store.orders.version == version_after_purge


def test_snapshot_rerun_overwrites_only_matching_timestamp(store):
    tomorrow = NOW + timedelta(days=1)
    for as_of, limit in [(NOW, 10), (tomorrow, 10), (NOW, 0)]:
        snapshots.take_snapshot(store, Lookback(as_of), limit)
    rows = Store(store.spark, store.path).kpi_summary.read().collect()
    assert Counter(row.calculation_date for row in rows) == {NOW: 4, tomorrow: 4}
    top_spender_counts = {
        row.calculation_date: row.result_count
        for row in rows
        if row.kpi_name == "top_spenders"
    }
    assert top_spender_counts == {NOW: 0, tomorrow: 1}
