"""Test that streams produce the same tables regardless of input batching, failures and restarts."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import by_hand
from tests.shops import make_customer_csv, make_order_xml
from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    check_concurrently,
    counting_written_rows,
    connect_duckdb,
    create_df,
    get_physical_plan,
    stopped_before_publishing,
    read_table_rows,
    write_tables,
)
from tillsight import schemas
from tillsight.operators.validation import validate_customers
from tillsight.plans import loads
from tillsight.queries import catalog, sql, streams
from tillsight.queries.inputs import ShopTables
from tillsight.sources.store import Store
from tillsight.sources.tables import SCHEMAS, stream_table
from tillsight.streaming.alerts import with_window_totals
from tillsight.streaming.daily_drops import DailyDropLoader

# Maps each order feed stream to the last table it writes in a micro-batch.
FINAL_TABLES = {
    "stream_monthly_trends": "months",
    "stream_regional_revenue": "days",
    "stream_repeat_customers": "buyers",
    "stream_top_spenders": "lists",
    "stream_drop_freshness": "drops",
    "stream_order_alerts": "alerts",
}


def append_file(data_dir: Path, table: str, rows: list[tuple]) -> None:
    """Write the rows as a new Parquet part file in the table's directory."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(SCHEMAS[table], rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def split_into_thirds(data_dir: str, table: str) -> list[list[tuple]]:
    """Shuffle a table's rows and split them into three batches to simulate out-of-order arrival."""
    rows = read_table_rows(data_dir, table)
    random.Random(11).shuffle(rows)
    return [rows[start::3] for start in range(3)]


def remove_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit, simulating a crash after all writes but before Spark commits the batch."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for path in (checkpoint_dir / "commits").iterdir():
        if path.name.strip(".").partition(".")[0] == str(last_batch_id):
            path.unlink()


def assert_matches_daily_loads(job: DailyDropLoader, data_dir: str) -> None:
    customers, orders, rejected_customer_count, rejected_orders = (
        by_hand.simulate_daily_loads(data_dir)
    )
    assert_rows_equal(job.result(), orders)
    assert_rows_equal(
        job.store.customers.read().select(*schemas.CUSTOMER_FIELDS), customers
    )
    assert (
        job.refusals().filter("source = 'customers'").count() == rejected_customer_count
    )
    rejections = [
        (order.record.order_id, str(order.file_id), ["unknown_customer"])
        for order in rejected_orders
    ]
    assert_rows_equal(
        job.refusals()
        .filter("source = 'orders'")
        .select("fields.order_id", "file_id", "errors"),
        rejections,
    )


def daily_drops(spark, data_dir: Path, store: Store) -> DailyDropLoader:
    return DailyDropLoader(
        *[
            stream_table(spark, str(data_dir), name)
            for name in ("customer_files", "order_files")
        ],
        store,
    )


@pytest.mark.parametrize("name", FINAL_TABLES)
def test_feed_streams_handle_out_of_order_data_failures_and_replays(
    spark, awkward, tmp_path, name
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    first_batch, second_batch, third_batch = split_into_thirds(awkward, "order_feed")

    def append_and_run(records: list[tuple]):
        append_file(data_dir, "order_feed", records)
        return catalog()[name](spark, str(data_dir), output=str(output_dir))

    append_file(data_dir, "customer_feed", read_table_rows(awkward, "customer_feed"))
    append_and_run(first_batch)
    remove_last_commit(output_dir / "progress")
    append_and_run(second_batch)
    with stopped_before_publishing(FINAL_TABLES[name]):
        append_and_run(third_batch)
    assert_rows_equal(
        append_and_run([]), connect_duckdb(awkward).sql(sql.statement(name))
    )


def test_correction_removes_month_left_without_orders(spark, tmp_path):
    # Synthetic versions of one order; a stale version arrives last.
    for record_id, order_time, amount in [
        (1, "2025-06-30", "99999.9"),
        (3, "2025-07-01", "20.1"),
        (2, "2025-05-01", "30"),
    ]:
        record = (
            record_id,
            date(2025, 7, 2),
            "drop",
            "ORD-1",
            "9876500000",
            order_time,
            "SKU-1",
            "1",
            amount,
        )
        append_file(tmp_path, "order_feed", [record])
        trends_df = streams.stream_monthly_trends(
            spark, str(tmp_path), output=str(tmp_path / "output")
        )
    assert trends_df.collect() == [("2025-07", 1, 20.1, 1)]


def test_correction_can_raise_and_retract_alerts(spark, tmp_path):
    # Synthetic orders for one mobile number; the first and third are exactly one day apart.
    def ingest_and_get_alerts(first_id: int, *orders: tuple[str, str]) -> list:
        rows = [
            (order_id, "9876500000", order_time, "SKU-1", "1", "10.1")
            for order_id, order_time in orders
        ]
        records = [
            (record_id, date(2025, 7, 4), "drop", *row)
            for record_id, row in enumerate(rows, first_id)
        ]
        append_file(tmp_path, "order_feed", records)
        alerts_df = streams.stream_order_alerts(
            spark, str(tmp_path), output=str(tmp_path / "output")
        )
        return sorted(
            alerts_df.select("order_id", "window_orders", "window_amount").collect()
        )

    first_batch = (
        ("ORD-1", "2025-07-01 10:00:00"),
        ("ORD-2", "2025-07-02 09:00:00"),
        ("ORD-3", "2025-07-02 10:00:00"),
    )
    assert ingest_and_get_alerts(0, *first_batch) == [("ORD-3", 3, 30.3)]
    assert ingest_and_get_alerts(3, ("ORD-2", "2025-07-02 10:00:00")) == [
        ("ORD-2", 3, 30.3),
        ("ORD-3", 3, 30.3),
    ]
    assert ingest_and_get_alerts(4, ("ORD-1", "2025-07-01T09:59:59.999999")) == []


def test_window_totals_continue_across_hot_key_slices(spark, as_if_large):
    # Two orders per minute, so a one-hour window with inclusive bounds contains 122 orders.
    time_expr = "timestamp_ntz'2025-07-01' + make_dt_interval(0, 0, int(id DIV 2)) AS order_date_time"
    exprs = (
        "id",
        "string(id) AS order_id",
        "'9000000000' AS mobile_number",
        time_expr,
        "0.1d AS total_amount",
    )
    totals_df = with_window_totals(
        spark.range(40_000).selectExpr(*exprs), timedelta(hours=1)
    )
    expected_counts = [min(i // 2 * 2 + 2, 122) for i in range(40_000)]
    assert "_slice" in get_physical_plan(totals_df)
    actual = sorted(totals_df.select("id", "window_orders", "window_amount").collect())
    assert actual == [(i, count, count / 10) for i, count in enumerate(expected_counts)]


@pytest.mark.parametrize(
    "name",
    [
        "stream_monthly_trends",
        "stream_repeat_customers",
        "stream_order_alerts",
        "stream_regional_revenue",
    ],
)
def test_incremental_batch_writes_few_rows_without_rereading_customer_feed(
    spark, sample, tmp_path, name
):
    data_dir = tmp_path / "feeds"
    output_dir = tmp_path / "output"
    records = sorted(read_table_rows(sample, "order_feed"))
    append_file(data_dir, "customer_feed", read_table_rows(sample, "customer_feed"))
    append_file(data_dir, "order_feed", records[:-20])
    catalog()[name](spark, str(data_dir), output=str(output_dir))
    (data_dir / "customer_feed.parquet" / "part-0.parquet").write_text(
        "made unreadable for the test"
    )
    append_file(data_dir, "order_feed", records[-20:])
    with counting_written_rows(output_dir) as rows_written:
        assert_rows_equal(
            catalog()[name](spark, str(data_dir), output=str(output_dir)),
            connect_duckdb(sample).sql(sql.statement(name)),
        )
    # Exclude the "days" table, whose size is bounded by the number of calendar days.
    assert rows_written and rows_written.total() - rows_written["days"] < 150


def test_daily_drops_match_python_reference(spark, all_shops, tmp_path):
    def check(data_dir: str) -> None:
        output_dir = str(tmp_path / Path(data_dir).name)
        streams.stream_daily_drops(spark, data_dir, output_dir)
        assert_matches_daily_loads(
            daily_drops(spark, Path(data_dir), Store(spark, output_dir)), data_dir
        )

    check_concurrently(all_shops, check)


def test_incremental_daily_drop_avoids_full_table_rewrite(spark, sample, tmp_path):
    store = ShopTables(spark, sample).store_copy(str(tmp_path / "store"))
    for is_last_day in (False, True):
        for table in ("customer_files", "order_files"):
            files = [
                row
                for row in read_table_rows(sample, table)
                if (row[2] >= datetime(2025, 9, 30)) == is_last_day
            ]
            append_file(tmp_path / "drops", table, files)
        with counting_written_rows(tmp_path / "store") as rows_written:
            daily_drops(spark, tmp_path / "drops", store).catch_up()
    assert (
        0 < rows_written["orders"] < store.orders.read().count() / 20
        and rows_written["customers"] < 50
    )
    assert_matches_daily_loads(daily_drops(spark, tmp_path / "drops", store), sample)


def test_rejected_record_and_redelivery_preserve_all_customers(spark, tmp_path):
    # Synthetic customers: on day two Ravi's record has Asha's mobile number, and on day three Asha's is redelivered.
    asha = ("CUST-1", "Asha", "9876500001", "North")
    ravi = ("CUST-2", "Ravi", "9876500002", "South")
    daily_csvs = [
        make_customer_csv(asha, ravi),
        make_customer_csv((*ravi[:2], *asha[2:])),
        make_customer_csv(asha),
    ]

    def check(batches: tuple[str, ...]) -> None:
        data_dir = tmp_path / "-".join(batches)
        append_file(data_dir, "order_files", [])
        for batch in batches:
            files = [
                (day, "drop", datetime(2025, 7, 1 + day), daily_csvs[day])
                for day in map(int, batch)
            ]
            append_file(data_dir, "customer_files", files)
            job = daily_drops(spark, data_dir, Store(spark, str(data_dir / "store")))
            job.catch_up()
        assert_rows_equal(
            job.store.customers.read().select(*schemas.CUSTOMER_FIELDS), [asha, ravi]
        )
        assert_rows_equal(
            job.refusals().select("file_id", "errors"),
            [("1", ["mobile_of_another_customer"])],
        )

    check_concurrently([("012",), ("0", "1", "2"), ("2", "1", "0")], check)


def test_frequent_mobile_reassignments_match_daily_loads(spark, tmp_path, as_if_large):
    # Synthetic customers sharing a small pool of mobile numbers, in files whose IDs are unrelated to delivery dates.
    choice = random.Random(3).choice
    mobiles = [f"98765{i:05d}" for i in range(14)]
    content_factories = {
        "customer_files": lambda: make_customer_csv(
            *[
                (f"CUST-{choice(range(10))}", "Jo", choice(mobiles), "East")
                for _ in range(4)
            ]
        ),
        "order_files": lambda: make_order_xml(
            *[
                (
                    f"ORD-{choice(range(40))}",
                    choice(mobiles),
                    "2025-06-01",
                    "SKU-1",
                    "1",
                    "50",
                )
                for _ in range(4)
            ]
        ),
    }
    days = [datetime(2025, 7, day) for day in range(1, 9)]
    files = {
        table: [(file_id, "drop", choice(days), factory()) for file_id in range(21)]
        for table, factory in content_factories.items()
    }
    reference_dir = write_tables(tmp_path / "whole", **files)
    store = Store(spark, str(tmp_path / "store"))
    for first_day, last_day in [(5, 8), (3, 4), (1, 2)]:
        for table, rows in files.items():
            append_file(
                tmp_path,
                table,
                [row for row in rows if first_day <= row[2].day <= last_day],
            )
        daily_drops(spark, tmp_path, store).catch_up()
    assert_matches_daily_loads(daily_drops(spark, tmp_path, store), reference_dir)


def test_daily_drops_handle_out_of_order_data_failures_and_replays(
    spark, awkward, tmp_path
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "store"
    single_run_dir = tmp_path / "at-once"
    first_batch, second_batch, third_batch = zip(
        split_into_thirds(awkward, "customer_files"),
        split_into_thirds(awkward, "order_files"),
    )

    def append_and_run(customer_files: list[tuple], order_files: list[tuple]):
        append_file(data_dir, "customer_files", customer_files)
        append_file(data_dir, "order_files", order_files)
        return streams.stream_daily_drops(spark, str(data_dir), output=str(output_dir))

    for table in ("stored_customers", "stored_orders"):
        append_file(data_dir, table, read_table_rows(awkward, table))
    with stopped_before_publishing("orders"):
        append_and_run(*first_batch)
    append_and_run(*second_batch)
    remove_last_commit(output_dir / "daily_drops" / "progress")
    with stopped_before_publishing("order_journal"):
        append_and_run([], third_batch[1])
    append_and_run(third_batch[0], [])

    streams.stream_daily_drops(spark, awkward, output=str(single_run_dir))
    store = Store(spark, str(output_dir))
    expected = Store(spark, str(single_run_dir))
    assert_rows_equal(store.customers.read(), expected.customers.read())
    assert_rows_equal(
        store.rejections.read().drop("rejected_at"),
        expected.rejections.read().drop("rejected_at"),
    )
    assert_matches_daily_loads(daily_drops(spark, data_dir, store), awkward)


def test_audit_timestamps_match_first_and_last_delivery_for_any_batching(
    spark, tmp_path
):
    # A synthetic customer and order, each delivered on two days.
    delivery_times = datetime(2025, 7, 2), datetime(2025, 7, 3)
    content_by_table = {
        "customer_files": make_customer_csv(("CUST-1", "Asha", "9876500001", "North")),
        "order_files": make_order_xml(
            ("ORD-1", "9876500001", "2025-07-01", "SKU-1", "1", "50")
        ),
    }

    def check(batches: list[list[int]]) -> None:
        data_dir = tmp_path / f"data-{len(batches)}"
        store = Store(spark, str(tmp_path / f"store-{len(batches)}"))
        for batch in batches:
            for table, content in content_by_table.items():
                append_file(
                    data_dir,
                    table,
                    [
                        (file_id, "drop", delivery_times[file_id], content)
                        for file_id in batch
                    ],
                )
            daily_drops(spark, data_dir, store).catch_up()
        for table in (store.customers, store.orders):
            assert_rows_equal(
                table.read().select("created_at", "updated_at"), [delivery_times]
            )

    check_concurrently([[[0, 1]], [[0], [1]]], check)


def test_daily_drops_respect_upserts_from_other_loads(spark, tmp_path):
    # A synthetic customer whose mobile number changes, and one order for each number.
    load_time = datetime(2025, 7, 2)
    data_dir = tmp_path / "data"
    store = Store(spark, str(tmp_path / "store"))
    append_file(
        data_dir,
        "customer_files",
        [
            (
                1,
                "a.csv",
                load_time,
                make_customer_csv(("CUST-1", "Asha", "9876500001", "North")),
            )
        ],
    )
    append_file(data_dir, "order_files", [])
    job = daily_drops(spark, data_dir, store)
    job.catch_up()

    updated_customer = (
        1,
        load_time.date(),
        "b.csv",
        "CUST-1",
        "Asha",
        "9876500002",
        "East",
    )
    correction_df = create_df(spark, schemas.CUSTOMER_FEED, [updated_customer])
    loads.upsert_customers(
        Store(spark, store.path), validate_customers(correction_df), load_time
    )
    new_mobile_order = ("ORD-1", "9876500002", "2025-07-01", "SKU-1", "1", "50")
    old_mobile_order = ("ORD-2", "9876500001", "2025-07-01", "SKU-1", "1", "50")
    append_file(
        data_dir,
        "order_files",
        [(1, "a.xml", load_time, make_order_xml(new_mobile_order, old_mobile_order))],
    )
    assert_rows_equal(job.catch_up().select("order_id", "file_id"), [("ORD-1", 1)])
    assert_rows_equal(
        store.customers.read().select("customer_id", "region"), [("CUST-1", "East")]
    )
