"""CLI tests using raw CSV and XML input files. All customers and orders are synthetic."""

import os
from pathlib import Path

import pytest

from tests.shops import make_customer_csv, make_order_xml
from tests.support import assert_rows_equal, read_csv_rows, read_json_documents
from tillsight.cli import main
from tillsight.queries import catalog
from tillsight.sources.store import Store

ASHA = ("CUST-1", "asha rao", "+91 98765 00001", "North")
RAVI = ("CUST-2", "RAVI", "9876500002", "South")
ORDERS = [
    ("ORD-1", "9876500001", "2024-01-05", "SKU-1", "1", "100"),
    ("ORD-2", "9876500001", "2025-06-20", "SKU-2", "2", "₹200"),
    ("ORD-3", "9876500002", "2025-06-30", "SKU-3", "1", "500"),
    ("ORD-4", "9876500002", "someday", "SKU-3", "1", "500"),
]
AS_OF = "--as-of=2025-07-01T06:00"


def drop(path: Path, text: str, day: int) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_text(text, encoding="utf-8")
    os.utime(path, (day * 86_400,) * 2)


@pytest.fixture
def drops(spark, tmp_path) -> list[str]:
    drop(
        tmp_path / "customers" / "first day.csv",
        make_customer_csv(ASHA, RAVI, delimiter=";"),
        day=20_000,
    )
    drop(tmp_path / "orders" / "first day.xml", make_order_xml(*ORDERS), day=20_000)
    return [f"--customers={tmp_path / 'customers'}", f"--orders={tmp_path / 'orders'}"]


def test_report_files_writes_kpis(drops, tmp_path):
    assert (
        main(
            [
                "report-files",
                *drops,
                f"--output={tmp_path / 'report'}",
                AS_OF,
                "--top-n=1",
            ]
        )
        == 0
    )
    (top_customer,) = read_csv_rows(tmp_path / "report" / "top_customers.csv")
    assert (top_customer["customer_name"], top_customer["total_spent"]) == (
        "Ravi",
        "500.0",
    )
    assert (
        read_json_documents(tmp_path / "report" / "summary.json")[0]["key_insights"][
            "retention_rate"
        ]
        == 50
    )


def test_clean_exports_enriched_orders(drops, tmp_path):
    assert main(["clean", *drops, f"--output={tmp_path / 'cleaned'}", AS_OF]) == 0
    enriched = read_csv_rows(tmp_path / "cleaned" / "enriched_orders.csv")
    assert sorted(row["customer_name"] for row in enriched) == [
        "Asha Rao",
        "Asha Rao",
        "Ravi",
    ]


def test_full_refresh_with_swapped_inputs_fails_before_writing(drops, tmp_path, capsys):
    swapped_args = (
        f"--customers={tmp_path / 'orders'}",
        f"--orders={tmp_path / 'customers'}",
    )
    assert (
        main(["load", *swapped_args, f"--store={tmp_path / 'store'}", "--full-refresh"])
        == 2
    )
    assert (
        "no valid record. Errors: {'file_missing_columns': 1}"
        in capsys.readouterr().err
    )
    assert not (tmp_path / "store").exists()


def test_watch_ingests_each_file_once_including_late_arrivals(spark, drops, tmp_path):
    command = ["watch", *drops, f"--store={tmp_path / 'store'}"]
    assert main(command) == 0
    drop(
        tmp_path / "orders" / "correction.xml",
        make_order_xml((*ORDERS[2][:5], "450")),
        day=20_001,
    )
    drop(tmp_path / "orders" / "late.xml", "<orders>", day=19_000)
    assert main(command) == 0
    store = Store(spark, str(tmp_path / "store"))
    assert_rows_equal(
        store.orders.read().select("total_amount"), [(100.0,), (200.0,), (450.0,)]
    )
    expected = [
        ("first day.xml", ["invalid_order_date_time"]),
        ("late.xml", ["file_malformed"]),
    ]
    assert_rows_equal(store.rejections.read().select("source_file", "errors"), expected)


def test_named_queries_run_on_tabulated_files(spark, drops, tmp_path):
    drop(
        tmp_path / "orders" / "correction.xml",
        make_order_xml((*ORDERS[2][:5], "450")),
        day=20_001,
    )
    assert main(["tabulate", *drops, f"--output={tmp_path / 'data'}"]) == 0
    latest_df = catalog()["dedupe_latest_orders"](spark, str(tmp_path / "data"))
    expected = [("ORD-1", 100.0, 1), ("ORD-2", 200.0, 1), ("ORD-3", 450.0, 2)]
    assert_rows_equal(
        latest_df.select("order_id", "total_amount", "record_count"), expected
    )


def test_named_query_accepts_parameters(spark, awkward, tmp_path):
    command = [
        "query",
        "top_spenders_table",
        f"--data={awkward}",
        f"--save={tmp_path}",
        "--count=2",
        "--days=400",
    ]
    assert main(command) == 0
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).select("spend_rank"), [(1,), (2,)]
    )


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, description in lines if description.endswith(".")] == list(
        catalog()
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (
            "clean --customers={0}/none.csv --orders={0}/none.xml --output={0}/out",
            "Cannot read the deliveries",
        ),
        (
            "watch --customers={0}/none --orders={0}/none --store={0}/store",
            "Cannot read the deliveries",
        ),
        (
            "report-store --store={0} --output={0}/out",
            "lacks these tables: customers, orders",
        ),
        ("export-database --store={0}", "Set DB_URL"),
        ("query mask_mobiles --data={0}", "Cannot read the table customer_feed"),
        ("query stream_drop_freshness --data={0}", "Cannot read the table order_feed"),
        ("query mask_mobiles --data={0} --days=3", "does not take --days"),
    ],
)
def test_invalid_input_exits_with_error_message(
    spark, tmp_path, capsys, arguments, message
):
    assert main(arguments.format(tmp_path).split()) == 2
    assert message in capsys.readouterr().err
