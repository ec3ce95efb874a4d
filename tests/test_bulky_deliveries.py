"""Tests that Python worker memory stays bounded on large deliveries. All test data is synthetic."""

import tracemalloc
from collections.abc import Iterator

import pyarrow as pa
import pytest

from tests.shops import HOT_MOBILE, LOADED_AT, make_customer_csv, make_order_xml
from tests.support import assert_rows_equal, settings, write_tables
from tillsight.queries import files, streams
from tillsight.runtime import sizes
from tillsight.schemas import ORDER_FIELDS
from tillsight.sources import order_xml as xml_source

MB = 1024 * 1024
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ORDERS = [
    (f"ORD-{n}", HOT_MOBILE, "2025-09-10", "SKU-1", "1", "100") for n in range(100)
]


@pytest.fixture
def bulky(spark, tmp_path, monkeypatch) -> Iterator[str]:
    """Yield a dataset with 25 MB of order files for one task, which fails on an oversized input or output batch."""
    parse_batches = xml_source._parse_batches

    def check_batch_size(batch: pa.RecordBatch) -> pa.RecordBatch:
        if batch.nbytes > 13 * MB:
            raise AssertionError(f"The worker got {batch.nbytes} bytes at once.")
        return batch

    def parse_with_checks(
        batches: Iterator[pa.RecordBatch], fields: tuple[str, ...]
    ) -> Iterator[pa.RecordBatch]:
        for parsed in parse_batches(map(check_batch_size, batches), fields):
            if len(parsed) > 4:
                raise AssertionError(f"The worker parsed {len(parsed)} files at once.")
            yield parsed

    monkeypatch.setattr(xml_source, "_parse_batches", parse_with_checks)
    monkeypatch.setattr(sizes, "_cores", lambda df: 1)
    customer_files = [
        (
            0,
            "c.csv",
            LOADED_AT,
            make_customer_csv(("CUST-1", "Asha Rao", HOT_MOBILE, "North")),
        )
    ]
    order_files = [
        (n, f"{n}.xml", LOADED_AT, make_order_xml(order).ljust(MB // 4))
        for n, order in enumerate(ORDERS)
    ]
    with settings(spark, {BATCH_SETTING: spark.conf.get(BATCH_SETTING)}):
        spark.conf.unset(BATCH_SETTING)
        yield write_tables(
            tmp_path, customer_files=customer_files, order_files=order_files
        )


def test_parser_peak_memory_does_not_scale_with_file_count():
    def measure_peak_memory(file_count: int) -> int:
        batch = pa.record_batch({"file_text": [make_order_xml(*ORDERS)] * file_count})
        tracemalloc.start()
        try:
            parsed_batches = xml_source._parse_batches(iter([batch]), ORDER_FIELDS)
            assert sum(
                len(parsed["orders"].flatten()) for parsed in parsed_batches
            ) == file_count * len(ORDERS)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(600) < 1.5 * measure_peak_memory(150)


def test_batch_slicing_keeps_orders_aligned_with_source_files():
    widths = [0, 3 * MB, MB // 2, MB // 2, MB, 0]
    texts = [
        text
        for order, width in zip(ORDERS, widths)
        for text in (make_order_xml(order).ljust(width), None, "")
    ]
    batch = pa.record_batch({"file_id": range(len(texts)), "file_text": texts})
    parsed = pa.Table.from_batches(
        xml_source._parse_batches(iter([batch[:0], batch[:4], batch[4:]]), ORDER_FIELDS)
    )
    assert parsed["file_id"].to_pylist() == list(range(len(texts)))
    assert parsed["orders"].to_pylist() == [
        records for order in ORDERS[:6] for records in ([list(order)], [], [])
    ]


def test_session_batch_size_is_not_overridden(spark, bulky):
    spark.conf.set(BATCH_SETTING, "2m")
    assert files.read_order_files(spark, bulky).count() == len(ORDERS)
    assert spark.conf.get(BATCH_SETTING) == "2m"


def test_delivery_report_handles_large_delivery(spark, bulky):
    order_rows = [("orders", n, f"{n}.xml", 1, 0, False) for n in range(len(ORDERS))]
    assert_rows_equal(
        files.delivery_report(spark, bulky),
        [("customers", 0, "c.csv", 1, 0, False), *order_rows],
    )


def test_read_order_files_handles_large_delivery(spark, bulky):
    assert_rows_equal(
        files.read_order_files(spark, bulky),
        [(n, 1, *order) for n, order in enumerate(ORDERS)],
    )


def test_audit_order_files_handles_large_delivery(spark, bulky):
    assert_rows_equal(
        files.audit_order_files(spark, bulky),
        [(n, "accepted", "orders", 1) for n in range(len(ORDERS))],
    )


def test_stream_daily_drops_handles_large_delivery(spark, bulky):
    stored_df = streams.stream_daily_drops(spark, bulky).select("file_id", "order_id")
    assert_rows_equal(stored_df, [(n, order[0]) for n, order in enumerate(ORDERS)])
