"""Tests for file ingestion. All input files are synthetic, and many are deliberately malformed."""

import os
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from tests import by_hand
from tests.shops import LOADED_AT, make_order_xml
from tests.support import (
    assert_rows_equal,
    check_concurrently,
    connect_duckdb,
    read_table_rows,
    write_tables,
)
from tillsight.plans.intake import Intake
from tillsight.queries import files, sql
from tillsight.runtime import sizes
from tillsight.sources.deliveries import file_stats, read_deliveries
from tillsight.sources.order_xml import _split_document
from tillsight.sources.tables import UnreadableInputError, read_table

HEADER = "customer_id,customer_name,mobile_number,region"


def make_file_rows(texts: list[str | None]) -> list[tuple]:
    return [
        (file_id, f"drop-{file_id}", LOADED_AT, text)
        for file_id, text in enumerate(texts)
    ]


def assert_read_matches_reference(spark, folder: str) -> None:
    csv_files = read_table_rows(folder, "customer_files")
    xml_files = read_table_rows(folder, "order_files")
    customers = [
        (file_id, *record)
        for file_id, *_, text in csv_files
        for record in by_hand.parse_csv_records(text)
    ]
    orders = [
        (file_id, *record)
        for file_id, *_, text in xml_files
        for record in by_hand.parse_xml_records(text)
    ]
    audit_rows = [
        (file_id, *by_hand.validate_xml(text)) for file_id, *_, text in xml_files
    ]
    assert_rows_equal(files.read_customer_files(spark, folder), customers)
    assert_rows_equal(files.read_order_files(spark, folder), orders)
    assert_rows_equal(files.audit_order_files(spark, folder), audit_rows)


def test_file_readers_match_reference_parsers(spark, all_shops):
    check_concurrently(
        all_shops, lambda folder: assert_read_matches_reference(spark, folder)
    )


def test_delivery_report_counts_every_record_as_valid_or_invalid(spark, all_shops):
    def check(folder: str) -> None:
        expected = []
        rejected_files = (
            connect_duckdb(folder)
            .sql(sql.statement("audit_customer_files"))
            .filter("verdict <> 'accepted'")
        )
        rejected_ids = {file_id for file_id, *_ in rejected_files.fetchall()}
        for file_id, name, _, text in read_table_rows(folder, "customer_files"):
            valid = [
                by_hand.clean_customer(*record[1:5]) is not None
                for record in by_hand.parse_csv_records(text)
            ]
            expected.append(
                (
                    "customers",
                    file_id,
                    name,
                    valid.count(True),
                    valid.count(False),
                    file_id in rejected_ids,
                )
            )
        for file_id, name, _, text in read_table_rows(folder, "order_files"):
            valid = [
                by_hand.clean_order(*record[1:]) is not None
                for record in by_hand.parse_xml_records(text)
            ]
            expected.append(
                (
                    "orders",
                    file_id,
                    name,
                    valid.count(True),
                    valid.count(False),
                    not valid,
                )
            )
        assert_rows_equal(
            files.delivery_report(spark, folder),
            [row for row in expected if any(row[3:])],
        )

    check_concurrently(all_shops, check)


def test_file_readers_match_reference_parsers_on_fuzzed_input(spark, tmp_path):
    rng = random.Random(3)
    headers = [
        HEADER,
        "region;x;customer_id;mobile_number;customer_name;region",
        HEADER.replace(",", "|"),
        "a\tb",
    ]
    headers += [
        f'"notes, ""if any""",{HEADER}',
        '"' + HEADER.replace(",", '"\t"') + '"',
    ]
    csv_tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        ";",
        "|",
        "\n",
        "\r\n",
        " ",
        "a",
        "é",
        "\\",
        "@",
    ]
    csv_texts = [
        f"{rng.choice(headers)}\n{''.join(rng.choices(csv_tokens, k=25))}"
        for _ in range(1500)
    ]
    xml_tokens = [
        "<order>",
        "</order>",
        "<order/>",
        "<order_id> a </order_id>",
        "<sku_id>&amp;</sku_id>",
    ]
    xml_tokens += ["<!--", "-->"]
    xml_texts = [
        f"<orders>{''.join(rng.choices(xml_tokens, k=4))}</orders>" for _ in range(1500)
    ]
    folder = write_tables(
        tmp_path,
        customer_files=make_file_rows(csv_texts),
        order_files=make_file_rows(xml_texts),
    )
    assert_read_matches_reference(spark, folder)


def test_reads_large_files_and_long_values_without_truncation(spark, tmp_path):
    long_name = 'a ""b"",\n' * 100_000
    csv_text = (
        f'{HEADER}\nCUST-0,"{long_name}",1,North\n' + "CUST-1,Jo,2,South\n" * 5000
    )
    xml_text = make_order_xml(
        *[(f"ORD-{n}", "₹" * 400, None, "", "1", "2") for n in range(5000)]
    )
    complete_and_truncated = make_file_rows([xml_text, xml_text[:-1]])
    folder = write_tables(
        tmp_path,
        customer_files=make_file_rows([csv_text]),
        order_files=complete_and_truncated,
    )
    assert_read_matches_reference(spark, folder)


def test_large_file_parsed_across_partitions_matches_reference(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(sizes, "_cores", lambda df: 100)
    orders = make_order_xml(
        *[(f"ORD-{n}", "₹" * 40, None, "", "1", "2") for n in range(4000)]
    )
    ignored = f"<old>{orders}</old><!--{orders}-->"
    texts = [
        f"<orders>{ignored}{orders[8:]}",
        f"<orders>{ignored}</orders>",
        orders.replace("ORD-2000", "&"),
        None,
    ]
    folder = write_tables(
        tmp_path,
        order_files=make_file_rows(
            [*texts, f"<shop>{orders}</shop>", make_order_xml(("ORD-1",))]
        ),
    )
    assert_read_matches_reference(spark, folder)
    orders_df = files.read_order_files(spark, folder).filter("file_id = 0")
    assert orders_df.select(spark_partition_id()).distinct().count() > 1


def test_split_document_preserves_orders_and_validation_errors():
    rng = random.Random(8)
    fragments = ["<order><sku_id>{}</sku_id></order>"] * 12
    fragments += ["<a><order></order></a>", "<!--</order>-->", "&e;", "</order>"]
    templates = ["<orders>@</orders>"] * 5 + [
        "<o>@</o>",
        "<orders>@",
        '<!DOCTYPE o [<!ENTITY e "">]><orders>@</orders>',
    ]
    for _ in range(2000):
        text = rng.choice(templates).replace(
            "@", "".join(rng.choices(fragments, k=8)).format(*range(8))
        )
        chunks, counts = zip(*_split_document(text, size=rng.randrange(1, 80)))
        records = [
            record[1:]
            for chunk in chunks
            for record in by_hand.parse_xml_records(chunk)
        ]
        assert records == [record[1:] for record in by_hand.parse_xml_records(text)]
        assert not records or sum(counts) == len(records)
        assert records or [by_hand.validate_xml(chunk) for chunk in chunks] == [
            by_hand.validate_xml(text)
        ]


def test_split_document_preserves_entities_in_every_chunk():
    text = (
        '<!DOCTYPE orders [<!ENTITY r "₹">]><orders>'
        + "<order><order_id>&r;</order_id></order>" * 20
        + "</orders>"
    )
    chunks = [chunk for chunk, _ in _split_document(text, size=100)]
    assert len(chunks) > 5
    assert [
        record[1] for chunk in chunks for record in by_hand.parse_xml_records(chunk)
    ] == ["₹"] * 20


def test_rejects_non_utf8_file(spark, tmp_path):
    (tmp_path / "drop").write_bytes(
        f"{HEADER}\nCUST-1,Émile,9876500000,North".encode("latin-1")
    )
    files_df = read_deliveries(spark, str(tmp_path))
    assert_rows_equal(
        Intake.from_files(files_df, files_df).rejections.select("errors"),
        [(["file_not_utf8"],)] * 2,
    )


def test_row_numbers_count_blank_rows_but_not_empty_lines(spark, tmp_path):
    text = f'{HEADER}\r\n\r\n , ,,\r\nCUST-1,"Rao, ""A""\r\nB"\r\nCUST-2,J"o,1,North,extra\n"open,\nend'
    expected = [
        (0, 3, "CUST-1", 'Rao, "A"\r\nB', "", "", True),
        (0, 4, "CUST-2", 'J"o', "1", "North", False),
        (0, 5, "open,\nend", "", "", "", True),
    ]
    assert_rows_equal(
        files.read_customer_files(
            spark, write_tables(tmp_path, customer_files=make_file_rows([text]))
        ),
        expected,
    )


def test_reads_only_top_level_orders_from_valid_xml(spark, tmp_path):
    order_body = (
        "<order_id><![CDATA[ORD-<1>]]>&#8377;</order_id><order_id>second</order_id>"
    )
    texts = [
        f'<?xml version="1.0"?><orders a="1"><!-- <order/> --><old><order/></old><order>{order_body}</order></orders>',
        f"<orders><order>{order_body}</order></orders><orders/>",
        f"<Orders><order>{order_body}</order></Orders>",
        "<orders><old><order/></old></orders>",
        " ",
    ]
    folder = write_tables(tmp_path, order_files=make_file_rows(texts))
    verdicts = ["accepted", "malformed", "wrong_root", "no_orders", "malformed"]
    assert_rows_equal(
        files.audit_order_files(spark, folder).select("file_id", "verdict"),
        enumerate(verdicts),
    )
    assert_rows_equal(
        files.read_order_files(spark, folder), [(0, 1, "ORD-<1>₹", "", "", "", "", "")]
    )


def test_blocks_external_entities_and_exponential_entity_expansion(spark, tmp_path):
    (tmp_path / "secret").write_text("made-up secret")
    body = "<orders><order><order_id>&e12;</order_id></order></orders>"
    xxe_xml = f'<!DOCTYPE orders [<!ENTITY e12 SYSTEM "{(tmp_path / "secret").as_uri()}">]>{body}'
    nested_entities = "".join(
        f'<!ENTITY e{n + 1} "{f"&e{n};" * 10}">' for n in range(12)
    )
    billion_laughs_xml = f'<!DOCTYPE orders [<!ENTITY e0 "x">{nested_entities}]>{body}'
    folder = write_tables(
        tmp_path, order_files=make_file_rows([xxe_xml, billion_laughs_xml])
    )
    assert_rows_equal(
        files.read_order_files(spark, folder).select("file_id", "order_id"), [(0, "")]
    )


def test_file_ids_follow_modification_time(spark, tmp_path):
    for name, content, mtime in [
        ("a.CSV", "₹".encode(), 2_000_000_000),
        ("b", b"\xff", 999),
    ]:
        (tmp_path / name).write_bytes(content)
        os.utime(tmp_path / name, (mtime, mtime))
    stats_df = (
        file_stats(read_deliveries(spark, str(tmp_path)))
        .orderBy("file_id")
        .drop("file_id", "size_mb")
    )
    expected = [
        (None, False, "", datetime(1970, 1, 1, 0, 16, 39)),
        (3, True, ".csv", datetime(2033, 5, 18, 3, 33, 20)),
    ]
    assert stats_df.collect() == expected


def test_missing_input_error_includes_input_name(spark, tmp_path):
    with pytest.raises(UnreadableInputError, match="nowhere"):
        read_deliveries(spark, str(tmp_path / "nowhere"))
    with pytest.raises(UnreadableInputError, match="order_feed"):
        read_table(spark, str(tmp_path), "order_feed")


def test_read_deliveries_rejects_table_with_wrong_schema(spark, awkward):
    with pytest.raises(UnreadableInputError, match="lacks these columns: file_id"):
        read_deliveries(spark, f"{awkward}/stored_orders.parquet")
