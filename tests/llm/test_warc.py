"""WARC tests using synthetic pages and deliberately corrupted archives."""

import base64
import gzip
import hashlib
import random
import tracemalloc

import pytest

from tests.support import assert_rows_equal, create_df
from tillsight.llm.queries import archived_pages
from tillsight.llm.shared_files import BufferedFileView
from tillsight.llm.warc import read_archives, write_archives
from tillsight.llm.warc_records import Gap, Record, format_record, scan_records

PAGES_SCHEMA = "page_id long, url string, html string"
LIMIT = 10**6


def record(record_id: int, compress: bool, block: bytes | None = None) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{record_id}>",
        "WARC-Date": "2025-01-01T00:00:00Z",
    }
    return format_record(
        fields, block or random.Random(record_id).randbytes(300), compress
    )


def recover_records(data: bytes) -> list:
    """Assert that the scanned entries cover the data exactly, then return each record's ID or gap's reason."""
    entries = list(scan_records(data, LIMIT))
    assert [0, *(entry.stop for entry in entries)] == [
        *(entry.start for entry in entries),
        len(data),
    ]
    return [
        (
            entry.reason
            if isinstance(entry, Gap)
            else int(entry.fields["warc-record-id"][10:-1])
        )
        for entry in entries
    ]


def flip_byte(data: bytes, offset: int) -> bytes:
    return data[:offset] + bytes([data[offset] ^ 0xFF]) + data[offset:][1:]


@pytest.mark.parametrize(
    ("compress", "damage", "reason"),
    [
        (True, lambda data: flip_byte(data, 100), "corrupt_member"),
        (True, lambda data: flip_byte(data, -6), "corrupt_member"),
        (True, lambda data: data[5:], "no_version_line"),
        (True, lambda data: gzip.compress(b"not a record"), "no_version_line"),
        (True, lambda data: gzip.compress(bytes(2 * LIMIT)), "oversized_member"),
        (False, lambda data: flip_byte(data, -50), "wrong_digest"),
        (False, lambda data: data[:-50], "wrong_length"),
        (False, lambda data: data[:40], "bad_header"),
        (False, lambda data: data[:25], "bad_header"),
        (
            False,
            lambda data: data.replace(b"Length: 300", b"Length: -30"),
            "bad_header",
        ),
        (
            False,
            lambda data: data.replace(b"Length: 300", b"Length: 999999999"),
            "wrong_length",
        ),
    ],
)
def test_corrupt_record_does_not_affect_other_records(compress, damage, reason):
    records = [record(record_id, compress, b"text " * 60) for record_id in range(4)]
    assert recover_records(
        b"".join([records[0], damage(records[1]), *records[2:]])
    ) == [0, reason, 2, 3]


def test_false_record_markers_do_not_split_gap():
    junk = b"junk WARC/1.0\r\nmore \x1f\x8b\x08 junk"
    data = junk + record(0, True) + record(1, False) + record(2, True)[:-20]
    assert recover_records(data) == ["no_version_line", 0, 1, "truncated_member"]


def test_archive_nested_in_payload_is_not_parsed():
    assert recover_records(
        record(0, False, record(7, False) + record(8, True)) + record(1, False)
    ) == [0, 1]


def test_recovers_records_within_single_gzip_member():
    entries = scan_records(
        gzip.compress(record(0, False) + b"junk" + record(1, False)), LIMIT
    )
    assert [type(entry) for entry in entries] == [Record, Gap, Record]


@pytest.mark.parametrize("compress", [True, False])
def test_recovers_all_intact_records_after_random_corruption(compress):
    rng = random.Random(5)
    records = [record(record_id, compress) for record_id in range(12)]
    data = b"".join(records)
    for _ in range(300):
        start = rng.randrange(len(data))
        corrupted = (
            data[:start]
            + rng.randbytes(rng.randrange(50))
            + data[start + rng.randrange(900) :]
        )
        blocks = {
            entry.block
            for entry in scan_records(corrupted, LIMIT)
            if isinstance(entry, Record)
        }
        originals = {
            encoded: random.Random(record_id).randbytes(300)
            for record_id, encoded in enumerate(records)
        }
        assert (
            {block for encoded, block in originals.items() if encoded in corrupted}
            <= blocks
            <= set(originals.values())
        )


def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path, as_if_large):
    rows = [
        (
            n,
            f"https://a.example/{n}",
            "<p>same</p>" if n % 3 == 1 else f"<p>é{n}\r\n\r\n</p>",
        )
        for n in range(60)
    ]
    rows += [
        (70, None, None),
        (71, "a b\r\nWARC-Type: x", ""),
        (72, "u", "x" * 10**6),
        (72, "u", "x" * 10**6),
    ]
    rows += [(None, "u", "<p>same</p>"), (None, "u", "alone")]
    create_df(spark, PAGES_SCHEMA, rows).repartition(3).write.parquet(
        str(tmp_path / "pages.parquet")
    )

    def make_expected_row(
        page_id: int | None, url: str | None, html: str | None
    ) -> tuple:
        payload = (html or "").encode()
        canonical_id = min(
            (
                n
                for n, _, other_html in rows
                if (other_html or "") == (html or "") and n is not None
            ),
            default=None,
        )
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        return (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        )

    assert_rows_equal(
        archived_pages(spark, str(tmp_path)), [make_expected_row(*row) for row in rows]
    )


@pytest.mark.parametrize("compress", [True, False])
def test_archive_corruption_is_reported_with_byte_range(spark, tmp_path, compress):
    rows = [
        (page_id, f"https://a.example/{page_id}", f"<p>page {page_id}</p>")
        for page_id in range(30)
    ]
    folder = tmp_path / "an archive"
    manifest_df = write_archives(
        create_df(spark, PAGES_SCHEMA, rows),
        str(folder),
        archive_bytes=3000,
        compress=compress,
    )
    assert_rows_equal(
        manifest_df.select("file", "bytes"),
        [(file.name, file.stat().st_size) for file in folder.iterdir()],
    )
    target = read_archives(spark, str(folder)).records.filter("page_id = 12").first()
    file = folder / target.file.rpartition("/")[2]
    file.write_bytes(flip_byte(file.read_bytes(), target.stop - 6))

    archives = read_archives(spark, str(folder))
    assert_rows_equal(
        archives.records.selectExpr("page_id", "url", "string(payload)"),
        rows[:12] + rows[13:],
    )
    assert_rows_equal(
        archives.gaps,
        [
            (
                target.file,
                target.start,
                target.stop,
                "corrupt_member" if compress else "wrong_digest",
            )
        ],
    )
    with pytest.raises(FileExistsError):
        write_archives(create_df(spark, PAGES_SCHEMA, rows), str(folder))


def make_corrupt_archive() -> bytes:
    """Build an archive mixing valid records with a long run of junk, truncated records and nested archives."""
    nested = b"".join(
        record(record_id, record_id % 2 == 0) for record_id in range(100, 108)
    )
    valid = [record(record_id, record_id % 3 == 0) for record_id in range(12)]
    junk = b"junk WARC/1.0\r\n" * 400
    parts = [
        *valid[:4],
        record(20, False, nested),
        junk,
        *valid[4:8],
        record(21, False, nested)[:-900],
        *valid[8:],
    ]
    return b"".join(parts) + valid[0][:-9]


def test_finds_record_after_junk_of_any_length():
    assert all(
        recover_records(bytes(size) + record(0, False)) == ["no_version_line", 0]
        for size in range(4080, 4120)
    )


def test_scan_resumes_from_end_of_last_entry(tmp_path):
    (tmp_path / "archive").write_bytes(data := make_corrupt_archive())
    file = BufferedFileView(f"file:{tmp_path}/archive", read_ahead=5000)
    expected = list(scan_records(data, LIMIT))
    for split_offset in range(1, len(data), 397):
        head = list(scan_records(file, LIMIT, stop=split_offset))
        assert head + list(scan_records(file, LIMIT, start=head[-1].stop)) == expected


@pytest.mark.parametrize("part_bytes", [1100, 7000])
def test_file_split_across_tasks_matches_sequential_read(spark, tmp_path, part_bytes):
    (tmp_path / "large one.warc").write_bytes(make_corrupt_archive())
    (tmp_path / "small.warc.gz").write_bytes(record(30, True))
    split_df = read_archives(spark, str(tmp_path), part_bytes=part_bytes).entries
    assert_rows_equal(split_df, read_archives(spark, str(tmp_path)).entries)
    assert split_df.selectExpr("spark_partition_id()").distinct().count() > 3


def test_streaming_scan_does_not_load_whole_file_into_memory(tmp_path):
    (tmp_path / "archive").write_bytes(record(0, False, bytes(50_000)) * 400)
    file = BufferedFileView(f"file:{tmp_path}/archive", read_ahead=200_000)
    tracemalloc.start()
    record_count = sum(isinstance(entry, Record) for entry in scan_records(file, LIMIT))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert record_count == 400 and peak < len(file) / 10
