"""Write pages to WARC archives and read them back, recovering valid records from corrupt files."""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsight.llm.shared_files import (
    BufferedFileView,
    create_empty_folder,
    commit_file,
    write_file_atomically,
)
from tillsight.llm.tasks import CHUNK_BYTES, batch_by_size, text_or_empty
from tillsight.llm.warc_parts import compute_archive_splits
from tillsight.llm.warc_records import (
    Gap,
    Record,
    format_digest,
    format_record,
    scan_records,
)
from tillsight.operators.skew import skew_aware_left_join
from tillsight.runtime.workspace import stage

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Used for pages with a null URL, since every response record requires a target URI.
_PLACEHOLDER_URL = "about:invalid"
_MAX_WHOLE_FILE_BYTES = 64 * 1024 * 1024
_ENTRY_SCHEMA = (
    "file string, start long, stop long, gap_reason string, record_type string, record_id string, date string, "
    "url string, page_id long, refers_to long, payload_digest string, payload binary"
)


@dataclass(frozen=True)
class ArchiveContents:
    """Parsed WARC archives. ``entries`` has one row per record or gap; stage it to avoid rereading the files."""

    entries: DataFrame

    @property
    def records(self) -> DataFrame:
        """The valid records. A revisit record has an empty ``payload`` and the digest of the original payload."""
        return self.entries.where(col("gap_reason").isNull()).drop("gap_reason")

    @property
    def gaps(self) -> DataFrame:
        """The quarantine log: the file, byte range ``[start, stop)`` and failure reason of each skipped region."""
        return self.entries.where(col("gap_reason").isNotNull()).select(
            "file", "start", "stop", "gap_reason"
        )


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    archive_bytes: int = 16 * 1024 * 1024,
    compress: bool = True,
) -> DataFrame:
    """Write one record per page to a new folder, and return each ``file`` with its ``records`` and ``bytes``.

    Pages with identical HTML are deduplicated: the smallest id becomes a response and the rest become revisit records.
    Null HTML is treated as empty. Pages that tie for the smallest id are all responses; null ids sort last.
    Whitespace and control characters in URLs are percent-encoded. Empty input produces an empty folder.

    Tasks write hidden files, and only those from task attempts that Spark accepted are committed, so losing an
    executor does not produce duplicate records.
    """
    folder = create_empty_folder(pages.sparkSession, path)
    date = (captured_at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    suffix = ".warc.gz" if compress else ".warc"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        records = (format_record(*_build_record(page, date), compress) for page in rows)
        for archive_records in batch_by_size(records, len, archive_bytes):
            name = uuid.uuid4().hex + suffix
            content = b"".join(archive_records)
            write_file_atomically(f"{folder}/_{name}", content)
            yield pa.record_batch(
                {
                    "file": [name],
                    "records": [len(archive_records)],
                    "bytes": [len(content)],
                }
            )

    def commit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["file"].to_pylist():
                commit_file(f"{folder}/_{name}", f"{folder}/{name}")
            yield batch

    manifest = stage(
        _with_original_refs(pages).mapInArrow(
            write_partition, "file string, records long, bytes long"
        )
    )
    return stage(manifest.mapInArrow(commit_partition, manifest.schema))


def read_archives(
    spark: SparkSession,
    path: str,
    max_member_bytes: int = 1024**3,
    part_bytes: int = 2 * 1024**3,
) -> ArchiveContents:
    """Read plain or gzipped archives of any size, resuming at the next valid record after corrupt data.

    A record is valid only if its gzip checksum, header, length and block digest are correct. Everything else is
    reported as a gap, as is any gzip member that decompresses to more than ``max_member_bytes``.

    Spark loads small files whole. Files over 64 MB are streamed by the task, and files over ``part_bytes`` are
    split across tasks, yielding the same records and gaps.
    """
    schema = StructType.fromDDL(_ENTRY_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_split(
        file: str, start: int, stop: int, content: bytes | None
    ) -> Iterator[dict]:
        data = BufferedFileView(file) if content is None else content
        return (
            _to_entry(file, item)
            for item in scan_records(data, max_member_bytes, start, stop)
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits = (
            [cell.as_py() for cell in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        entries = (entry for split in splits for entry in read_split(*split))
        for rows in batch_by_size(
            entries, lambda entry: 512 + len(entry.get("payload", b"")), CHUNK_BYTES
        ):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return ArchiveContents(
        _plan_input_splits(spark, path, part_bytes, max_member_bytes).mapInArrow(
            read_partition, schema
        )
    )


def _plan_input_splits(
    spark: SparkSession, path: str, part_bytes: int, max_member_bytes: int
) -> DataFrame:
    """Return the ``[start, stop)`` splits of each ``file``. A small file is one split that includes its ``content``."""
    files = spark.read.format("binaryFile").load(path).withColumnRenamed("path", "file")
    is_small = col("length") <= min(part_bytes, _MAX_WHOLE_FILE_BYTES)
    small_files = files.where(is_small).selectExpr(
        "file", "0L AS start", "length AS stop", "content"
    )
    large_files = files.where(~is_small).select("file", "length")
    if not large_files.count():
        return small_files
    return small_files.unionByName(
        compute_archive_splits(large_files, part_bytes, max_member_bytes),
        allowMissingColumns=True,
    )


def _with_original_refs(pages: DataFrame) -> DataFrame:
    """Return pages with their payloads and, for duplicate payloads, the id and URL of the ``original`` page."""
    payloads = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    hashed_pages = payloads.withColumn("sha1", F.sha1("payload"))
    original = F.min(when(col("page_id").isNotNull(), struct("page_id", "url")))
    duplicates = (
        hashed_pages.groupBy("sha1")
        .agg(original.alias("original"), count("*").alias("pages"))
        .where("pages > 1")
    )
    return skew_aware_left_join(
        hashed_pages,
        stage(duplicates.drop("pages")),
        "sha1",
        spread_by=struct("page_id", "url"),
    )


def _build_record(page: dict, date: str) -> tuple[dict, bytes]:
    original = page["original"]
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, page["sha1"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": format_digest(bytes.fromhex(page["sha1"])),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_header = _HTTP_HEADER % len(page["payload"])
    if not is_revisit:
        return fields, http_header + page["payload"]
    revisit_fields = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(original, page["sha1"], date),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return fields | revisit_fields, http_header


def _record_id(page: dict, sha1: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['page_id'], page['url'], sha1, date))).urn}>"


def _target_uri(url: str | None) -> str:
    return (
        _PLACEHOLDER_URL
        if url is None
        else re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
    )


def _to_entry(file: str, item: Record | Gap) -> dict:
    location = {"file": file, "start": item.start, "stop": item.stop}
    if isinstance(item, Gap):
        return location | {"gap_reason": item.reason}
    fields = item.fields
    return location | {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "date": fields["warc-date"],
        "url": (
            None
            if fields.get("warc-target-uri") == _PLACEHOLDER_URL
            else fields.get("warc-target-uri")
        ),
        "page_id": _parse_id(fields.get("page-id", "")),
        "refers_to": _parse_id(fields.get("refers-to-page-id", "")),
        "payload_digest": fields.get("warc-payload-digest", "").rpartition(":")[2]
        or None,
        "payload": item.payload,
    }


def _parse_id(value: str) -> int | None:
    return (
        int(value)
        if re.fullmatch("-?[0-9]{1,19}", value) and -(2**63) <= int(value) < 2**63
        else None
    )
