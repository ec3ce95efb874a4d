"""Test helpers for comparing results and building small tables."""

import csv
import io
import json
import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import Event

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsight.runtime import filesystem
from tillsight.sources.tables import SCHEMAS


def create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **rows: Iterable[tuple]) -> str:
    """Write every source table as Parquet and return the folder path. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_table_rows(folder: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    ]


def check_concurrently(cases: Iterable, check: Callable[[object], None]) -> None:
    """Check all cases concurrently, since Spark is mostly idle on small tables. Errors include the failing case."""
    with ThreadPoolExecutor() as pool:
        for case, future in [(case, pool.submit(check, case)) for case in cases]:
            if error := future.exception():
                error.add_note(f"The case was: {case!r:.200}")
                raise error


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the folder's tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def read_json_documents(folder: Path) -> list[dict]:
    """Read all documents from the part files of a JSON Lines export."""
    return [
        json.loads(line)
        for part in sorted(folder.glob("part-*"))
        for line in part.read_bytes().splitlines()
    ]


def read_csv_rows(folder: Path) -> list[dict]:
    """Read all rows from the part files of a CSV export."""
    texts = [part.read_bytes().decode() for part in sorted(folder.glob("part-*"))]
    return [
        row for text in texts for row in csv.DictReader(io.StringIO(text, newline=""))
    ]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def stopped_before_publishing(table: str) -> Iterator[None]:
    """Inject a failure just before a write to the table is committed, and assert that the block raises it."""
    original_publish = filesystem.publish_text

    def publish_or_fail(spark: SparkSession, path: str, text: str) -> None:
        if f"/{table}/versions/" in path:
            raise OSError("stopped on purpose")
        original_publish(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(filesystem, "publish_text", publish_or_fail)
        yield


@contextmanager
def losing_shuffle_output(spark: SparkSession, times: int) -> Iterator[None]:
    """Simulate executor loss by unregistering all shuffle output every 0.5 seconds, up to `times` times."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = Event()

    def drop_shuffle_output() -> None:
        for _ in range(times):
            if not stop_event.wait(0.5):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    with ThreadPoolExecutor() as pool:
        future = pool.submit(drop_shuffle_output)
        try:
            yield
        finally:
            stop_event.set()
        future.result()


@contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs started in the block."""
    group_id, job_ids = uuid.uuid4().hex, []
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += spark.sparkContext.statusTracker().getJobIdsForGroup(group_id)


@contextmanager
def counting_written_rows(folder: Path) -> Iterator[Counter]:
    """Yield a Counter populated on exit with the number of rows the block wrote to each table under the folder."""
    existing_files = set(folder.rglob("part-*.parquet"))
    row_counts = Counter()
    yield row_counts
    for file in set(folder.rglob("part-*.parquet")) - existing_files:
        table_dir = next(
            parent for parent in file.parents if parent.name == "data"
        ).parent
        row_counts[table_dir.name] += pq.read_metadata(file).num_rows


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan with untruncated file scan metadata."""
    with settings(rows.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        return rows._jdf.queryExecution().executedPlan().toString()


def assert_rows_equal(
    actual: DataFrame | Iterable,
    expected: DataFrame | duckdb.DuckDBPyRelation | Iterable,
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance of 1e-9."""
    if isinstance(expected, duckdb.DuckDBPyRelation):
        assert not isinstance(actual, DataFrame) or actual.columns == expected.columns
        expected = expected.fetchall()
    actual_rows, expected_rows = (
        sorted(
            map(
                _normalize_value,
                rows.collect() if isinstance(rows, DataFrame) else rows,
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not _close(left, right)
    ]
    assert not mismatches[:3]
    assert len(actual_rows) == len(expected_rows)


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    return repr([v for v in row if not isinstance(v, float)]), [
        v for v in row if isinstance(v, float)
    ]


def _close(left: object, right: object) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
