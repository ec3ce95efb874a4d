"""Test atomic writes to versioned tables and the shared staging directory for intermediate results."""

import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import (
    assert_rows_equal,
    counting_written_rows,
    create_df,
    stopped_before_publishing,
)
from tillsight.runtime.concurrency import run_concurrently, shared_property
from tillsight.runtime.workspace import get_shared_folder, stage, stage_result, staging
from tillsight.sources.versioned import VersionedTable, find_unreferenced_folders

SCHEMA = "id int, month string"
ROWS = [(1, "2025-01"), (2, "2025-02"), (3, "2025-03")]


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: VersionedTable(
        spark,
        str(tmp_path / "sales"),
        create_df(spark, SCHEMA, ROWS),
        "month",
        key="id",
    )


def test_first_partition_overwrite_keeps_other_initial_rows(spark, open_table):
    table = open_table()
    assert not table.exists
    assert_rows_equal(table.read(["2025-02"]), ROWS[1:2])
    table.replace(create_df(spark, SCHEMA, [(9, "2025-02")]), ["2025-02"])
    assert_rows_equal(open_table().read(), [ROWS[0], (9, "2025-02"), ROWS[2]])


def test_first_append_keeps_initial_rows(spark, open_table):
    assert_rows_equal(
        open_table().append(create_df(spark, SCHEMA, [(9, "2025-02")])),
        [(9, "2025-02")],
    )
    assert_rows_equal(open_table().read(), [*ROWS, (9, "2025-02")])


def test_partition_overwrite_keeps_files_of_other_partitions(spark, open_table):
    table = open_table()
    table.replace(table.initial)
    snapshot_df = table.read()
    march_files = table.read(["2025-03"]).inputFiles()
    table.replace(create_df(spark, SCHEMA, [(9, "2025-02")]), ["2025-01", "2025-02"])
    assert_rows_equal(table.read(), [(9, "2025-02"), ROWS[2]])
    assert_rows_equal(snapshot_df, ROWS)
    assert table.read(["2025-03"]).inputFiles() == march_files
    assert_rows_equal(table.at(1).read(), ROWS)
    unreferenced = find_unreferenced_folders(spark, table.path)
    assert [Path(folder).name for folder in unreferenced] == [
        "month=2025-01",
        "month=2025-02",
    ]


@pytest.mark.parametrize("partition_by", ["month", None])
def test_upserts_write_tombstones_until_partition_needs_compaction(
    spark, tmp_path, partition_by
):
    month_by_id = {row_id: f"2025-0{1 + row_id % 2}" for row_id in range(100)}
    table = VersionedTable(
        spark,
        str(tmp_path / "sales"),
        create_df(spark, SCHEMA, month_by_id.items()),
        partition_by,
        key="id",
    )
    table.replace(table.initial)

    def upsert_ids(ids: range, month: str | None) -> int:
        """Upsert the IDs into ``month``, or delete them if it is None, and return the number of rows written."""
        replaced_df = create_df(
            spark,
            SCHEMA,
            [
                (row_id, month_by_id.pop(row_id))
                for row_id in ids
                if row_id in month_by_id
            ],
        )
        updates = dict.fromkeys(ids if month else (), month)
        with counting_written_rows(tmp_path) as rows_written:
            table.upsert(create_df(spark, SCHEMA, updates.items()), replaced_df)
        month_by_id.update(updates)
        assert_rows_equal(table.read(), month_by_id.items())
        unreferenced = " ".join(find_unreferenced_folders(spark, table.path))
        assert not any(folder in unreferenced for folder in table.version.superseded)
        return rows_written.total()

    assert upsert_ids(range(2), "2025-02") == upsert_ids(range(2), "2025-01") == 4
    assert upsert_ids(range(1), None) == upsert_ids(range(1), "2025-02") == 1
    assert upsert_ids(range(10, 40), "2025-03") == 100 and not table.version.superseded
    assert upsert_ids(range(50, 51), "2025-03") == 2
    table.compact()
    assert not table.version.superseded
    assert_rows_equal(table.read(), month_by_id.items())


def test_interrupted_write_leaves_table_unchanged(spark, open_table):
    open_table().replace(create_df(spark, SCHEMA, ROWS[:1]), batch_id=1)
    with stopped_before_publishing("sales"):
        open_table().append(create_df(spark, SCHEMA, ROWS), batch_id=2)
    assert_rows_equal(open_table().read(), ROWS[:1])
    assert open_table().version.notes == {"batch_id": 1}
    (orphaned_dir,) = find_unreferenced_folders(
        spark, str(Path(open_table().path).parent)
    )
    assert spark.read.parquet(orphaned_dir).count() == len(ROWS)


def test_stale_writer_cannot_overwrite_newer_commit(spark, open_table):
    writer, stale_writer = open_table(), open_table()
    writer.replace(create_df(spark, SCHEMA, ROWS[:1]))
    with pytest.raises(FileExistsError):
        stale_writer.clear()
    stale_writer.refresh()
    stale_writer.append(create_df(spark, SCHEMA, ROWS[1:2]))
    assert_rows_equal(open_table().read(), ROWS[:2])


def test_staging_context_cleans_up_only_its_own_data(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = stage(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with staging(spark):
        run_concurrently(
            spark, lambda: stage(spark.range(1)), lambda: stage(spark.range(2))
        )
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 2
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert outer_df.count() == 3


def test_stage_result_keeps_result_and_cleans_up_intermediates(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    result_df = stage_result(
        spark, lambda: stage(stage(spark.range(3)).filter("id > 0"))
    )
    assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert result_df.count() == 2


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_shared_property_is_computed_once_under_concurrent_access(spark):
    calls = []

    class Report:
        @shared_property
        def total(self) -> int:
            calls.append(time.sleep(0.1))
            return 7

    report = Report()
    assert run_concurrently(spark, *[lambda: report.total] * 4) == [7] * 4
    assert len(calls) == 1
