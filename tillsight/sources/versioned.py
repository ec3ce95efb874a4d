"""Versioned Parquet tables with atomic commits.

Every write goes to a new folder and is committed by publishing a small version file, a manifest of the table's
folders. A run that stops before the commit leaves the table unchanged. Unaffected folders are reused, so the
cost of a write scales with the change rather than the table. This module never deletes data;
``find_unreferenced_folders`` lists what an operator can remove.

A table supports one writer at a time. A write from a stale version fails, but simultaneous commits are
detected only on file systems where a rename is atomic and cannot overwrite, such as HDFS.
"""

import copy
import json
import uuid
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, split_part
from pyspark.sql.types import StructType

from tillsight.operators.sieve import anti_join
from tillsight.operators.summaries import union_with_labels, union_by_name
from tillsight.runtime import filesystem
from tillsight.runtime.concurrency import run_concurrently
from tillsight.sources.tables import create_empty_df

# A partition is compacted once more than this fraction of its rows is superseded, or it spans this many folders.
MAX_STALE_SHARE = 0.2
MAX_FOLDERS = 100

# Large enough that partition values rarely share a bucket. Spark coalesces and splits the buckets by size.
_LABEL_BUCKETS = 512
# Write folders use Hive-style partition names, so that Spark can read many of them as one table.
_WRITE_PREFIX = "write_id=w"

Folders = dict[str, str | None]


@dataclass(frozen=True)
class Version:
    """A table snapshot: its data ``folders`` and ``superseded`` (tombstone) folders, each mapped to its partition."""

    number: int = 0
    schema: dict | None = None
    folders: Folders = field(default_factory=dict)
    superseded: Folders = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class VersionedTable:
    """A table at a path, optionally partitioned by a non-null string column with path-safe values.

    Until its first write the table contains the ``initial`` rows. A handle reads the version it was opened
    at or last committed. If another writer has committed in between, its next write fails with
    ``FileExistsError`` and leaves that commit intact. ``notes`` are metadata committed with the data and
    persist until a later write overrides them. Upserts require a unique ``key``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        initial: DataFrame,
        partition_by: str | None = None,
        key: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.initial = initial
        self.partition_by = partition_by
        self.key = key
        self.version = _read_latest_version(spark, path)

    @property
    def exists(self) -> bool:
        """Whether the table has a committed version, even an empty one."""
        return self.version.number > 0

    @property
    def partitions(self) -> set[str]:
        """The partition values in the current version."""
        return set(self.version.folders.values())

    def at(self, number: int) -> "VersionedTable":
        """Return a handle for reading an earlier version (time travel)."""
        snapshot = copy.copy(self)
        snapshot.version = (
            self.version
            if number == self.version.number
            else _read_version(self.spark, self.path, number)
        )
        return snapshot

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        if not self.exists:
            return (
                self.initial
                if partitions is None
                else self.initial.filter(self._is_in(partitions))
            )
        schema = StructType.fromJson(self.version.schema)
        rows = self._scan(_filter_folders(self.version.folders, partitions), schema)
        if superseded := _filter_folders(self.version.superseded, partitions):
            tombstones = self._scan(superseded, schema).select(
                self.key, col("_written_in").alias("_superseded_in")
            )
            rows = anti_join(
                rows, tombstones, self.key, col("_written_in") < col("_superseded_in")
            )
        return rows.drop("_written_in")

    def replace(
        self, rows: DataFrame, partitions: Collection[str] | None = None, **notes
    ) -> None:
        """Overwrite the whole table or the given partitions. Rows belonging to other partitions are appended."""
        if partitions is not None and not self.exists:
            rows = union_by_name([rows, self.initial.filter(~self._is_in(partitions))])
        dropped = self.partitions if partitions is None else partitions
        self._publish(rows.schema, dropped, self._write(self._grouped(rows)), {}, notes)

    def append(self, rows: DataFrame, **notes) -> DataFrame:
        """Append the rows and return them, read back from the written files."""
        initial_folders = (
            {}
            if self.exists or self.initial.isEmpty()
            else self._write(self._grouped(self.initial))
        )
        new_folders = self._write(self._grouped(rows))
        self._publish(rows.schema, (), initial_folders | new_folders, {}, notes)
        return self._scan(new_folders, rows.schema).drop("_written_in")

    def upsert(self, rows: DataFrame, replaced: DataFrame, **notes) -> None:
        """Insert the rows and delete stored rows whose key and partition are in ``replaced``, which must be staged.

        Deleted keys are written as tombstones, and their older rows are filtered out at read time (merge-on-read).
        A partition is rewritten only once it is due for compaction.
        """
        if not self.exists:
            return self.replace(
                union_by_name([anti_join(self.initial, replaced, self.key), rows]),
                **notes,
            )
        replaced = replaced.select(*filter(None, (self.key, self.partition_by)))
        to_compact, has_stale_rows = self._wear(replaced)
        # The remaining rows of a compacted partition are already grouped, so they are written without a shuffle.
        rows = union_by_name(
            [anti_join(self.read(to_compact), replaced, self.key), self._grouped(rows)]
        )
        folders, superseded = run_concurrently(
            self.spark,
            lambda: self._write(rows),
            lambda: (
                self._write(self._grouped(replaced.filter(~self._is_in(to_compact))))
                if has_stale_rows
                else {}
            ),
        )
        self._publish(rows.schema, to_compact, folders, superseded, notes)

    def compact(self) -> None:
        """Rewrite partitions that contain superseded rows, so that reads no longer need to filter them out."""
        if stale_partitions := set(self.version.superseded.values()):
            self.replace(self.read(stale_partitions), stale_partitions)

    def clear(self, **notes) -> None:
        """Truncate the table."""
        self._publish(self.initial.schema, self.partitions, {}, {}, notes)

    def refresh(self) -> None:
        """Advance to the latest version, including commits by other writers."""
        while filesystem.is_file(
            self.spark, _version_file(self.path, self.version.number + 1)
        ):
            self.version = _read_version(self.spark, self.path, self.version.number + 1)

    def _is_in(self, partitions: Collection[str | None]) -> Column:
        return (
            col(self.partition_by).isin(list(partitions))
            if self.partition_by
            else lit(None in partitions)
        )

    def _wear(self, replaced: DataFrame) -> tuple[set[str | None], bool]:
        """Return the partitions due for compaction, and whether rows in any other partition are replaced."""
        schema = StructType.fromJson(self.version.schema)
        partition_col = self.partition_by or lit(None).cast("string")
        written, stale = (
            self._scan(folders, schema)
            for folders in (self.version.folders, self.version.superseded)
        )
        dfs = {"written": written, "stale": stale, "replaced": replaced}
        counts_df = (
            union_with_labels("_part", **dfs)
            .groupBy(partition_col)
            .agg(*(count_if(col("_part") == name) for name in dfs))
        )
        counts = counts_df.collect()
        folder_counts = Counter(self.version.folders.values())
        to_compact = {
            partition
            for partition, n_rows, n_stale, n_replaced in counts
            if n_stale + n_replaced > MAX_STALE_SHARE * n_rows
            or folder_counts[partition] >= MAX_FOLDERS
        }
        return to_compact, any(
            n_replaced
            for partition, _, _, n_replaced in counts
            if partition not in to_compact
        )

    def _scan(self, folders: Collection[str], schema: StructType) -> DataFrame:
        """Read all rows in the folders, adding the version that wrote each as ``_written_in``."""
        if not folders:
            return create_empty_df(self.spark, schema).withColumn(
                "_written_in", lit("")
            )
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        rows = reader.parquet(*[f"{self.path}/data/{folder}" for folder in folders])
        return rows.select(
            *schema.names, split_part("write_id", lit("-"), lit(2)).alias("_written_in")
        )

    def _grouped(self, rows: DataFrame) -> DataFrame:
        """Rebalance by the partition column to get well-sized files and split partitions too large for one task."""
        return (
            rows.hint("rebalance", _LABEL_BUCKETS, self.partition_by)
            if self.partition_by
            else rows
        )

    def _write(self, rows: DataFrame) -> Folders:
        folder = f"{_WRITE_PREFIX}{uuid.uuid4().hex}-{self.version.number + 1:010d}"
        target = f"{self.path}/data/{folder}"
        if self.partition_by is None:
            rows.write.parquet(target)
            return {folder: None}
        rows.write.partitionBy(self.partition_by).parquet(target)
        return {
            f"{folder}/{name}": name.partition("=")[2]
            for name in _list_partition_folders(self.spark, target)
        }

    def _publish(
        self,
        schema: StructType,
        dropped: Collection[str | None],
        folders: Folders,
        superseded: Folders,
        notes: dict,
    ) -> None:
        """Commit the next version: the current one minus the ``dropped`` partitions, plus the new folders."""
        current = self.version
        retained = self.partitions.difference(dropped)
        folders = _filter_folders(current.folders, retained) | folders
        superseded = _filter_folders(current.superseded, retained) | superseded
        version = Version(
            current.number + 1,
            schema.jsonValue(),
            folders,
            superseded,
            current.notes | notes,
        )
        filesystem.publish_text(
            self.spark,
            _version_file(self.path, version.number),
            json.dumps(asdict(version)),
        )
        self.version = version


def table_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a table version has been committed at the path."""
    return _read_latest_version(spark, path).number > 0


def find_unreferenced_folders(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield data folders left by earlier versions and aborted writes, for all tables under a path.

    These folders can be removed while no job is running on the tables.
    """
    names = filesystem.list_folders(spark, path)
    if not {"data", "versions"} <= set(names):
        for name in names:
            yield from find_unreferenced_folders(spark, f"{path}/{name}")
        return
    latest = _read_latest_version(spark, path)
    referenced = latest.folders | latest.superseded
    referenced_writes = {folder.partition("/")[0] for folder in referenced}
    writes = [
        name
        for name in filesystem.list_folders(spark, f"{path}/data")
        if name.startswith(_WRITE_PREFIX)
    ]
    for write in writes:
        partition_folders = [
            f"{write}/{name}"
            for name in _list_partition_folders(spark, f"{path}/data/{write}")
        ]
        unreferenced = (
            [folder for folder in partition_folders if folder not in referenced]
            if write in referenced_writes
            else [write]
        )
        yield from (f"{path}/data/{folder}" for folder in unreferenced)


def collect_partition_values(rows: DataFrame, column: str) -> set:
    """Collect the distinct values of a month or day column, whose low cardinality makes this safe on the driver."""
    return {value for (value,) in rows.select(column).distinct().collect()}


def _filter_folders(
    folders: Folders, partitions: Collection[str | None] | None
) -> Folders:
    return {
        folder: partition
        for folder, partition in folders.items()
        if partitions is None or partition in partitions
    }


def _list_partition_folders(spark: SparkSession, path: str) -> list[str]:
    return [name for name in filesystem.list_folders(spark, path) if "=" in name]


def _read_latest_version(spark: SparkSession, path: str) -> Version:
    names = filesystem.list_names(spark, f"{path}/versions")
    numbers = [
        int(name.removesuffix(".json")) for name in names if name.endswith(".json")
    ]
    return _read_version(spark, path, max(numbers, default=0))


def _read_version(spark: SparkSession, path: str, number: int) -> Version:
    return (
        Version(**json.loads(filesystem.read_text(spark, _version_file(path, number))))
        if number
        else Version()
    )


def _version_file(path: str, number: int) -> str:
    return f"{path}/versions/{number:010d}.json"
