"""Divide large archives into input splits that tasks can read independently, matching a sequential read.

A task that starts mid-file resynchronises at the next record, which may be a false match embedded in another record's
payload. A split's start is therefore verified only if the previous split ends there. Otherwise the split is rescanned
from the end of the previous one.
"""

from itertools import starmap

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    least,
    lit,
    sequence,
    zeroifnull,
)

from tillsight.llm.shared_files import BufferedFileView
from tillsight.llm.warc_records import Gap, scan_records
from tillsight.runtime.workspace import stage


def compute_archive_splits(
    files: DataFrame, part_bytes: int, max_member_bytes: int
) -> DataFrame:
    """Given each ``file`` and its ``length``, return ``[start, stop)`` splits aligned to record and gap boundaries.

    Runs one task per split. Every split except a file's last is scanned once to find its end offset.
    """
    start_offsets = explode(sequence(lit(0), col("length") - 1, lit(part_bytes)))
    nominal_stop = least(col("start") + part_bytes, "length")
    splits = stage(
        _with_split_boundaries(
            files.withColumn("start", start_offsets).withColumn("cut", nominal_stop),
            max_member_bytes,
        )
    )

    preceding_window = (
        Window.partitionBy("file")
        .orderBy("cut")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_stop = zeroifnull(F.max("stop").over(preceding_window))
    is_verified = previous_stop.isin(col("start"), col("resumed")) | (
        col("cut") == col("length")
    )
    while True:
        aligned_splits = splits.withColumns(
            {"start": previous_stop, "is_sure": is_verified}
        )
        verified = aligned_splits.filter("is_sure")
        unverified = aligned_splits.filter("NOT is_sure")
        if unverified.isEmpty():
            return _repartition_by_split(verified).select("file", "start", "stop")
        splits = stage(
            verified.unionByName(
                _with_split_boundaries(
                    unverified.drop("resumed", "stop"), max_member_bytes
                )
            )
        )


def _with_split_boundaries(splits: DataFrame, max_member_bytes: int) -> DataFrame:
    """Add ``resumed``, the offset after any gap at ``start``, and ``stop``, the first boundary at or after ``cut``."""

    def scan_split(file: str, length: int, start: int, nominal_stop: int) -> dict:
        if nominal_stop == length:
            return {"resumed": start, "stop": length}
        resync_offset = stop = start
        for item in scan_records(
            BufferedFileView(file), max_member_bytes, start, nominal_stop
        ):
            stop = item.stop
            if isinstance(item, Gap) and item.start == start:
                resync_offset = stop
        return {"resumed": resync_offset, "stop": stop}

    @arrow_udf("resumed long, stop long")
    def find_boundaries(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(starmap(scan_split, zip(*(column.to_pylist() for column in columns))))
        )

    scanned_splits = _repartition_by_split(splits).withColumn(
        "ends", find_boundaries("file", "length", "start", "cut")
    )
    return scanned_splits.select(*splits.columns, "ends.*")


def _repartition_by_split(splits: DataFrame) -> DataFrame:
    return splits.repartitionByRange(max(splits.count(), 1), "file", "cut")
