"""Staging for intermediate results that must survive executor loss.

Results are written to the shared folder configured in ``spark.checkpoint.dir``. Nothing is
cached on executors, so losing one causes task retries but never changes the result.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillsight.runtime import filesystem
from tillsight.runtime.sizes import is_tiny

# Staged data is mostly keys, which gain little from dictionary encoding, and nothing reads the _SUCCESS marker.
_FAST_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_staged_folders: ContextVar[list[str] | None] = ContextVar(
    "staged_folders", default=None
)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is not None:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillsight-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to Parquet and read it back.

    Downstream reads see bit-identical values and benefit from column pruning, and Spark plans
    joins using the actual data size. Very small results are coalesced to one partition.
    """
    return _write_and_reload(df, staging_folder(df.sparkSession))


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``compute``, then delete any intermediate data it staged."""
    path = staging_folder(spark)
    with staging(spark):
        return _write_and_reload(compute(), path)


def stage_summary(df: DataFrame) -> DataFrame:
    """Materialize a small result, such as monthly totals, regional totals or a top-N list, on the driver.

    No files are written, and the result has one partition, so downstream operations need no shuffle.
    """
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.collectAsList(), jdf.schema()), spark
    ).coalesce(1)


@contextmanager
def staging(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the folders that ``stage`` created within the block. Consume results before exiting."""
    staged_paths: list[str] = []
    token = _staged_folders.set(staged_paths)
    try:
        yield
    finally:
        _staged_folders.reset(token)
        for path in staged_paths:
            fs, hadoop_path = filesystem.resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger a driver GC so Spark deletes finished jobs' shuffle files. Its periodic GC runs only every 30 minutes."""
    spark._jvm.System.gc()


def staging_folder(spark: SparkSession) -> str:
    path = new_folder_path(spark, "stage")
    if (staged_paths := _staged_folders.get()) is not None:
        staged_paths.append(path)
    return path


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.options(**_FAST_WRITE_OPTIONS).parquet(path)
    staged_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return staged_df.coalesce(1) if is_tiny(staged_df) else staged_df
