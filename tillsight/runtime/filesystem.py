"""Small-file I/O and directory listings for any file system that Spark is configured to access."""

import uuid

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    return sorted(entry.getPath().getName() for entry in _entries(spark, folder))


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Like ``list_names``, but return only subfolders."""
    return sorted(
        entry.getPath().getName()
        for entry in _entries(spark, folder)
        if entry.isDirectory()
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        ).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small file, raising ``FileExistsError`` if it already exists.

    A conflict between concurrent writers is reliably detected only if rename is atomic and never overwrites.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0] or '.'}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def _entries(spark: SparkSession, folder: str) -> list:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return list(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []
