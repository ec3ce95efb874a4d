"""File I/O helpers for tasks that use a folder shared by all executors."""

import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tillsight.runtime import filesystem

_READ_AHEAD_BYTES = 8 * 1024 * 1024


def create_empty_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified URI. Raise ``FileExistsError`` if it is not empty."""
    if filesystem.list_names(spark, path):
        raise FileExistsError(f"{path} already holds files.")
    hadoop_fs, hadoop_path = filesystem.resolve_hadoop_path(spark, path)
    hadoop_fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, so that every process resolves it to the same location."""
    hadoop_fs, hadoop_path = filesystem.resolve_hadoop_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def write_file_atomically(uri: str, content: bytes | pa.Buffer) -> None:
    """Write a file atomically via a temporary file. A task retry overwrites it."""
    arrow_fs, path = _resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    with arrow_fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    arrow_fs.move(temp_path, path)


def commit_file(temp_uri: str, target_uri: str) -> None:
    """Rename a file to its target, unless an earlier task attempt already committed it."""
    arrow_fs, path = _resolve_filesystem(target_uri)
    if not arrow_fs.get_file_info(path).is_file:
        arrow_fs.move(_resolve_filesystem(temp_uri)[1], path)


def map_file(uri: str) -> pa.Buffer:
    """Return a file's contents, memory-mapped if it is on a local mount and downloaded otherwise."""
    arrow_fs, path = _resolve_filesystem(uri)
    with arrow_fs.open_input_file(path) as stream:
        return stream.read_buffer()


class BufferedFileView:
    """A view of a file of any size that supports bytes-style slicing. Only the latest read-ahead buffer is cached."""

    def __init__(self, uri: str, read_ahead: int = _READ_AHEAD_BYTES) -> None:
        self._files, self._path = _resolve_filesystem(uri)
        self._size = self._files.get_file_info(self._path).size
        self._read_ahead = read_ahead
        self._start, self._held = 0, b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, byte_range: slice) -> bytes:
        start, stop, _ = byte_range.indices(self._size)
        if start >= stop:
            return b""
        if start < self._start or stop > self._start + len(self._held):
            read_size = min(max(stop - start, self._read_ahead), self._size - start)
            with self._files.open_input_file(self._path) as stream:
                self._start, self._held = start, stream.read_at(read_size, start)
        return self._held[start - self._start : stop - self._start]


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
