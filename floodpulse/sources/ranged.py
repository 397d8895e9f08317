"""Byte-range reads within a task, for formats that Spark cannot split.

Tasks open files through Arrow filesystems. If a location is accessible to Spark but not to Arrow,
callers fall back to Spark's whole-file readers, which return the same rows.
"""

from __future__ import annotations

import io
import math
import re

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import SparkSession


class StorageError(Exception):
    """A retryable filesystem failure, as opposed to a corrupt file."""


def can_open(uri: str) -> bool:
    """Return whether the URI exists and is accessible to Arrow."""
    try:
        filesystem, path = _locate(uri)
        return filesystem.get_file_info(path).type != FileType.NotFound
    except (pa.ArrowException, OSError, ImportError, ValueError):
        return False


def open_file(uri: str) -> io.BufferedReader:
    """Open a file for reading and seeking."""
    return io.BufferedReader(_RangedFile(uri), 1 << 16)


def choose_task_count(spark: SparkSession, num_splits: int, total_bytes: int) -> int:
    """Return the task count: one per split, or fewer if there are many small splits."""
    return max(
        1,
        min(
            num_splits,
            max(spark.sparkContext.defaultParallelism, math.ceil(total_bytes / 2**26)),
        ),
    )


def _locate(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


class _RangedFile(io.RawIOBase):
    """A seekable Arrow file wrapper that distinguishes filesystem errors from format errors."""

    def __init__(self, uri: str) -> None:
        self._uri, self._position = uri, 0
        filesystem, path = _locate(uri)
        self._file = self._attempt(filesystem.open_input_file, path)
        self._size = self._attempt(self._file.size)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError(f"{self._uri} has nothing before its start")
        self._position = position
        return position

    def readinto(self, buffer) -> int:
        size = min(len(buffer), self._size - self._position)
        data = (
            self._attempt(self._file.read_at, size, self._position) if size > 0 else b""
        )
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def close(self) -> None:
        self._file = None
        super().close()

    def _attempt(self, func, *args):
        try:
            return func(*args)
        except OSError as error:
            raise StorageError(f"cannot read {self._uri}: {error}") from error
