"""Metadata operations on any file system that Spark can access (HDFS, S3A, local and so on).

This module handles only small records. Table data is always read and written by Spark tasks.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

from snapdelta.errors import StoreError

MAX_RECORD_BYTES = 64 << 20

_FILE_LENGTH = re.compile(r"isDirectory=false; length=(\d+)")


class StoragePath:
    """A path resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, child: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.uri}/{child}")

    def __str__(self) -> str:
        return self.uri

    @cached_property
    def hadoop_path(self):
        return self._path_class(self.uri)

    @cached_property
    def filesystem(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def _path_class(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    def exists(self) -> bool:
        return self.filesystem.exists(self.hadoop_path)

    def names(self) -> list[str]:
        """List a directory in sorted order, excluding marker files, checksums and other hidden entries."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self.filesystem.listStatus(self.hadoop_path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_bytes(self, max_bytes: int) -> bytes:
        """Read the entire file, raising if it is larger than `max_bytes`."""
        stream = self.filesystem.open(self.hadoop_path)
        try:
            content = bytes(stream.readNBytes(max_bytes + 1))
        finally:
            stream.close()
        if len(content) > max_bytes:
            raise StoreError(f"{self} has more than {max_bytes} bytes")
        return content

    def read_record(self) -> Any:
        """Read a small JSON file."""
        return json.loads(self.read_bytes(MAX_RECORD_BYTES))

    def write_record(self, record: Any) -> None:
        """Atomically create a small JSON file. An existing file is never overwritten."""
        temp_path = StoragePath(
            self.spark, f"{self.uri.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        )
        temp_path.create(json.dumps(record, indent=1).encode())
        temp_path.move_to(self)

    def create(self, content: bytes = b"") -> None:
        """Create a file, failing if it already exists."""
        stream = self.filesystem.create(self.hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: StoragePath) -> None:
        """Rename a file or directory, failing if `target` already exists."""
        self.filesystem.mkdirs(target.hadoop_path.getParent())
        if target.exists() or not self.filesystem.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise StoreError(
                f"cannot create {target}: it exists already or is out of reach"
            )

    def qualified(self) -> StoragePath:
        """Return the fully qualified path: an absolute URI including the scheme."""
        return StoragePath(
            self.spark, self.filesystem.makeQualified(self.hadoop_path).toString()
        )


class RecordLog:
    """An append-only log of small JSON files, numbered from 0. Exponential search finds the latest without listing."""

    def __init__(self, folder: StoragePath):
        self._folder = folder
        self._known = 0

    def last(self, count: int = 1) -> list[Any]:
        """Return up to `count` of the latest records, oldest first."""
        length = self._length()
        return [
            self._file(index).read_record()
            for index in range(max(length - count, 0), length)
        ]

    def append(self, record: Any) -> None:
        self._file(self._length()).write_record(record)

    def _length(self) -> int:
        stride = 1
        while stride:
            if self._file(self._known + stride - 1).exists():
                self._known, stride = self._known + stride, 2 * stride
            else:
                stride //= 2
        return self._known

    def _file(self, index: int) -> StoragePath:
        return self._folder / f"{index:010d}.json"


def find_files(
    spark: SparkSession, patterns: Sequence[str], suffix: str
) -> dict[str, int]:
    """Recursively find files ending in `suffix` under the given paths or globs, and return their sizes by path.

    Hidden files are included. Only `_temporary` directories are skipped, since they contain uncommitted writes.
    """
    jvm, sizes = spark._jvm, {}
    as_sequence = getattr(jvm, "scala.Predef").genericWrapArray
    statuses_to_paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths

    def to_strings(java_array) -> list[str]:
        # Fetch the whole directory listing from the JVM at once, since a Py4J call per file would be slow.
        return as_sequence(java_array).mkString("\0\0").split("\0\0")

    def visit(statuses) -> None:
        if statuses:
            for path, status in zip(
                to_strings(statuses_to_paths(statuses)), to_strings(statuses)
            ):
                length_match = _FILE_LENGTH.search(
                    status, status.index(path) + len(path)
                )
                if length_match and path.endswith(suffix):
                    sizes[path] = int(length_match[1])
                elif not length_match and not path.endswith("/_temporary"):
                    visit(filesystem.listStatus(StoragePath(spark, path).hadoop_path))

    for pattern in patterns:
        root = StoragePath(spark, pattern)
        filesystem = root.filesystem
        visit(filesystem.globStatus(root.hadoop_path))
    return sizes
