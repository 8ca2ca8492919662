"""Basic file operations for any file system that Spark is configured to use."""

from __future__ import annotations

import json
import uuid
from bisect import bisect
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def qualified(self) -> str:
        """Return the absolute path, including its scheme."""
        return self._system.makeQualified(self._handle).toString()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._system.makeQualified(self._handle).depth()

    def count(self, pattern: str) -> int:
        """Count the entries in this folder that match a glob pattern."""
        return len(self._matches(pattern))

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this folder."""
        levels = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-levels:])
            for status in self._matches(pattern)
        ]

    def walk(self) -> Iterator[tuple[str, int]]:
        """Recursively yield the relative path and size of every file, including hidden files."""
        stack = [("", self._handle)]
        while stack:
            prefix, folder = stack.pop()
            for status in self._system.listStatus(folder):
                hadoop_path = status.getPath()
                if status.isDirectory():
                    stack.append((f"{prefix}{hadoop_path.getName()}/", hadoop_path))
                else:
                    yield prefix + hadoop_path.getName(), status.getLen()

    def stored_bytes(self) -> int:
        """Return the total size in bytes of all files at this location."""
        return self._system.getContentSummary(self._handle).getLength()

    def fingerprint(self) -> str:
        """Return a string that changes when files at this location are added, removed or rewritten."""
        summary = self._system.getContentSummary(self._handle)
        modified_at = self._system.getFileStatus(self._handle).getModificationTime()
        return f"{summary.getFileCount()} files, {summary.getLength()} bytes, modified {modified_at}"

    def read_text(self) -> str:
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_blocks(self, offset: int, block_bytes: int) -> Iterator[bytes]:
        """Yield blocks of the file starting at byte `offset`. Only the last block may be partial."""
        stream = self._system.open(self._handle)
        try:
            stream.seek(min(offset, self._system.getFileStatus(self._handle).getLen()))
            while block := bytes(stream.readNBytes(block_bytes)):
                yield block
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_file = Location(self._spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_file._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_file._handle, self._handle):
            raise FileExistsError(
                f"{self.path} was written by another job in the meantime"
            )

    def new_folder(self, prefix: str) -> Location:
        """Create a uniquely named subfolder."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(folder._handle)
        return folder

    def new_temporary_folder(self, prefix: str) -> Location:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self.new_folder(prefix)
        self._system.deleteOnExit(folder._handle)
        return folder

    @contextmanager
    def folder_for_a_while(self, prefix: str) -> Iterator[Location]:
        """Yield a uniquely named subfolder that is deleted when the context exits."""
        folder = self.new_folder(prefix)
        try:
            yield folder
        finally:
            self._system.delete(folder._handle, True)

    def _matches(self, pattern: str):
        return self._system.globStatus((self / pattern)._handle) or []


class CommitLog:
    """A folder of sequentially numbered JSON entries, where the latest holds the current state.

    The log uses optimistic concurrency control and records its version when opened. If another job
    has committed since, `add` fails instead of superseding that commit.
    """

    def __init__(self, folder: Location):
        self._folder = folder
        upper_bound = 1
        while self._entry(upper_bound).exists():
            upper_bound *= 2
        # Versions are contiguous, so binary search finds the latest without listing a stream's long history.
        self._length = (
            bisect(
                range(upper_bound),
                False,
                lo=upper_bound // 2 + 1,
                key=lambda n: not self._entry(n).exists(),
            )
            - 1
        )

    def latest(self) -> dict[str, Any] | None:
        return (
            json.loads(self._entry(self._length).read_text()) if self._length else None
        )

    def add(self, document: dict[str, Any]) -> None:
        self._entry(self._length + 1).create_text(json.dumps(document, indent=1))
        self._length += 1

    def _entry(self, version: int) -> Location:
        return self._folder / f"{version:08d}.json"
