"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class OwnedDirectory(NamedTuple):
    """A directory created by this process. Only these directories can be removed."""

    path: str
    remove: Callable[[], object]


class FileSystemClient:
    """Client for the Hadoop file system that contains a given path."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def count(self, pattern: str) -> int:
        """Count the paths that match a glob pattern."""
        return len(self._system.globStatus(self._path(pattern)) or [])

    def matching(self, pattern: str) -> list[str]:
        """List the paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path(pattern)) or []
        ]

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether the path exists and is a file."""
        return self._system.isFile(self._path(path))

    def read(self, path: str) -> bytes:
        """Read a small file into memory."""
        stream = self._system.open(self._path(path))
        try:
            return stream.readAllBytes()
        finally:
            stream.close()

    def publish(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path(f"{path}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path(path)):
            raise OSError(f"Could not publish {path}.")

    def move(self, source: str, target: str) -> None:
        """Move a file or directory, failing if the target already exists."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"Could not move {source} to {target}.")

    def make_folder(self, prefix: str) -> OwnedDirectory:
        """Create a unique, empty directory whose path starts with the prefix."""
        path = f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(path))
        return OwnedDirectory(path, lambda: self._system.delete(self._path(path), True))
