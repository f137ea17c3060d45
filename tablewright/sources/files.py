"""File utilities built on the Hadoop FileSystem API, so paths resolve as they do in Spark."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


def join_path(base_path: str, *segments: str) -> str:
    """Join path segments onto ``base_path``, which may be a URI."""
    return "/".join([str(base_path).rstrip("/"), *segments])


class OwnedDirectory(NamedTuple):
    """A directory created by the current run. A run can only ``remove`` directories it created."""

    name: str
    path: str
    remove: Callable[[], object]


class Folder:
    """A directory on local disk, HDFS or an object store. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path)
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _resolve(self, *segments: str):
        return self._hadoop_path(join_path(self.path, *segments))

    def has(self, name: str) -> bool:
        return self._system.exists(self._resolve(name))

    def has_file(self, name: str) -> bool:
        return self._system.isFile(self._resolve(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._system.exists(self._resolve()):
            return []
        entries = self._system.listStatus(self._resolve())
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Atomically create a text file. Return False if ``name`` already exists."""
        temp_path = self._resolve(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.has(name) and self._system.rename(
            temp_path, self._resolve(name)
        )

    def make_new(self, prefix: str) -> OwnedDirectory:
        """Create an empty, uniquely named subdirectory."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        dir_path = self._resolve(name)
        self._system.mkdirs(dir_path)
        return OwnedDirectory(
            name,
            join_path(self.path, name),
            lambda: self._system.delete(dir_path, True),
        )

    def make_temporary(self, prefix: str) -> str:
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = self.make_new(prefix)
        self._system.deleteOnExit(self._resolve(temp_dir.name))
        return temp_dir.path
