"""File utilities built on the Hadoop FileSystem API that Spark uses."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from typing import Any

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wraps the Hadoop file system for a path: HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, so the catalog and readers resolve it identically."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._system.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def rename(self, src: str, dst: str) -> None:
        """Rename a file or folder, failing if the destination already exists."""
        if self.exists(dst) or not self._system.rename(
            self._path(src), self._path(dst)
        ):
            raise OSError(f"could not rename {src} to {dst}")

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new file atomically by renaming a temporary file."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.rename(temp_path, path)

    def write_json(self, path: str, value: Any) -> None:
        self.write_bytes(path, json.dumps(value).encode())

    def read_json(self, path: str) -> Any:
        stream = self._system.open(self._path(path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()


class UniqueFolder(HadoopFileSystem):
    """A new, uniquely named folder. Only the instance that created it can delete it."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, parent)
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"
        self._own = self._path(self.path)
        self._system.mkdirs(self._own)

    def remove(self) -> None:
        self._system.delete(self._own, True)

    def remove_all_but(self, names: Collection[str]) -> None:
        for entry in self._system.listStatus(self._own):
            if entry.getPath().getName() not in names:
                self._system.delete(entry.getPath(), True)


class TemporaryFolder(UniqueFolder):
    """A new folder that is deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, parent, label)
        self._system.deleteOnExit(self._own)

    def remove(self) -> None:
        super().remove()
        self._system.cancelDeleteOnExit(self._own)
