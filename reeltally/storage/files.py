"""Small-file I/O and directory listings through the session's Hadoop file system configuration."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for `root`. All paths are relative to `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path_class(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _path(self, name: str):
        return self._path_class(f"{self.root}/{name}")

    def exists(self, name: str) -> bool:
        return self._system.exists(self._path(name))

    def names_in(self, folder: str) -> list[str]:
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        ]

    def move(self, name: str, new_name: str) -> None:
        target = self._path(new_name)
        self._system.mkdirs(target.getParent())
        if self.exists(new_name) or not self._system.rename(self._path(name), target):
            raise OSError(f"Could not move {name} to {new_name} in {self.root}")

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        if self.exists(name):
            return False
        temp_path = self._path(f"_draft-{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return self._system.rename(temp_path, self._path(name))


class TemporaryFolder(FileSystem):
    """A new, uniquely named folder that is deleted by `discard` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self._folder = self._system.makeQualified(self._path_class(self.root))
        self.root = self._folder.toString()
        self._system.mkdirs(self._folder)
        self._system.deleteOnExit(self._folder)

    def discard(self) -> None:
        self._system.delete(self._folder, True)
        self._system.cancelDeleteOnExit(self._folder)
