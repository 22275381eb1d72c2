"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        if set(path) & set("*?[]{}\\"):
            raise ValueError(f"{path} would be read as a pattern, not as one folder")
        sc = spark.sparkContext
        self.path = path.rstrip("/")
        self._hadoop_path = sc._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(path).getFileSystem(sc._jsc.hadoopConfiguration())

    def matching(self, pattern: str) -> list[str]:
        """List paths matching a glob pattern. Pattern and results are relative to this folder."""
        depth = pattern.count("/") + 1
        paths = (entry.getPath().toString() for entry in self._entries(pattern))
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def last_matching(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or None."""
        entries = self._entries(pattern)
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"_{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name}")

    def move(self, name: str, destination: str) -> None:
        """Move a file or subfolder into an existing folder on the same file system."""
        if not self._fs.rename(
            self._child(name), self._hadoop_path(f"{destination}/{name}")
        ):
            raise OSError(f"Cannot move {self.path}/{name} to {destination}")

    def temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted on application exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        self._fs.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    @contextmanager
    def short_lived_child(self, prefix: str) -> Iterator[str]:
        """Like ``temporary_child``, but delete the subfolder on context exit."""
        path = self.temporary_child(prefix)
        try:
            yield path
        finally:
            self._fs.delete(self._hadoop_path(path), True)
            self._fs.cancelDeleteOnExit(self._hadoop_path(path))

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _entries(self, pattern: str):
        return self._fs.globStatus(self._child(pattern)) or []
