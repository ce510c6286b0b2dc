"""Directory listing and small-file I/O on any file system that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A local, HDFS or object store directory, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(path)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path.getFileSystem(hadoop_conf)

    @property
    def absolute_path(self) -> str:
        """The absolute path, without scheme or host."""
        return self._system.makeQualified(self._path).toUri().getPath()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._system.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._system.exists(self._hadoop_path(self._path, name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file from the directory."""
        stream = self._system.open(self._hadoop_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        staging_path = self._draft()
        stream = self._system.create(staging_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._publish(staging_path, name)

    def publish_folder(self, name: str, write: Callable[[str], object]) -> None:
        """Atomically create a subdirectory populated by ``write``, unless it already exists."""
        if not self.has(name):
            staging_path = self._draft()
            write(staging_path.toString())
            self._publish(staging_path, name)

    def discard(self, name: str) -> None:
        """Delete an entry recursively. Use only for entries the caller created in this run."""
        self._system.delete(self._hadoop_path(self._path, name), True)

    def _draft(self) -> JavaObject:
        return self._hadoop_path(self._path, f".draft-{uuid.uuid4().hex}")

    def _publish(self, staging_path: JavaObject, name: str) -> None:
        target_path = self._hadoop_path(self._path, name)
        if self.has(name) or not self._system.rename(staging_path, target_path):
            raise FileExistsError(target_path.toString())


class TemporaryFolder(Folder):
    """A new, randomly named directory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/trapcast-scratch-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
