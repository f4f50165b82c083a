"""Lightweight metadata operations on any file system that Spark can write to."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape the characters in a path that Spark and Hadoop would interpret as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class HadoopDirectory:
    """A directory accessed via the Hadoop FileSystem API: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified_path(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it."""
        return self._system.makeQualified(self._root).toString()

    def has(self, name: str) -> bool:
        """Return whether the relative path ``name`` exists."""
        return self._system.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._system.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._root)
        )

    def names_with(self, child: str) -> list[str]:
        """Return the sorted names of the subdirectories that contain an entry named ``child``."""
        statuses = self._system.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/*/{child}")
        )
        return sorted(
            status.getPath().getParent().getName() for status in statuses or ()
        )

    def move(self, name: str, new_name: str) -> None:
        """Move an entry to a new relative path, creating parent directories as needed."""
        target = self._child(new_name)
        self._system.mkdirs(target.getParent())
        if not self._system.rename(self._child(name), target):
            raise OSError(f"Could not create {self.path}/{new_name}")

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._system.mkdirs(self._child(name))

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)
