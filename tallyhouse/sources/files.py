"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory whose entries are addressed by relative path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> None:
        self._system.mkdirs(self._root)

    def contains(self, name: str) -> bool:
        return self._system.exists(self._entry(name))

    def names(self) -> list[str]:
        """List entry names non-recursively. Return an empty list if the directory does not exist."""
        entries = (
            self._system.listStatus(self._root)
            if self._system.exists(self._root)
            else []
        )
        if not entries:
            return []
        # Fetch all paths from the JVM as one string, "{a,b}", to avoid several Py4J calls per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return [
            name[:-1] for name in joined_paths.split(f"{paths[0].getParent()}/")[1:]
        ]

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a new file atomically by renaming an underscore-prefixed temporary file."""
        temp_name = f"_{uuid.uuid4().hex}"
        stream = self._system.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        if not self._system.rename(self._entry(source), self._entry(target)):
            raise OSError(f"Could not move {source} to {target} in {self._root}.")

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subdirectory, yield its path, and delete it on exit."""
        temp_dir = self._entry(f"temporary-{uuid.uuid4().hex}")
        self._system.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._system.delete(temp_dir, True)

    def _entry(self, name: str) -> JavaObject:
        return self._new_path(self._root, name)
