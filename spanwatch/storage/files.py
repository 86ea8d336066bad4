"""Read and write small JSON files on any Hadoop-compatible file system with atomic renames."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._root)

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding hidden and temporary entries."""
        statuses = self._files.listStatus(self._root) if self.exists() else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_modified(self, pattern: str) -> float:
        """Return the latest modification time among glob matches in epoch seconds, or 0 if none."""
        statuses = self._files.globStatus(self._child(pattern)) or []
        return max(
            (status.getModificationTime() / 1000 for status in statuses), default=0
        )

    def file_count_and_size(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        if not self.exists():
            return 0, 0
        summary = self._files.getContentSummary(self._root)
        return summary.getFileCount(), summary.getLength()

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with the given name."""
        return self._files.exists(self._child(name))

    def read(self, name: str) -> dict:
        """Read and parse a JSON file."""
        stream = self._files.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish(self, name: str, content: dict) -> None:
        """Create a JSON file atomically; raise `FileExistsError` if it already exists."""
        with self.temporary_file(f"_{uuid.uuid4().hex}", content) as temp_name:
            if self.has(name) or not self._files.rename(
                self._child(temp_name), self._child(name)
            ):
                raise FileExistsError(f"{self.path}/{name} was written by another job")

    @contextmanager
    def temporary_file(self, name: str, content: dict) -> Iterator[str]:
        """Create a JSON file for the duration of a `with` block."""
        stream = self._files.create(self._child(name), False)
        try:
            try:
                stream.write(json.dumps(content).encode())
            finally:
                stream.close()
            yield name
        finally:
            self._files.delete(self._child(name), False)

    def discard(self, name: str) -> None:
        """Recursively delete a subdirectory that the caller created earlier in this run."""
        self._files.delete(self._child(name), True)

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)


class Journal:
    """An append-only log of immutable JSON entries, numbered consecutively from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        self._known = 0

    def last_number(self) -> int:
        """Return the latest entry number (0 if empty), using exponential search to skip listing."""
        last, step = self._known, 1
        while step:
            if self.folder.has(self._name(last + step)):
                last, step = last + step, step * 2
            else:
                step //= 2
        self._known = last
        return last

    def read(self, number: int) -> dict:
        """Read the entry with the given number."""
        return self.folder.read(self._name(number))

    def write(self, number: int, entry: dict) -> None:
        """Append an entry; raise `FileExistsError` if another job already wrote that number."""
        self.folder.publish(self._name(number), entry)

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:09d}.json"
