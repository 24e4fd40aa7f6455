"""Directory operations on any file system available to Spark: local, HDFS or an object store."""

from bisect import bisect_left
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """Hadoop FileSystem wrapper for small-file operations in a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(hadoop_path)
        self.path = self._location.toString()
        self.depth = self._location.depth()

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._files.exists(self._child(name))

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subdirectories."""
        entries = self._files.listStatus(self._location) if self.has(".") else ()
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def usage(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        summary = self._files.getContentSummary(self._location)
        return summary.getFileCount(), summary.getLength()

    def last_number(self, format_name: Callable[[int], str]) -> int:
        """Binary search for the last entry number to avoid a full listing. Assumes 1..n, no gaps."""

        def is_missing(number: int) -> bool:
            return not self.has(format_name(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small file, which must not already exist."""
        temp_path = self._child(f".{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._publish(temp_path, name)

    def publish_folder(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Atomically create a new subdirectory, staged by ``write_fn`` at a path Spark ignores."""
        temp_path = self._child(f".{uuid4().hex}.draft")
        write_fn(temp_path.toString())
        self._publish(temp_path, name)

    def _publish(self, temp_path, name: str) -> None:
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def _child(self, name: str):
        return self._new_path(self._location, name)
