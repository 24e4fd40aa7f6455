"""Cleanup of store folders that readers no longer need.

Each run tracks the folders it creates and deletes only those. Folders left by other runs are never
deleted, regardless of their names; ``Store.folders`` lists them for the store's owner to review.
"""

from collections.abc import Iterable

from pyspark.sql import SparkSession

# Store path -> {folder created by this run -> last commit version that needed it}.
_created_folders_by_store: dict[str, dict[str, int]] = {}


class CreatedFolderTracker:
    """Tracks the folders that this run has created in one store."""

    def __init__(self, spark: SparkSession, store_path: str):
        self._spark = spark
        self._last_needed = _created_folders_by_store.setdefault(store_path, {})

    def add(self, path: str, after_commit: int) -> None:
        """Register a new folder before anything is written to it."""
        self._last_needed[path] = after_commit

    def expire(self, live_paths: set[str], version: int, retained_commits: int) -> None:
        """After a commit, delete tracked folders that no retained commit references."""
        self._last_needed.update(
            dict.fromkeys(live_paths.intersection(self._last_needed), version)
        )
        ages = {
            path: version - last_version
            for path, last_version in self._last_needed.copy().items()
        }
        self.remove(
            path for path, age in ages.items() if age >= max(retained_commits, 1)
        )

    def remove(self, paths: Iterable[str]) -> None:
        """Delete the given folders, skipping any that this run did not create."""
        for path in self._last_needed.keys() & set(paths):
            hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )
            self._last_needed.pop(path, None)
