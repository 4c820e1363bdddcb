"""Folder utilities for any file system Spark is configured to use: HDFS, an object store or a local disk."""

import time
from collections import deque
from collections.abc import Iterable

from pyspark.sql import SparkSession

# Spark config key for how long a superseded table version stays readable.
RETENTION_SECONDS = "spark.tiltbook.retentionSeconds"
_DEFAULT_RETENTION_SECONDS = 600


class Folder:
    """Hadoop FileSystem operations on a folder's direct children that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def is_local(self) -> bool:
        """Whether the folder is on a locally mounted file system rather than HDFS or an object store."""
        return self._files.getUri().getScheme() == "file"

    def names(self) -> list[str]:
        """Return the sorted child names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def has_data(self) -> bool:
        """Check for any child other than markers and uncommitted writes, stopping at the first match."""
        if not self._files.exists(self._path):
            return False
        children = self._files.listStatusIterator(self._path)
        while children.hasNext():
            if not children.next().getPath().getName().startswith(("_", ".")):
                return True
        return False

    def holds(self, name: str) -> bool:
        """Check whether the relative path ``name`` exists."""
        return self._files.exists(self._child(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a child. The destination must not already exist."""
        if self.holds(new_name) or not self._files.rename(
            self._child(name), self._child(new_name)
        ):
            raise OSError(f"cannot rename {name} to {new_name} in {self._path}")

    def remove(self, name: str) -> None:
        """Recursively delete a child. Callers must only delete what they wrote in the current run."""
        self._files.delete(self._child(name), True)

    def _child(self, name: str):
        return self._to_path(self._path, name)


class ManagedFolders:
    """Track subfolders written by this run, deleting superseded ones after a retention period for active readers."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._retention = float(
            spark.conf.get(RETENTION_SECONDS, str(_DEFAULT_RETENTION_SECONDS))
        )
        self._current: set[str] = set()
        self._replaced: deque[tuple[float, str]] = deque()

    def advance(self, written: Iterable[str], current: Iterable[str]) -> None:
        """Purge expired folders, then record newly ``written`` and all ``current`` ones. Folders superseded
        by this call are retained until a later call."""
        now = time.monotonic()
        while self._replaced and now - self._replaced[0][0] >= self._retention:
            self._folder.remove(self._replaced.popleft()[1])
        managed = self._current.union(written)
        self._current = managed.intersection(current)
        self._replaced.extend((now, name) for name in managed - self._current)
