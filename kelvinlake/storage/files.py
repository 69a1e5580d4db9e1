"""Hadoop file system operations that PySpark does not expose."""

import posixpath
from uuid import uuid4

from pyspark.sql import SparkSession

# Paths created, and therefore owned, by this process. Only these are ever deleted.
_made: set[str] = set()


class Files:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._path = getattr(jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_text = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString
        self._system = self._path(root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def names(self, directory: str, pattern: str = "*") -> list[str]:
        """List the matching names in a directory, sorted. Names must not contain commas."""
        return sorted(
            self._names(self._system.globStatus(self._path(directory, pattern)))
        )

    def sizes(self, directory: str, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each matching file in a directory, keyed by path."""
        statuses = self._system.globStatus(self._path(directory, pattern))
        return {
            f"{directory}/{name}": statuses[i].getLen()
            for i, name in enumerate(self._names(statuses))
        }

    def read_text(self, path: str) -> str:
        """Read a small text file into memory."""
        stream = self._system.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str = "") -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def claim(self, path: str) -> None:
        """Create a directory and mark it as owned by this process, unless it already exists."""
        if not self.exists(path):
            self.make_folder(path)
            _made.add(path)

    def fresh(self, parent: str, prefix: str = "", suffix: str = "") -> str:
        """Generate a unique path under ``parent`` and mark it as owned by this process."""
        path = self.absolute(f"{parent}/{prefix}{uuid4().hex}{suffix}")
        _made.add(path)
        return path

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory, failing if ``target`` already exists."""
        self.make_folder(posixpath.dirname(target))
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not rename {source} to {target}")

    def remove_if_own(self, path: str) -> bool:
        """Delete ``path`` only if this process owns it, and return whether it did."""
        if path not in _made:
            return False
        self._system.delete(self._path(path), True)
        _made.discard(path)
        return True

    def _names(self, statuses) -> list[str]:
        if not statuses:
            return []
        # Fetch the whole listing in one JVM call instead of three calls per entry.
        paths = self._paths_of(statuses)
        parent = paths[0].getParent().toString()
        return self._as_text(paths)[1:-1].replace(f"{parent}/", "").split(",")
