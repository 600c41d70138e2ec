"""File and directory operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count
from posixpath import basename, dirname
from uuid import uuid4

from pyspark.sql import SparkSession

# By default, the file stream source ignores files more than a week older than the newest one.
UNLIMITED_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class FileStatus:
    """A file's absolute path, size in bytes and modification time in epoch milliseconds."""

    path: str
    size: int
    modified: int


class FileSystem:
    """Wrapper around the Hadoop file system for `path`, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._hadoop.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        entries = (
            self._hadoop.listStatus(self._path(directory))
            if self.exists(directory)
            else ()
        )
        if not entries:
            return []
        # Join the paths in the JVM, as "{first,second}", because one Py4J call per entry is slow.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        joined = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return sorted(
            f",{joined[1:-1]}".split(
                f",{paths[0].getParent().toString().rstrip('/')}/"
            )[1:]
        )

    def hidden_files(self, directory: str) -> set[FileStatus]:
        """Find the files that Spark's readers skip because their name or a directory's starts with `_` or `.`."""
        statuses = set()
        for pattern in (directory + "/*" * depth for depth in count()):
            if not self._hadoop.globStatus(self._path(pattern)):
                return statuses
            for hidden_entry in (
                self._hadoop.globStatus(self._path(f"{pattern}/[_.]*")) or ()
            ):
                files = self._hadoop.listFiles(hidden_entry.getPath(), True)
                while files.hasNext():
                    file = files.next()
                    statuses.add(
                        FileStatus(
                            file.getPath().toUri().getPath(),
                            file.getLen(),
                            file.getModificationTime(),
                        )
                    )

    def size_of(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._hadoop.getContentSummary(self._path(directory)).getLength()

    def modified(self, path: str) -> int | None:
        """Return the modification time of `path` in epoch milliseconds, or None if it does not exist."""
        return (
            self._hadoop.getFileStatus(self._path(path)).getModificationTime()
            if self.exists(path)
            else None
        )

    def touch(self, file: str, mtime_ms: int | None = None) -> None:
        """Set a file's modification time (default: now), creating the file if it does not exist."""
        self._hadoop.createNewFile(self._path(file))
        self._hadoop.setTimes(
            self._path(file),
            time.time_ns() // 10**6 if mtime_ms is None else mtime_ms,
            -1,
        )

    def date_in_order(self, directory: str) -> None:
        """Set increasing modification times on a directory's files so that a stream processes them in name order."""
        for name in self.names_in(directory):
            self.touch(f"{directory}/{name}")
            time.sleep(0.001)

    def move(self, path: str, target: str) -> str:
        """Move a file or directory to `target` and return the new path."""
        if not self._hadoop.rename(self._path(path), self._path(target)):
            raise OSError(f"could not move {path} to {target}")
        return target

    def claim(self, pending_dir: str, target_dir: str) -> Callable[[], object] | None:
        """Rename `pending_dir` to `target_dir` and return a callback that deletes it, or None if the target exists."""
        if self.exists(target_dir):
            return None
        self.move(pending_dir, target_dir)
        # If a concurrent writer created the target first, the rename nests our directory inside it, so move it back.
        if self.exists(nested_dir := f"{target_dir}/{basename(pending_dir)}"):
            self.move(nested_dir, pending_dir)
            return None
        return lambda: self._hadoop.delete(self._path(target_dir), True)

    def absolute(self, path: str) -> str:
        """Return the absolute path, without scheme or host."""
        return self._hadoop.makeQualified(self._path(path)).toUri().getPath()

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, with scheme and host, as required by non-Spark libraries."""
        return self._hadoop.makeQualified(self._path(path)).toUri().toASCIIString()

    @contextmanager
    def publishing(self, target_dir: str) -> Iterator[str]:
        """Yield a hidden directory to write to, and atomically rename it to `target_dir` if the block succeeds."""
        with self.temporary_folder(
            dirname(target_dir), prefix="_pending"
        ) as pending_dir:
            yield pending_dir
            if not self.claim(pending_dir, target_dir):
                raise FileExistsError(target_dir)

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str = "temporary") -> Iterator[str]:
        """Yield a unique directory path under `parent`, and delete anything left there when the block exits."""
        directory, cleanup = self.removable_folder(parent, prefix)
        try:
            yield directory
        finally:
            cleanup()

    def removable_folder(
        self, parent: str, prefix: str
    ) -> tuple[str, Callable[[], object]]:
        """Return a unique directory path under `parent` and a callback that deletes it."""
        directory = f"{parent}/{prefix}-{uuid4().hex}"
        return directory, lambda: self._hadoop.delete(self._path(directory), True)

    def folder_until_exit(self, parent: str, prefix: str) -> str:
        """Create a directory under `parent` that is deleted when the application exits."""
        directory = f"{parent}/{prefix}-{uuid4().hex}"
        self._hadoop.mkdirs(self._path(directory))
        self._hadoop.deleteOnExit(self._path(directory))
        return directory
