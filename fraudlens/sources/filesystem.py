"""Directory operations on the cluster's configured file system (local, HDFS, object stores)."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

_made_in_this_run: set[str] = set()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


@dataclass(frozen=True)
class Folder:
    """A path in the session's Hadoop file system."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of entries visible to Spark, or an empty list if the directory does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has_match(self, pattern: str) -> bool:
        return len(self._glob(pattern)) > 0

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, including hidden ones."""
        prefix_length = len(self.absolute_path().rstrip("/")) + 1
        return [
            status.getPath().toUri().getPath()[prefix_length:]
            for status in self._glob(pattern)
        ]

    def _glob(self, pattern: str):
        fs, path = (Folder(self.spark, escape_glob(self.path)) / pattern)._resolve()
        return fs.globStatus(path) or ()

    def files_at(self, name: str) -> Iterator[str]:
        """Recursively yield the file paths at or under ``name``, relative to this directory, including hidden ones."""
        fs, path = (self / name)._resolve()
        if fs.getFileStatus(path).isFile():
            yield name
        else:
            for status in fs.listStatus(path):
                yield from self.files_at(f"{name}/{status.getPath().getName()}")

    def uri(self) -> str:
        """Return the fully qualified URI without a trailing slash."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString().rstrip("/")

    def size(self) -> int:
        """Return the total size of all files at this path, in bytes."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def absolute_path(self) -> str:
        """Return the absolute path without scheme or host."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().getPath()

    def modified_at(self) -> datetime:
        fs, path = self._resolve()
        return datetime.fromtimestamp(
            fs.getFileStatus(path).getModificationTime() / 1000, UTC
        )

    def create(self) -> "Folder":
        fs, path = self._resolve()
        fs.mkdirs(path)
        return self

    def create_temporary(self) -> "Folder":
        """Create a new directory that is deleted when the application exits."""
        fs, path = self._create_new()
        fs.deleteOnExit(path)
        return self

    def create_own(self) -> "Folder":
        """Create a new directory and register it as owned by this process, so ``remove_if_own`` can delete it."""
        self._create_new()
        _made_in_this_run.add(self.uri())
        return self

    def _create_new(self):
        fs, path = self._resolve()
        if fs.exists(path):
            raise FileExistsError(f"{self.path} exists already")
        fs.mkdirs(path)
        return fs, path

    def remove_if_own(self) -> bool:
        """Recursively delete the path if this process created it or its direct parent with ``create_own``."""
        uri = self.uri()
        if _made_in_this_run.isdisjoint([uri, uri.rpartition("/")[0]]):
            return False
        _made_in_this_run.discard(uri)
        fs, path = self._resolve()
        return fs.delete(path, True)

    def copy_to(self, target: "Folder") -> None:
        """Copy a file, preserving its modification time. The target must not exist."""
        (fs, path), (target_fs, target_path) = self._resolve(), target._resolve()
        copy = self.spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        copy(fs, path, target_fs, target_path, False, False, hadoop_conf)
        target_fs.setTimes(
            target_path, fs.getFileStatus(path).getModificationTime(), -1
        )

    def rename_to(self, target: "Folder") -> None:
        """Rename the directory. The target must not exist."""
        fs, path = self._resolve()
        if target.exists() or not fs.rename(path, target._resolve()[1]):
            raise OSError(f"could not rename {self.path} to {target.path}")
