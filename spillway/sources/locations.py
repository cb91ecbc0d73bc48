"""Path operations on any file system Spark is configured for (HDFS, object stores, shared mounts)."""

from __future__ import annotations

import copy

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or directory path. For metadata operations and small marker files only; Spark tasks handle data I/O."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._to_hadoop = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    @property
    def _hadoop_path(self) -> JavaObject:
        return self._to_hadoop(self.path)

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._files.isFile(self._hadoop_path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, excluding those Spark treats as hidden."""
        statuses = self._files.listStatus(self._hadoop_path) if self.exists() else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def entry_count(self) -> int:
        """Return the number of entries in this directory, or 0 if it does not exist."""
        return len(self._files.listStatus(self._hadoop_path)) if self.exists() else 0

    def has_match(self, pattern: str) -> bool:
        """Return whether any path under this directory matches a glob pattern."""
        return bool(self._files.globStatus((self / pattern)._hadoop_path))

    def matches(self, pattern: str) -> list[str]:
        """Return the relative paths under this directory that match a glob pattern."""
        statuses = self._files.globStatus((self / pattern)._hadoop_path) or []
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def write_text(self, text: str = "") -> None:
        """Create this file with the given text. Fails if it already exists."""
        stream = self._files.create(self._hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def modified(self) -> int:
        """Return the modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._hadoop_path).getModificationTime()

    def set_modified(self, epoch_ms: int) -> None:
        """Set the modification time. Many object stores silently ignore this."""
        self._files.setTimes(self._hadoop_path, epoch_ms, -1)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory to `target`. No-op if `target` already exists."""
        if not target.exists():
            target_path = target._hadoop_path
            self._files.mkdirs(target_path.getParent())
            if not self._files.rename(self._hadoop_path, target_path):
                raise OSError(f"Could not move {self.path} to {target.path}")

    def start_anew(self) -> None:
        """Reset `current` to a new, empty directory. Existing data stays on disk but is no longer used."""
        resets_dir = self / "resets"
        (resets_dir / f"{len(resets_dir.names()) + 1:06d}").make_folder()

    def current(self) -> Location:
        """Return the directory created by the latest `start_anew`, or this one if it has never been reset."""
        resets = (self / "resets").names()
        return self / f"resets/{resets[-1]}" if resets else self

    def remove_tree(self) -> None:
        """Delete this path recursively. Use only on scratch directories created by this process."""
        self._files.delete(self._hadoop_path, True)
